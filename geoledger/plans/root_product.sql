-- One synthetic root group listing the identifiers of all root-published products.
SELECT 'root' AS identifier,
       (SELECT list(identifier ORDER BY identifier) FROM products WHERE pub_scope = 'root') AS sublayers
