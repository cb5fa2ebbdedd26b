-- Root-scoped live products and, through any number of levels, their live children.
WITH RECURSIVE live AS (
    SELECT * FROM products WHERE pub_scope IN ('root', 'child')
), reach(dp_id) AS (
    SELECT dp_id FROM live WHERE pub_scope = 'root'
    UNION
    SELECT e.child_id
    FROM product_edges e
    JOIN reach r ON e.parent_id = r.dp_id
    JOIN live l ON l.dp_id = e.child_id
)
SELECT dp_id, identifier, coalesce(title, identifier) AS title_ident, pub_scope = 'root' AS root_published
FROM live
WHERE dp_id IN (SELECT dp_id FROM reach)
