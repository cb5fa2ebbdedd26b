-- One stored description per product, live or not.
SELECT dp_id, description AS descr FROM products
