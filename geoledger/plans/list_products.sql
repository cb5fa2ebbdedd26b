-- Published groups and maps with their published children in order and per-edge visibility.
WITH RECURSIVE live AS (
    SELECT * FROM products WHERE pub_scope IN ('root', 'child')
), reach(dp_id) AS (
    SELECT dp_id FROM live WHERE pub_scope = 'root'
    UNION
    SELECT e.child_id FROM product_edges e JOIN reach r ON e.parent_id = r.dp_id
    JOIN live l ON l.dp_id = e.child_id
), pub AS (
    SELECT * FROM live WHERE dp_id IN (SELECT dp_id FROM reach)
), subs AS (
    SELECT e.parent_id,
           list({'identifier': c.identifier, 'visibility': coalesce(e.visible, false)}
                ORDER BY e.sort ASC NULLS LAST, c.identifier, coalesce(e.visible, false)) AS sublayers
    FROM product_edges e JOIN pub c ON c.dp_id = e.child_id
    WHERE e.edge_kind = 'list'
    GROUP BY e.parent_id
)
SELECT l.dp_id, l.dtype, l.identifier, coalesce(l.title, l.identifier) AS title, 255 AS opacity, s.sublayers
FROM pub l JOIN subs s ON s.parent_id = l.dp_id
WHERE l.dtype IN ('layergroup', 'map')
