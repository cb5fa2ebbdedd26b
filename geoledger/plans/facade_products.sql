-- Published facades with their published children in display order, once per list edge naming them.
WITH RECURSIVE live AS (
    SELECT * FROM products WHERE pub_scope IN ('root', 'child')
), reach(dp_id) AS (
    SELECT dp_id FROM live WHERE pub_scope = 'root'
    UNION
    SELECT e.child_id FROM product_edges e JOIN reach r ON e.parent_id = r.dp_id
    JOIN live l ON l.dp_id = e.child_id
), pub AS (
    SELECT * FROM live WHERE dp_id IN (SELECT dp_id FROM reach)
), kids AS (
    SELECT e.parent_id, e.child_id, min(e.sort) AS s
    FROM product_edges e JOIN pub c ON c.dp_id = e.child_id AND c.dtype = 'datasetview'
    WHERE e.edge_kind = 'facade'
    GROUP BY e.parent_id, e.child_id
), subs AS (
    SELECT k.parent_id, list(c.identifier ORDER BY k.s ASC NULLS LAST, c.identifier) AS sublayers
    FROM kids k JOIN products c ON c.dp_id = k.child_id
    GROUP BY k.parent_id
), fac AS (
    SELECT f.dp_id, f.identifier, coalesce(f.title, f.identifier) AS title,
           CAST(round_even(255.0 - f.transparency * 255.0 / 100, 0) AS INTEGER) AS opacity, s.sublayers
    FROM pub f JOIN subs s ON s.parent_id = f.dp_id
    WHERE f.dtype = 'facadelayer'
), parents AS (
    SELECT child_id FROM product_edges WHERE edge_kind = 'list'
)
SELECT fac.* FROM fac JOIN parents p ON p.child_id = fac.dp_id
UNION ALL
SELECT fac.* FROM fac WHERE dp_id NOT IN (SELECT child_id FROM parents WHERE child_id IS NOT NULL)
