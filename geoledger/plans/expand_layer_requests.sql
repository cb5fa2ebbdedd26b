-- Requested map layers expanded to the ordered leaves drawn, with opacities multiplied along each path.
WITH RECURSIVE p AS (
    SELECT dp_id, dtype, identifier, CAST(coalesce(transparency, 0) AS HUGEINT) AS tr FROM products
), kids AS (
    SELECT parent_id, edge_kind, child_id, min(sort) AS s
    FROM product_edges WHERE child_id IS NOT NULL GROUP BY parent_id, edge_kind, child_id
), walk(root_id, dp_id, dtype, identifier, num, den, path, depth) AS (
    SELECT dp_id, dp_id, dtype, identifier, 100 - tr, CAST(100 AS HUGEINT),
           []::STRUCT(n BOOLEAN, s INTEGER, i VARCHAR)[], 0
    FROM p
    UNION ALL
    SELECT w.root_id, c.dp_id, c.dtype, c.identifier, w.num * (100 - c.tr), w.den * 100,
           list_append(w.path, {'n': k.s IS NULL, 's': k.s, 'i': c.identifier}), w.depth + 1
    FROM walk w
    JOIN kids k ON k.parent_id = w.dp_id
               AND k.edge_kind = CASE WHEN w.dtype IN ('layergroup', 'map') THEN 'list'
                                      WHEN w.dtype = 'facadelayer' THEN 'facade' END
    JOIN p c ON c.dp_id = k.child_id
    WHERE w.depth < 10
), leaves AS (
    SELECT * FROM walk WHERE dtype NOT IN ('layergroup', 'map', 'facadelayer')
), req AS (
    SELECT DISTINCT req_id, layers, opacities FROM request_log WHERE action = 'getmap' AND layers IS NOT NULL
), items AS (
    SELECT req_id, k, layers[k] AS name, CAST(coalesce(opacities[k], 100) AS HUGEINT) AS req_op
    FROM req, range(1, len(layers) + 1) AS t(k)
), hits AS (
    SELECT i.req_id, i.k, l.path, l.dp_id AS leaf_id, l.identifier AS leaf, i.req_op * l.num AS pn, l.den AS pd
    FROM items i JOIN products r ON r.identifier = i.name JOIN leaves l ON l.root_id = r.dp_id
)
SELECT req_id, CAST(row_number() OVER (PARTITION BY req_id ORDER BY k, path, leaf_id) AS INTEGER) AS pos, leaf,
       CAST(pn // pd + CASE WHEN 2 * (pn % pd) > pd THEN 1
                            WHEN 2 * (pn % pd) = pd THEN (pn // pd) % 2 ELSE 0 END AS INTEGER) AS opacity
FROM hits
