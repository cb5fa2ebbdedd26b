-- Level of each role on each product or dependency, from direct grants and readable children or links.
WITH roles AS (
    SELECT * FROM principals WHERE kind = 'role'
), direct AS (
    SELECT u.g.product_id AS rid, r.name AS role_name, max(u.g.level) AS lvl
    FROM roles r, unnest(r.grants) AS u(g)
    GROUP BY u.g.product_id, r.name
), fe AS (
    SELECT DISTINCT e.parent_id, e.child_id FROM product_edges e
    JOIN products p ON p.dp_id = e.parent_id AND p.dtype = 'facadelayer'
    WHERE e.edge_kind = 'facade'
), fe_n AS (
    SELECT parent_id, count(*) AS n FROM fe GROUP BY parent_id
), fac AS (
    SELECT fe.parent_id AS rid, d.role_name, '1_read' AS lvl
    FROM fe JOIN direct d ON d.rid = fe.child_id JOIN fe_n ON fe_n.parent_id = fe.parent_id
    GROUP BY fe.parent_id, d.role_name, fe_n.n
    HAVING count(DISTINCT fe.child_id) = fe_n.n
), member_levels AS (
    SELECT * FROM direct UNION ALL SELECT * FROM fac
), lists AS (
    SELECT DISTINCT e.parent_id AS rid, m.role_name, '1_read' AS lvl
    FROM product_edges e
    JOIN products p ON p.dp_id = e.parent_id AND p.dtype IN ('layergroup', 'map')
    JOIN member_levels m ON m.rid = e.child_id
    WHERE e.edge_kind = 'list'
), deps AS (
    SELECT DISTINCT d.dep_id AS rid, g.role_name, '1_read' AS lvl
    FROM dependencies d, unnest(d.links) AS u(l)
    JOIN direct g ON g.rid = u.l.dsv_id
), everything AS (
    SELECT * FROM direct UNION ALL SELECT * FROM fac UNION ALL SELECT * FROM lists UNION ALL SELECT * FROM deps
)
SELECT rid AS resource_id, role_name, max(lvl) AS perm_level FROM everything GROUP BY rid, role_name
