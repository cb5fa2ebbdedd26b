-- Every permission of every role with its holders and its use.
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
), rr AS (
    SELECT rid AS resource_id, role_name, max(lvl) AS perm_level FROM everything GROUP BY rid, role_name
), named AS (
    SELECT rr.role_name AS role, p.identifier AS resource, rr.perm_level = '2_read_write' AS w
    FROM rr JOIN products p ON p.dp_id = rr.resource_id
    UNION ALL
    SELECT rr.role_name, split_part(d.name, '.', 1), rr.perm_level = '2_read_write'
    FROM rr JOIN dependencies d ON d.dep_id = rr.resource_id
), rp AS (
    SELECT role, resource, bool_or(w) AS writable FROM named GROUP BY role, resource
), via AS (
    SELECT DISTINCT u.name AS user_name, r.name AS role
    FROM principals u, unnest(u.role_ids) AS x(rid) JOIN roles r ON r.principal_id = x.rid WHERE u.kind = 'user'
    UNION
    SELECT DISTINCT u.name, r.name
    FROM principals u, unnest(u.group_ids) AS x(gid)
    JOIN principals g ON g.principal_id = x.gid AND g.kind = 'group', unnest(g.role_ids) AS y(rid)
    JOIN roles r ON r.principal_id = y.rid WHERE u.kind = 'user'
), req AS (
    SELECT DISTINCT ON (req_id) req_id, ts, user_name, action, layers FROM request_log WHERE status < 400 AND layers IS NOT NULL
), uses AS (
    SELECT DISTINCT v.role, u.l AS resource, q.req_id, q.ts, q.action
    FROM req q JOIN via v ON v.user_name = q.user_name, unnest(q.layers) AS u(l)
), n AS (
    SELECT role, resource, count(*) FILTER (WHERE action <> 'edit') AS reads, count(*) FILTER (WHERE action = 'edit') AS writes,
           max(ts) AS last_used
    FROM uses GROUP BY role, resource
), h AS (
    SELECT role, count(*) AS holders FROM via GROUP BY role
)
SELECT rp.role, rp.resource, rp.writable, coalesce(h.holders, 0) AS holders, coalesce(n.reads, 0) AS reads,
       coalesce(n.writes, 0) AS writes, n.last_used,
       CASE WHEN h.holders IS NULL THEN 'no_holder' WHEN n.role IS NULL THEN 'unused'
            WHEN rp.writable AND n.writes = 0 THEN 'write_unused' ELSE 'in_use' END AS finding
FROM rp LEFT JOIN h ON h.role = rp.role LEFT JOIN n ON n.role = rp.role AND n.resource = rp.resource
