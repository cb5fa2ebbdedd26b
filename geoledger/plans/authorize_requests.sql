-- Label each logged request allowed, denied or unknown-user against the effective permissions.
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
), users AS (
    SELECT * FROM principals WHERE kind = 'user'
), user_roles AS (
    SELECT u.name AS user_name, r.name AS role_name
    FROM users u, unnest(u.role_ids) AS x(rid) JOIN principals r ON r.principal_id = x.rid AND r.kind = 'role'
    UNION ALL
    SELECT u.name, r.name
    FROM users u, unnest(u.group_ids) AS x(gid)
    JOIN principals g ON g.principal_id = x.gid AND g.kind = 'group',
    unnest(g.role_ids) AS y(rid)
    JOIN principals r ON r.principal_id = y.rid AND r.kind = 'role'
), ep AS (
    SELECT ur.user_name, rp.resource, bool_or(rp.writable) AS writable
    FROM user_roles ur JOIN rp ON rp.role = ur.role_name
    GROUP BY ur.user_name, rp.resource
), req AS (
    SELECT DISTINCT req_id, user_name, action, layers FROM request_log
), checked AS (
    SELECT req.req_id,
           bool_and(ep.resource IS NOT NULL AND (req.action <> 'edit' OR ep.writable)) AS ok
    FROM req, unnest(req.layers) AS x(layer)
    LEFT JOIN ep ON ep.user_name = req.user_name AND ep.resource = x.layer
    GROUP BY req.req_id
)
SELECT req.req_id, req.user_name, req.action,
       CASE WHEN req.user_name IS NOT NULL AND req.user_name NOT IN (SELECT name FROM users) THEN 'unknown_user'
            WHEN coalesce(checked.ok, true) THEN 'allowed'
            ELSE 'denied' END AS decision
FROM req LEFT JOIN checked USING (req_id)
