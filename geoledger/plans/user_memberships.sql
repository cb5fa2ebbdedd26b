-- Every user with the sorted distinct names of their groups and direct roles, NULL when none resolves.
WITH u AS (SELECT * FROM principals WHERE kind = 'user'),
g AS (
    SELECT u.principal_id, list(DISTINCT p.name ORDER BY p.name) AS names
    FROM u, unnest(u.group_ids) AS x(gid) JOIN principals p ON p.principal_id = x.gid AND p.kind = 'group'
    GROUP BY u.principal_id
), r AS (
    SELECT u.principal_id, list(DISTINCT p.name ORDER BY p.name) AS names
    FROM u, unnest(u.role_ids) AS x(rid) JOIN principals p ON p.principal_id = x.rid AND p.kind = 'role'
    GROUP BY u.principal_id
)
SELECT u.principal_id, u.name, g.names AS groups, r.names AS roles
FROM u LEFT JOIN g USING (principal_id) LEFT JOIN r USING (principal_id)
