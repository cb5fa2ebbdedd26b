-- Every group with the sorted distinct names of its roles, NULL when none resolves.
WITH gr AS (SELECT * FROM principals WHERE kind = 'group'),
r AS (
    SELECT gr.principal_id, list(DISTINCT p.name ORDER BY p.name) AS names
    FROM gr, unnest(gr.role_ids) AS x(rid) JOIN principals p ON p.principal_id = x.rid AND p.kind = 'role'
    GROUP BY gr.principal_id
)
SELECT gr.principal_id, gr.name, r.names AS roles FROM gr LEFT JOIN r USING (principal_id)
