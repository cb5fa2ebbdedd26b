-- Dataset views whose highest granted level over all roles is read-write.
WITH g AS (
    SELECT u.g.product_id AS dp_id, max(u.g.level) AS top
    FROM principals r, unnest(r.grants) AS u(g)
    WHERE r.kind = 'role'
    GROUP BY u.g.product_id
)
SELECT g.dp_id, true AS creatable, true AS updatable, true AS deletable
FROM g JOIN products p ON p.dp_id = g.dp_id AND p.dtype = 'datasetview'
WHERE g.top = '2_read_write'
