-- The display dependency of each dataset view per dependency type: greatest id in binary text order.
SELECT u.l.dsv_id AS dsv_id, d.dtype, max(d.dep_id COLLATE "binary") AS dependency_id
FROM dependencies d, unnest(d.links) AS u(l)
WHERE u.l.relation_type = '1_display' AND u.l.dsv_id IS NOT NULL
GROUP BY u.l.dsv_id, d.dtype
