-- Report attached to each dataset view through its display dependency of report type.
WITH disp AS (
    SELECT u.l.dsv_id AS dsv_id, max(d.dep_id COLLATE "binary") AS dep_id
    FROM dependencies d, unnest(d.links) AS u(l)
    WHERE u.l.relation_type = '1_display' AND u.l.dsv_id IS NOT NULL AND d.dtype = 'report'
    GROUP BY u.l.dsv_id
)
SELECT disp.dsv_id, d.name AS report_name FROM disp JOIN dependencies d ON d.dep_id = disp.dep_id
