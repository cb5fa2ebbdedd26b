-- Feature-info settings per dataset view from its display dependency of feature-info type.
WITH disp AS (
    SELECT u.l.dsv_id AS dsv_id, max(d.dep_id COLLATE "binary") AS dep_id
    FROM dependencies d, unnest(d.links) AS u(l)
    WHERE u.l.relation_type = '1_display' AND u.l.dsv_id IS NOT NULL AND d.dtype = 'featureinfo'
    GROUP BY u.l.dsv_id
), urls AS (
    SELECT DISTINCT d.dep_id, p.db_service_url AS url
    FROM dependencies d, unnest(d.links) AS u(l)
    JOIN products p ON p.dp_id = u.l.dsv_id AND p.dtype = 'datasetview'
    WHERE d.dtype = 'featureinfo' AND u.l.relation_type = '2_data' AND p.db_service_url IS NOT NULL
), uniq AS (
    SELECT dep_id, min(url) AS url FROM urls GROUP BY dep_id HAVING count(*) = 1
), t AS (
    SELECT disp.dsv_id, d.*, uniq.url,
           CASE WHEN d.sql_query IS NOT NULL THEN 'sql'
                WHEN d.py_module_name IS NOT NULL THEN 'module' ELSE 'wms' END AS type
    FROM disp JOIN dependencies d ON d.dep_id = disp.dep_id
    LEFT JOIN uniq ON uniq.dep_id = d.dep_id
)
SELECT dsv_id, type,
       CASE WHEN type = 'sql' THEN coalesce(url, 'err-no-db-url') END AS db_url,
       CASE WHEN type = 'sql' THEN regexp_replace(base64(encode(sql_query)), '([A-Za-z0-9+/]{76})', '\1' || chr(10), 'g') END AS sql_base64,
       CASE WHEN type = 'module' THEN py_module_name END AS module,
       regexp_replace(base64(encode(display_template)), '([A-Za-z0-9+/]{76})', '\1' || chr(10), 'g') AS template_base64
FROM t
