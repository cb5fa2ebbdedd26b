-- Feature-info dependencies whose data links reach exactly one distinct database URL.
WITH urls AS (
    SELECT DISTINCT d.dep_id, p.db_service_url AS url
    FROM dependencies d, unnest(d.links) AS u(l)
    JOIN products p ON p.dp_id = u.l.dsv_id AND p.dtype = 'datasetview'
    WHERE d.dtype = 'featureinfo' AND u.l.relation_type = '2_data' AND p.db_service_url IS NOT NULL
)
SELECT dep_id AS dependency_id, min(url) AS db_service_url FROM urls GROUP BY dep_id HAVING count(*) = 1
