-- Downloadable dataset views with geometry and their attribute names (exposed fields, then geometry).
WITH v AS (
    SELECT * FROM products
    WHERE dtype = 'datasetview' AND service_download
      AND geo_field_name IS NOT NULL AND geo_type IS NOT NULL AND geo_epsg_code IS NOT NULL
), f AS (
    SELECT v.dp_id, u.f.name AS name, u.f.sort AS sort, u.f.field_id AS field_id
    FROM v, unnest(v.fields) AS u(f) WHERE u.f.exposed
), agg AS (
    SELECT dp_id, list(name ORDER BY sort ASC NULLS LAST, name, field_id) AS names FROM f GROUP BY dp_id
)
SELECT v.dp_id, v.identifier AS name, list_concat(coalesce(agg.names, []::VARCHAR[]), ['geometry']) AS attributes
FROM v LEFT JOIN agg USING (dp_id)
