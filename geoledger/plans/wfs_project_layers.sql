-- Downloadable dataset views with an exposed field and a complete database source, for the feature project.
WITH v AS (
    SELECT * FROM products
    WHERE dtype = 'datasetview' AND service_download
      AND db_service_url IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
      AND geo_field_name IS NOT NULL AND geo_type IS NOT NULL AND geo_epsg_code IS NOT NULL
), f AS (
    SELECT v.dp_id, u.f.name AS name, u.f.alias AS alias, u.f.sort AS sort, u.f.field_id AS field_id
    FROM v, unnest(v.fields) AS u(f) WHERE u.f.exposed
), agg AS (
    SELECT dp_id, list({'name': name, 'alias': alias} ORDER BY sort ASC NULLS LAST, name, field_id) AS props
    FROM f GROUP BY dp_id
)
SELECT v.dp_id, v.identifier AS name, coalesce(v.title, v.identifier) AS title, agg.props AS attributes,
       'service=' || v.db_service_url AS dbconnection, v.schema_name AS schema,
       coalesce(v.row_filter_view_name, v.table_name) AS table_name, v.id_field_name AS unique_key,
       v.geo_field_name AS geometry_field, v.geo_type AS geometry_type, v.geo_epsg_code AS srid
FROM v JOIN agg USING (dp_id)
