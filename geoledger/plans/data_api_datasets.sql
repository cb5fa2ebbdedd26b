-- Dataset descriptors for the feature data service.
WITH RECURSIVE live AS (
    SELECT * FROM products WHERE pub_scope IN ('root', 'child')
), reach(dp_id) AS (
    SELECT dp_id FROM live WHERE pub_scope = 'root'
    UNION
    SELECT e.child_id FROM product_edges e JOIN reach r ON e.parent_id = r.dp_id
    JOIN live l ON l.dp_id = e.child_id
), v AS (
    SELECT * FROM products p
    WHERE dtype = 'datasetview'
      AND (service_download OR dp_id IN (SELECT dp_id FROM reach))
      AND db_service_url IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
      AND geo_field_name IS NOT NULL AND geo_type IS NOT NULL AND geo_epsg_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM unnest(p.fields) AS u(f) WHERE u.f.exposed AND u.f.type_name IS NULL)
), f AS (
    SELECT v.dp_id, u.f.field_id AS field_id, u.f.name AS name, u.f.type_name AS t,
           u.f.str_length AS len, u.f.sort AS sort
    FROM v, unnest(v.fields) AS u(f) WHERE u.f.exposed
), agg AS (
    SELECT dp_id, list({'name': name,
        'data_type': CASE
           WHEN t IN ('bool', 'yes_or_no') THEN 'boolean'
           WHEN t = 'int2' THEN 'smallint'
           WHEN t IN ('int4', 'cardinal_number') THEN 'integer'
           WHEN t IN ('int8', 'oid') THEN 'bigint'
           WHEN t = 'float4' THEN 'real'
           WHEN t = 'float8' THEN 'double precision'
           WHEN t = 'numeric' THEN 'numeric'
           WHEN t = 'char' THEN 'character'
           WHEN t IN ('text', 'character_data') THEN 'text'
           WHEN t = 'varchar' THEN 'character varying'
           WHEN t IN ('date', 'time', 'uuid', 'json', 'jsonb') THEN t
           WHEN t = 'timestamp' THEN 'timestamp without time zone'
           WHEN t = 'timestamptz' THEN 'timestamp with time zone'
           ELSE 'text' END,
        'constraints': CASE
           WHEN t = 'int2' THEN '{"min": -32768, "max": 32767}'
           WHEN t IN ('int4', 'cardinal_number') THEN '{"min": -2147483648, "max": 2147483647}'
           WHEN t = 'oid' THEN '{"min": -9007199254740991, "max": 9007199254740991}'
           WHEN t IN ('float4', 'float8') THEN '{"pattern": "[0-9]+([\\.,][0-9]+)?"}'
           WHEN t = 'numeric' THEN '{"numeric_precision": 40, "numeric_scale": 20}'
           WHEN t = 'varchar' AND len IS NOT NULL THEN '{"maxlength": ' || len || '}' END}
        ORDER BY sort ASC NULLS LAST, name, field_id) AS fields
    FROM f GROUP BY dp_id
)
SELECT v.dp_id, v.identifier AS name, v.db_service_url AS db_url, v.db_service_url || '_write' AS db_write_url,
       v.schema_name AS schema, coalesce(v.row_filter_view_name, v.table_name) AS table_name,
       v.id_field_name AS primary_key, v.geo_field_name AS geometry_column, v.geo_type AS geometry_type,
       v.geo_epsg_code AS srid,
       coalesce(agg.fields, []::STRUCT(name VARCHAR, data_type VARCHAR, constraints VARCHAR)[]) AS fields
FROM v LEFT JOIN agg USING (dp_id)
