-- Published type and constraints of every dataset-view field by the source type map.
WITH f AS (
    SELECT p.dp_id, u.f.field_id AS field_id, u.f.name AS name, u.f.type_name AS t,
           u.f.str_length AS len
    FROM products p, unnest(p.fields) AS u(f)
    WHERE p.dtype = 'datasetview'
)
SELECT dp_id, field_id, name,
       CASE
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
           ELSE 'text'
       END AS data_type,
       CASE
           WHEN t = 'int2' THEN '{"min": -32768, "max": 32767}'
           WHEN t IN ('int4', 'cardinal_number') THEN '{"min": -2147483648, "max": 2147483647}'
           WHEN t = 'oid' THEN '{"min": -9007199254740991, "max": 9007199254740991}'
           WHEN t IN ('float4', 'float8') THEN '{"pattern": "[0-9]+([\\.,][0-9]+)?"}'
           WHEN t = 'numeric' THEN '{"numeric_precision": 40, "numeric_scale": 20}'
           WHEN t = 'varchar' AND len IS NOT NULL THEN '{"maxlength": ' || len || '}'
       END AS constraints,
       t IS NULL AS missing,
       t IS NULL OR t NOT IN ('bool', 'yes_or_no', 'int2', 'int4', 'cardinal_number', 'int8', 'oid',
                              'float4', 'float8', 'numeric', 'char', 'text', 'character_data',
                              'varchar', 'date', 'time', 'timestamp', 'timestamptz', 'uuid',
                              'json', 'jsonb') AS defaulted
FROM f
