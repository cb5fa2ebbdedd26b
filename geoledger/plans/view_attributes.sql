-- Exposed attributes per dataset view in display order, geometry appended when complete.
WITH v AS (
    SELECT * FROM products WHERE dtype = 'datasetview'
), f AS (
    SELECT v.dp_id, u.f.name AS name, u.f.alias AS alias, u.f.sort AS sort, u.f.field_id AS field_id
    FROM v, unnest(v.fields) AS u(f)
    WHERE u.f.exposed
), agg AS (
    SELECT dp_id,
           list(name ORDER BY sort ASC NULLS LAST, name, field_id) AS names,
           list({'name': name, 'alias': alias} ORDER BY sort ASC NULLS LAST, name, field_id) AS props
    FROM f GROUP BY dp_id
)
SELECT v.dp_id,
       list_concat(coalesce(agg.names, []::VARCHAR[]),
                   CASE WHEN v.geo_field_name IS NOT NULL AND v.geo_type IS NOT NULL
                             AND v.geo_epsg_code IS NOT NULL THEN ['geometry'] ELSE []::VARCHAR[] END)
           AS attr_names,
       coalesce(agg.props, []::STRUCT(name VARCHAR, alias VARCHAR)[]) AS attr_props
FROM v LEFT JOIN agg USING (dp_id)
