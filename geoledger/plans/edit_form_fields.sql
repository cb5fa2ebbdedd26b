-- Exposed fields of each dataset view as edit-form entries in display order.
WITH f AS (
    SELECT p.dp_id, u.f.name AS name, u.f.alias AS alias, u.f.type_name AS type_name,
           u.f.sort AS sort, u.f.field_id AS field_id
    FROM products p, unnest(p.fields) AS u(f)
    WHERE p.dtype = 'datasetview' AND u.f.exposed
)
SELECT dp_id,
       list({'id': name, 'name': coalesce(alias, name),
             'type': CASE WHEN type_name = 'date' THEN 'date'
                          WHEN type_name = 'bool' THEN 'boolean'
                          WHEN type_name IN ('int2', 'int4', 'int8') THEN 'number'
                          ELSE 'text' END}
            ORDER BY sort ASC NULLS LAST, name, field_id) AS fields
FROM f GROUP BY dp_id
