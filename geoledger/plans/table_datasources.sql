-- Database source of each dataset view with complete database and geometry settings.
SELECT dp_id, db_service_url AS dbconnection,
       schema_name || '.' || coalesce(row_filter_view_name, table_name) AS data_set_name,
       id_field_name AS primary_key, geo_field_name AS geometry_field, geo_type AS geometry_type,
       geo_epsg_code AS srid
FROM products
WHERE dtype = 'datasetview'
  AND db_service_url IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
  AND geo_field_name IS NOT NULL AND geo_type IS NOT NULL AND geo_epsg_code IS NOT NULL
