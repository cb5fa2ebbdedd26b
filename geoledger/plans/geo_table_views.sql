-- Dataset views with a complete geometry definition.
SELECT dp_id FROM products
WHERE dtype = 'datasetview'
  AND geo_field_name IS NOT NULL AND geo_type IS NOT NULL AND geo_epsg_code IS NOT NULL
