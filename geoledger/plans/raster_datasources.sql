-- File path below the default base folder, and the fixed reference system, of each raster view.
SELECT dp_id, '/geodata' || '/' || raster_path AS datasource, 2056 AS srid
FROM products
WHERE dtype = 'rasterview' AND raster_path IS NOT NULL
