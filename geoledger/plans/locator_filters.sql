-- One row per element of the locator array of each client integration on a live map.
WITH live AS (
    SELECT dp_id FROM products WHERE pub_scope IS NOT NULL AND pub_scope <> 'deleted'
), d AS (
    SELECT d.dep_id, d.locator_layers AS arr
    FROM dependencies d JOIN live ON live.dp_id = d.map_id
    WHERE d.dtype = 'ccc' AND json_valid(d.locator_layers) AND json_type(d.locator_layers) = 'ARRAY'
)
SELECT dep_id, CAST(k - 1 AS INTEGER) AS pos, CAST(json_extract(arr, '$[' || (k - 1) || ']') AS VARCHAR) AS filter
FROM d, range(1, CAST(json_array_length(arr) AS BIGINT) + 1) AS t(k)
