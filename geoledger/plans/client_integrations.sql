-- Stored configuration object of each client integration on a live map with its fixed keys overwritten.
WITH live AS (
    SELECT dp_id, identifier FROM products WHERE pub_scope IS NOT NULL AND pub_scope <> 'deleted'
)
SELECT d.dep_id,
       CAST(json_merge_patch(d.notify_layers, json_object('id', d.name, 'title', d.name, 'map', live.identifier,
                                                          'cccServer', '$$CCC_BASE_URL$$/ccc-service')) AS VARCHAR) AS config
FROM dependencies d JOIN live ON live.dp_id = d.map_id
WHERE d.dtype = 'ccc' AND json_valid(d.notify_layers) AND json_type(d.notify_layers) = 'OBJECT'
