-- Final clean request table: one row per request id with its UTC day.
SELECT DISTINCT req_id, ts, received_at, user_name, client, action, layers, opacities, x, y, resolution,
       payload, status, CAST(timezone('UTC', ts) AS DATE) AS day
FROM request_log
