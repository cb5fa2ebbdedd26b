-- Final hourly request counts per requested map layer over the whole log, late rows included.
WITH r AS (
    SELECT DISTINCT req_id, ts, layers FROM request_log WHERE action = 'getmap' AND layers IS NOT NULL
), named AS (
    SELECT DISTINCT r.req_id, timezone('UTC', date_trunc('hour', timezone('UTC', r.ts))) AS window_start, x.layer
    FROM r, unnest(r.layers) AS x(layer) WHERE x.layer IS NOT NULL
)
SELECT window_start, layer, count(*) AS requests FROM named GROUP BY window_start, layer
