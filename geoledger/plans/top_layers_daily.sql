-- The ten most requested map layers of each UTC day.
WITH r AS (
    SELECT DISTINCT req_id, ts, layers FROM request_log WHERE action = 'getmap' AND layers IS NOT NULL
), named AS (
    SELECT DISTINCT r.req_id, CAST(timezone('UTC', r.ts) AS DATE) AS day, x.layer
    FROM r, unnest(r.layers) AS x(layer) WHERE x.layer IS NOT NULL
), counts AS (
    SELECT day, layer, count(*) AS requests FROM named GROUP BY day, layer
), ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, layer) AS INTEGER) AS rank,
           layer, requests
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
