-- Heights sampled at 100 equal steps along each requested profile line, by bilinear interpolation.
WITH lines AS (
    SELECT DISTINCT req_id, payload FROM request_log WHERE action = 'profile'
), norm AS (
    SELECT req_id, regexp_replace(regexp_replace(upper(trim(payload)), '\s+', ' ', 'g'), ' ?([(),]) ?', '\1', 'g') AS w
    FROM lines
), pts AS (
    SELECT req_id, string_split(regexp_extract(w, '^LINESTRING\((.*)\)$', 1), ',') AS p
    FROM norm WHERE regexp_matches(w, '^LINESTRING\(.*\)$')
), ok AS (
    SELECT req_id,
           list_transform(p, lambda t: CAST(split_part(t, ' ', 1) AS DOUBLE)) AS xs,
           list_transform(p, lambda t: CAST(split_part(t, ' ', 2) AS DOUBLE)) AS ys
    FROM pts
    WHERE len(p) >= 2 AND list_bool_and(list_transform(p, lambda t:
        regexp_matches(t, '^[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)? [-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?$')))
), segs AS (
    SELECT *, list_transform(range(1, len(xs)),
                             lambda k: sqrt(power(xs[k + 1] - xs[k], 2) + power(ys[k + 1] - ys[k], 2))) AS seg
    FROM ok
), cums AS (
    SELECT *, list_transform(range(0, len(seg) + 1), lambda k: coalesce(list_sum(seg[1:k]), 0.0)) AS cum,
           list_sum(seg) AS length
    FROM segs
), samples AS (
    SELECT c.req_id, CAST(i AS INTEGER) AS i, i * c.length / 99 AS distance, c.xs, c.ys, c.seg, c.cum
    FROM cums c, range(0, 100) AS r(i)
), located AS (
    SELECT *, greatest(0, least(len(seg) - 1, len(list_filter(cum[2:], lambda x: x <= distance)))) + 1 AS js
    FROM samples
), placed AS (
    SELECT req_id, i, distance,
           xs[js] + t * (xs[js + 1] - xs[js]) AS x, ys[js] + t * (ys[js + 1] - ys[js]) AS y
    FROM (SELECT *, least(1.0, greatest(0.0, CASE WHEN seg[js] > 0 THEN (distance - cum[js]) / seg[js] ELSE 0.0 END)) AS t
          FROM located)
), grid AS (
    SELECT *, (x - 2480012.5) / 25 AS u, (y - 1070012.5) / 25 AS v,
           CAST(floor((x - 2480012.5) / 25) AS BIGINT) AS c0, CAST(floor((y - 1070012.5) / 25) AS BIGINT) AS r0
    FROM placed
)
SELECT g.req_id, g.i, g.distance, g.x, g.y,
       h00.height * (1 - (u - c0)) * (1 - (v - r0)) + h10.height * (u - c0) * (1 - (v - r0))
       + h01.height * (1 - (u - c0)) * (v - r0) + h11.height * (u - c0) * (v - r0) AS height
FROM grid g
LEFT JOIN terrain_cells h00 ON h00.col = g.c0 AND h00.row = g.r0
LEFT JOIN terrain_cells h10 ON h10.col = g.c0 + 1 AND h10.row = g.r0
LEFT JOIN terrain_cells h01 ON h01.col = g.c0 AND h01.row = g.r0 + 1
LEFT JOIN terrain_cells h11 ON h11.col = g.c0 + 1 AND h11.row = g.r0 + 1
