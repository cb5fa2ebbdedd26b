-- Terrain height at each elevation request point by bilinear interpolation of the 25 m grid.
WITH p AS (
    SELECT DISTINCT req_id, x, y FROM request_log WHERE action = 'elevation' AND x IS NOT NULL AND y IS NOT NULL
), q AS (
    SELECT *, (x - 2480012.5) / 25 AS u, (y - 1070012.5) / 25 AS v FROM p
), c AS (
    SELECT *, CAST(floor(u) AS BIGINT) AS c0, CAST(floor(v) AS BIGINT) AS r0 FROM q
)
SELECT c.req_id, c.x, c.y,
       h00.height * (1 - (u - c0)) * (1 - (v - r0)) + h10.height * (u - c0) * (1 - (v - r0))
       + h01.height * (1 - (u - c0)) * (v - r0) + h11.height * (u - c0) * (v - r0) AS height
FROM c
LEFT JOIN terrain_cells h00 ON h00.col = c.c0 AND h00.row = c.r0
LEFT JOIN terrain_cells h10 ON h10.col = c.c0 + 1 AND h10.row = c.r0
LEFT JOIN terrain_cells h01 ON h01.col = c.c0 AND h01.row = c.r0 + 1
LEFT JOIN terrain_cells h11 ON h11.col = c.c0 + 1 AND h11.row = c.r0 + 1
