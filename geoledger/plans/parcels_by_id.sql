-- The parcel each locate request names, with descriptive columns.
WITH cur AS (
    SELECT * FROM parcels QUALIFY row_number() OVER (PARTITION BY egrid ORDER BY imported_at DESC) = 1
), pg_w AS (
    SELECT id, dx, dy,
           regexp_replace(regexp_replace(upper(trim(wkt)), '\s+', ' ', 'g'), ' ?([(),]) ?', '\1', 'g') AS w
    FROM (SELECT egrid AS id, geometrie_wkt AS wkt,
           CASE WHEN srid = 21781 THEN 2000000.0 ELSE 0.0 END AS dx,
           CASE WHEN srid = 21781 THEN 1000000.0 ELSE 0.0 END AS dy
    FROM parcels QUALIFY row_number() OVER (PARTITION BY egrid ORDER BY imported_at DESC) = 1)
), pg_p AS (
    SELECT id, dx, dy,
           CASE WHEN regexp_matches(w, '^POLYGON\(\(.*\)\)$')
                THEN [regexp_extract(w, '^POLYGON\(\((.*)\)\)$', 1)]
                WHEN regexp_matches(w, '^MULTIPOLYGON\(\(\(.*\)\)\)$')
                THEN string_split(regexp_extract(w, '^MULTIPOLYGON\(\(\((.*)\)\)\)$', 1), ')),((') END AS parts,
           CASE WHEN regexp_matches(w, '^POLYGON\(\(.*\)\)$') THEN 'POLYGON'
                WHEN regexp_matches(w, '^MULTIPOLYGON\(\(\(.*\)\)\)$') THEN 'MULTIPOLYGON' END AS kind
    FROM pg_w
), pg_rt AS (
    SELECT id, dx, dy, u.r.pi AS pi, u.r.ri AS ri, u.r.pts AS pts
    FROM pg_p, unnest(flatten(list_transform(parts, lambda p, pi: list_transform(string_split(p, '),('),
        lambda r, ri: {'pi': pi, 'ri': ri, 'pts': string_split(r, ',')})))) AS u(r)
), pg_ring AS (
    SELECT id, pi, ri,
           len(pts) >= 4 AND pts[1] = pts[-1]
               AND list_bool_and(list_transform(pts, lambda t: regexp_matches(t, '^[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)? [-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?$'))) AS ok,
           list_transform(pts, lambda t: TRY_CAST(split_part(t, ' ', 1) AS DOUBLE) + dx) AS xs,
           list_transform(pts, lambda t: TRY_CAST(split_part(t, ' ', 2) AS DOUBLE) + dy) AS ys
    FROM pg_rt
), pg_ring2 AS (
    SELECT *, list_sum(list_transform(range(1, len(xs)), lambda i: (xs[i] - xs[1]) * (ys[i + 1] - ys[1])
                                                       - (xs[i + 1] - xs[1]) * (ys[i] - ys[1]))) / 2 AS sa
    FROM pg_ring
), pg_agg AS (
    SELECT id, bool_and(ok) AS ok, sum(CASE WHEN ri = 1 THEN abs(sa) ELSE -abs(sa) END) AS area,
           min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax,
           count(DISTINCT pi) AS n_parts, count(*) FILTER (WHERE ri > 1) AS n_holes
    FROM pg_ring2 GROUP BY id
), pg_geom AS (
    SELECT p.id, p.kind, a.ok AND p.parts IS NOT NULL AS parsed, a.area, a.xmin, a.ymin, a.xmax, a.ymax,
           a.n_parts, a.n_holes
    FROM pg_p p LEFT JOIN pg_agg a ON a.id = p.id
), pg_good AS (
    SELECT * FROM pg_geom WHERE parsed AND area > 0
), pg_edge AS (
    SELECT r.id, r.pi, r.ri, i,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.xs[i] ELSE r.xs[i + 1] END AS x1,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.ys[i] ELSE r.ys[i + 1] END AS y1,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.xs[i + 1] ELSE r.xs[i] END AS x2,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.ys[i + 1] ELSE r.ys[i] END AS y2
    FROM pg_ring2 r JOIN pg_good g ON g.id = r.id, unnest(range(1, len(r.xs))) AS t(i)
), keys AS (
    SELECT DISTINCT req_id, payload ->> '$.egrid' AS egrid FROM request_log
    WHERE action = 'locate' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.egrid') = 'VARCHAR'
)
SELECT k.req_id, k.egrid, c.nummer, c.art_txt, c.flaechenmass, m.gemeindename || ' (' || CAST(c.bfs_nr AS VARCHAR) || ')' AS gemeinde,
       r.aname AS grundbuch, g.xmin, g.ymin, g.xmax, g.ymax
FROM keys k JOIN cur c ON c.egrid = k.egrid JOIN pg_good g ON g.id = k.egrid
JOIN municipalities m ON m.bfs_nr = c.bfs_nr JOIN registry_districts r ON r.nbident = c.nbident
