-- Land-cover features whose envelope meets each requested feature box (touching counts).
WITH lc_w AS (
    SELECT id, dx, dy,
           regexp_replace(regexp_replace(upper(trim(wkt)), '\s+', ' ', 'g'), ' ?([(),]) ?', '\1', 'g') AS w
    FROM (SELECT lc_id AS id, geometrie_wkt AS wkt, 0.0 AS dx, 0.0 AS dy FROM land_cover)
), lc_p AS (
    SELECT id, dx, dy,
           CASE WHEN regexp_matches(w, '^POLYGON\(\(.*\)\)$')
                THEN [regexp_extract(w, '^POLYGON\(\((.*)\)\)$', 1)]
                WHEN regexp_matches(w, '^MULTIPOLYGON\(\(\(.*\)\)\)$')
                THEN string_split(regexp_extract(w, '^MULTIPOLYGON\(\(\((.*)\)\)\)$', 1), ')),((') END AS parts,
           CASE WHEN regexp_matches(w, '^POLYGON\(\(.*\)\)$') THEN 'POLYGON'
                WHEN regexp_matches(w, '^MULTIPOLYGON\(\(\(.*\)\)\)$') THEN 'MULTIPOLYGON' END AS kind
    FROM lc_w
), lc_rt AS (
    SELECT id, dx, dy, u.r.pi AS pi, u.r.ri AS ri, u.r.pts AS pts
    FROM lc_p, unnest(flatten(list_transform(parts, lambda p, pi: list_transform(string_split(p, '),('),
        lambda r, ri: {'pi': pi, 'ri': ri, 'pts': string_split(r, ',')})))) AS u(r)
), lc_ring AS (
    SELECT id, pi, ri,
           len(pts) >= 4 AND pts[1] = pts[-1]
               AND list_bool_and(list_transform(pts, lambda t: regexp_matches(t, '^[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)? [-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?$'))) AS ok,
           list_transform(pts, lambda t: TRY_CAST(split_part(t, ' ', 1) AS DOUBLE) + dx) AS xs,
           list_transform(pts, lambda t: TRY_CAST(split_part(t, ' ', 2) AS DOUBLE) + dy) AS ys
    FROM lc_rt
), lc_ring2 AS (
    SELECT *, list_sum(list_transform(range(1, len(xs)), lambda i: (xs[i] - xs[1]) * (ys[i + 1] - ys[1])
                                                       - (xs[i + 1] - xs[1]) * (ys[i] - ys[1]))) / 2 AS sa
    FROM lc_ring
), lc_agg AS (
    SELECT id, bool_and(ok) AS ok, sum(CASE WHEN ri = 1 THEN abs(sa) ELSE -abs(sa) END) AS area,
           min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax,
           count(DISTINCT pi) AS n_parts, count(*) FILTER (WHERE ri > 1) AS n_holes
    FROM lc_ring2 GROUP BY id
), lc_geom AS (
    SELECT p.id, p.kind, a.ok AND p.parts IS NOT NULL AS parsed, a.area, a.xmin, a.ymin, a.xmax, a.ymax,
           a.n_parts, a.n_holes
    FROM lc_p p LEFT JOIN lc_agg a ON a.id = p.id
), lc_good AS (
    SELECT * FROM lc_geom WHERE parsed AND area > 0
), lc_edge AS (
    SELECT r.id, r.pi, r.ri, i,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.xs[i] ELSE r.xs[i + 1] END AS x1,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.ys[i] ELSE r.ys[i + 1] END AS y1,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.xs[i + 1] ELSE r.xs[i] END AS x2,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.ys[i + 1] ELSE r.ys[i] END AS y2
    FROM lc_ring2 r JOIN lc_good g ON g.id = r.id, unnest(range(1, len(r.xs))) AS t(i)
), b AS (
    SELECT DISTINCT req_id, payload FROM request_log WHERE action = 'getfeature'
), parts AS (
    SELECT req_id, string_split(payload, ',') AS v FROM b
), boxes AS (
    SELECT req_id, TRY_CAST(trim(v[1]) AS DOUBLE) AS bx0, TRY_CAST(trim(v[2]) AS DOUBLE) AS by0,
           TRY_CAST(trim(v[3]) AS DOUBLE) AS bx1, TRY_CAST(trim(v[4]) AS DOUBLE) AS by1
    FROM parts WHERE len(v) = 4
), ok AS (
    SELECT * FROM boxes
    WHERE bx0 IS NOT NULL AND by0 IS NOT NULL AND bx1 IS NOT NULL AND by1 IS NOT NULL AND bx0 <= bx1 AND by0 <= by1
)
SELECT ok.req_id, g.id AS lc_id FROM ok JOIN lc_geom g
  ON g.parsed AND g.xmin <= ok.bx1 AND ok.bx0 <= g.xmax AND g.ymin <= ok.by1 AND ok.by0 <= g.ymax
