-- Buildings without an address, addresses off any building, without a position, and given twice.
WITH pg_w AS (
    SELECT id, dx, dy,
           regexp_replace(regexp_replace(upper(trim(wkt)), '\s+', ' ', 'g'), ' ?([(),]) ?', '\1', 'g') AS w
    FROM (SELECT lc_id AS id, geometrie_wkt AS wkt, 0.0 AS dx, 0.0 AS dy FROM land_cover WHERE art_txt = 'building')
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
), pts AS (
    SELECT DISTINCT addr_id AS pid, lage_x AS px, lage_y AS py FROM addresses
    WHERE lage_x IS NOT NULL AND lage_y IS NOT NULL
), cand AS (
    SELECT p.pid, p.px, p.py, g.id FROM pts p JOIN pg_good g
      ON p.px BETWEEN g.xmin AND g.xmax AND p.py BETWEEN g.ymin AND g.ymax
), tests AS (
    SELECT c.pid, c.id,
           count(*) FILTER (WHERE (e.y1 > c.py) <> (e.y2 > c.py)
                            AND c.px < (e.x2 - e.x1) * (c.py - e.y1) / (e.y2 - e.y1) + e.x1) AS crossings,
           bool_or((e.x2 - e.x1) * (c.py - e.y1) = (e.y2 - e.y1) * (c.px - e.x1)
                   AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM cand c JOIN pg_edge e ON e.id = c.id
    GROUP BY c.pid, c.id
), located AS (
    SELECT pid, id FROM tests WHERE crossings % 2 = 1 OR on_edge
), known AS (
    SELECT DISTINCT ON (addr_id) * FROM addresses
), written AS (
    SELECT addr_id, count(*) OVER (PARTITION BY lower(trim(strassenname)), lower(trim(hausnummer)), lower(trim(ortschaft)), plz) AS n
    FROM known WHERE strassenname IS NOT NULL AND hausnummer IS NOT NULL AND ortschaft IS NOT NULL AND plz IS NOT NULL
)
SELECT 'building_without_address' AS rule, id AS object_id FROM pg_good WHERE id NOT IN (SELECT id FROM located)
UNION ALL SELECT 'address_off_building', pid FROM pts WHERE pid NOT IN (SELECT pid FROM located)
UNION ALL SELECT 'address_without_position', addr_id FROM known WHERE lage_x IS NULL OR lage_y IS NULL
UNION ALL SELECT 'repeated_address', addr_id FROM written WHERE n > 1
