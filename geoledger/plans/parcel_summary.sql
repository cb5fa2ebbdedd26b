-- One fact row per current land parcel: labels, area, addresses, rights, land cover and place names.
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
), inside AS (
    SELECT pid AS addr_id, id AS egrid FROM tests WHERE crossings % 2 = 1 AND NOT on_edge
),
land AS (SELECT g.* FROM pg_good g JOIN cur c ON c.egrid = g.id WHERE c.art_txt = 'Liegenschaft'),
rgt AS (SELECT g.* FROM pg_good g JOIN cur c ON c.egrid = g.id WHERE c.art_txt <> 'Liegenschaft'),
land_good AS (SELECT * FROM land), land_edge AS (SELECT * FROM pg_edge WHERE id IN (SELECT id FROM land)),
rgt_good AS (SELECT * FROM rgt), rgt_edge AS (SELECT * FROM pg_edge WHERE id IN (SELECT id FROM rgt)),
lc_w AS (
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
),
pn_w AS (
    SELECT id, dx, dy,
           regexp_replace(regexp_replace(upper(trim(wkt)), '\s+', ' ', 'g'), ' ?([(),]) ?', '\1', 'g') AS w
    FROM (SELECT pn_id AS id, geometrie_wkt AS wkt, 0.0 AS dx, 0.0 AS dy FROM place_names)
), pn_p AS (
    SELECT id, dx, dy,
           CASE WHEN regexp_matches(w, '^POLYGON\(\(.*\)\)$')
                THEN [regexp_extract(w, '^POLYGON\(\((.*)\)\)$', 1)]
                WHEN regexp_matches(w, '^MULTIPOLYGON\(\(\(.*\)\)\)$')
                THEN string_split(regexp_extract(w, '^MULTIPOLYGON\(\(\((.*)\)\)\)$', 1), ')),((') END AS parts,
           CASE WHEN regexp_matches(w, '^POLYGON\(\(.*\)\)$') THEN 'POLYGON'
                WHEN regexp_matches(w, '^MULTIPOLYGON\(\(\(.*\)\)\)$') THEN 'MULTIPOLYGON' END AS kind
    FROM pn_w
), pn_rt AS (
    SELECT id, dx, dy, u.r.pi AS pi, u.r.ri AS ri, u.r.pts AS pts
    FROM pn_p, unnest(flatten(list_transform(parts, lambda p, pi: list_transform(string_split(p, '),('),
        lambda r, ri: {'pi': pi, 'ri': ri, 'pts': string_split(r, ',')})))) AS u(r)
), pn_ring AS (
    SELECT id, pi, ri,
           len(pts) >= 4 AND pts[1] = pts[-1]
               AND list_bool_and(list_transform(pts, lambda t: regexp_matches(t, '^[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)? [-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?$'))) AS ok,
           list_transform(pts, lambda t: TRY_CAST(split_part(t, ' ', 1) AS DOUBLE) + dx) AS xs,
           list_transform(pts, lambda t: TRY_CAST(split_part(t, ' ', 2) AS DOUBLE) + dy) AS ys
    FROM pn_rt
), pn_ring2 AS (
    SELECT *, list_sum(list_transform(range(1, len(xs)), lambda i: (xs[i] - xs[1]) * (ys[i + 1] - ys[1])
                                                       - (xs[i + 1] - xs[1]) * (ys[i] - ys[1]))) / 2 AS sa
    FROM pn_ring
), pn_agg AS (
    SELECT id, bool_and(ok) AS ok, sum(CASE WHEN ri = 1 THEN abs(sa) ELSE -abs(sa) END) AS area,
           min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax,
           count(DISTINCT pi) AS n_parts, count(*) FILTER (WHERE ri > 1) AS n_holes
    FROM pn_ring2 GROUP BY id
), pn_geom AS (
    SELECT p.id, p.kind, a.ok AND p.parts IS NOT NULL AS parsed, a.area, a.xmin, a.ymin, a.xmax, a.ymax,
           a.n_parts, a.n_holes
    FROM pn_p p LEFT JOIN pn_agg a ON a.id = p.id
), pn_good AS (
    SELECT * FROM pn_geom WHERE parsed AND area > 0
), pn_edge AS (
    SELECT r.id, r.pi, r.ri, i,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.xs[i] ELSE r.xs[i + 1] END AS x1,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.ys[i] ELSE r.ys[i + 1] END AS y1,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.xs[i + 1] ELSE r.xs[i] END AS x2,
           CASE WHEN (r.ri = 1) = (r.sa >= 0) THEN r.ys[i + 1] ELSE r.ys[i] END AS y2
    FROM pn_ring2 r JOIN pn_good g ON g.id = r.id, unnest(range(1, len(r.xs))) AS t(i)
),
ovr AS (
    SELECT x.id AS aid, y.id AS bid, y.xmin AS ox, y.ymin AS oy
    FROM land_good x JOIN rgt_good y
      ON x.xmin < y.xmax AND y.xmin < x.xmax AND x.ymin < y.ymax AND y.ymin < x.ymax 
), ovr_ae AS (
    SELECT c.aid, c.bid, e.pi, e.ri, e.i, e.x1 - c.ox AS x1, e.y1 - c.oy AS y1, e.x2 - c.ox AS x2, e.y2 - c.oy AS y2
    FROM ovr c JOIN land_edge e ON e.id = c.aid
), ovr_be AS (
    SELECT c.aid, c.bid, e.pi, e.ri, e.i, e.x1 - c.ox AS x1, e.y1 - c.oy AS y1, e.x2 - c.ox AS x2, e.y2 - c.oy AS y2
    FROM ovr c JOIN rgt_edge e ON e.id = c.bid
), ovr_at AS (
    SELECT m.aid, m.bid, m.pi, m.ri, m.i, any_value(m.x1) AS x1, any_value(m.y1) AS y1,
           any_value(m.x2) AS x2, any_value(m.y2) AS y2,
           list(q.t) FILTER (WHERE q.t > 0 AND q.t < 1) AS ts
    FROM ovr_ae m JOIN ovr_be o ON o.aid = m.aid AND o.bid = m.bid,
    LATERAL (
        SELECT (m.x2 - m.x1) * (o.y2 - o.y1) - (m.y2 - m.y1) * (o.x2 - o.x1) AS den,
               (o.x1 - m.x1) * (o.y2 - o.y1) - (o.y1 - m.y1) * (o.x2 - o.x1) AS tn,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS un,
               (m.x2 - m.x1) * (m.x2 - m.x1) + (m.y2 - m.y1) * (m.y2 - m.y1) AS rr,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS col1,
               (o.x2 - m.x1) * (m.y2 - m.y1) - (o.y2 - m.y1) * (m.x2 - m.x1) AS col2
    ) k,
    LATERAL (
        SELECT unnest(CASE
            WHEN k.den <> 0 AND k.tn / k.den BETWEEN 0 AND 1 AND k.un / k.den BETWEEN 0 AND 1 THEN [k.tn / k.den]
            WHEN k.den = 0 AND k.rr > 0 AND abs(k.col1) <= 1e-9 * sqrt(k.rr) AND abs(k.col2) <= 1e-9 * sqrt(k.rr) THEN
                [((o.x1 - m.x1) * (m.x2 - m.x1) + (o.y1 - m.y1) * (m.y2 - m.y1)) / k.rr,
                 ((o.x2 - m.x1) * (m.x2 - m.x1) + (o.y2 - m.y1) * (m.y2 - m.y1)) / k.rr]
            ELSE [NULL::DOUBLE] END) AS t
    ) q
    GROUP BY m.aid, m.bid, m.pi, m.ri, m.i
), ovr_as AS (
    SELECT aid, bid, x1, y1, x2, y2, u.s[1] AS t0, u.s[2] AS t1
    FROM (SELECT *, list_sort(list_distinct(list_concat([0.0, 1.0], coalesce(ts, [])))) AS cuts FROM ovr_at) z,
    unnest(list_transform(range(1, len(cuts)), lambda j: [cuts[j], cuts[j + 1]])) AS u(s)
), ovr_am AS (
    SELECT s.*, s.x1 + (s.t0 + s.t1) / 2 * (s.x2 - s.x1) AS mx, s.y1 + (s.t0 + s.t1) / 2 * (s.y2 - s.y1) AS my,
           row_number() OVER () AS sid
    FROM ovr_as s
), ovr_ac AS (
    SELECT m.sid, any_value(m.aid) AS aid, any_value(m.bid) AS bid,
           any_value(m.x1 + m.t0 * (m.x2 - m.x1)) AS px0, any_value(m.y1 + m.t0 * (m.y2 - m.y1)) AS py0,
           any_value(m.x1 + m.t1 * (m.x2 - m.x1)) AS px1, any_value(m.y1 + m.t1 * (m.y2 - m.y1)) AS py1,
           count(*) FILTER (WHERE (o.y1 > m.my) <> (o.y2 > m.my)
                            AND m.mx < (o.x2 - o.x1) * (m.my - o.y1) / (o.y2 - o.y1) + o.x1) AS crossings,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9) AS on_other,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9
                   AND (m.x2 - m.x1) * (o.x2 - o.x1) + (m.y2 - m.y1) * (o.y2 - o.y1) > 0) AS same_way
    FROM ovr_am m JOIN ovr_be o ON o.aid = m.aid AND o.bid = m.bid
    GROUP BY m.sid
), ovr_ak AS (
    SELECT aid, bid, sum((px0 * py1 - px1 * py0) / 2) AS part
    FROM ovr_ac
    WHERE CASE WHEN on_other THEN same_way ELSE crossings % 2 = 1 END
    GROUP BY aid, bid
), ovr_bt AS (
    SELECT m.aid, m.bid, m.pi, m.ri, m.i, any_value(m.x1) AS x1, any_value(m.y1) AS y1,
           any_value(m.x2) AS x2, any_value(m.y2) AS y2,
           list(q.t) FILTER (WHERE q.t > 0 AND q.t < 1) AS ts
    FROM ovr_be m JOIN ovr_ae o ON o.aid = m.aid AND o.bid = m.bid,
    LATERAL (
        SELECT (m.x2 - m.x1) * (o.y2 - o.y1) - (m.y2 - m.y1) * (o.x2 - o.x1) AS den,
               (o.x1 - m.x1) * (o.y2 - o.y1) - (o.y1 - m.y1) * (o.x2 - o.x1) AS tn,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS un,
               (m.x2 - m.x1) * (m.x2 - m.x1) + (m.y2 - m.y1) * (m.y2 - m.y1) AS rr,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS col1,
               (o.x2 - m.x1) * (m.y2 - m.y1) - (o.y2 - m.y1) * (m.x2 - m.x1) AS col2
    ) k,
    LATERAL (
        SELECT unnest(CASE
            WHEN k.den <> 0 AND k.tn / k.den BETWEEN 0 AND 1 AND k.un / k.den BETWEEN 0 AND 1 THEN [k.tn / k.den]
            WHEN k.den = 0 AND k.rr > 0 AND abs(k.col1) <= 1e-9 * sqrt(k.rr) AND abs(k.col2) <= 1e-9 * sqrt(k.rr) THEN
                [((o.x1 - m.x1) * (m.x2 - m.x1) + (o.y1 - m.y1) * (m.y2 - m.y1)) / k.rr,
                 ((o.x2 - m.x1) * (m.x2 - m.x1) + (o.y2 - m.y1) * (m.y2 - m.y1)) / k.rr]
            ELSE [NULL::DOUBLE] END) AS t
    ) q
    GROUP BY m.aid, m.bid, m.pi, m.ri, m.i
), ovr_bs AS (
    SELECT aid, bid, x1, y1, x2, y2, u.s[1] AS t0, u.s[2] AS t1
    FROM (SELECT *, list_sort(list_distinct(list_concat([0.0, 1.0], coalesce(ts, [])))) AS cuts FROM ovr_bt) z,
    unnest(list_transform(range(1, len(cuts)), lambda j: [cuts[j], cuts[j + 1]])) AS u(s)
), ovr_bm AS (
    SELECT s.*, s.x1 + (s.t0 + s.t1) / 2 * (s.x2 - s.x1) AS mx, s.y1 + (s.t0 + s.t1) / 2 * (s.y2 - s.y1) AS my,
           row_number() OVER () AS sid
    FROM ovr_bs s
), ovr_bc AS (
    SELECT m.sid, any_value(m.aid) AS aid, any_value(m.bid) AS bid,
           any_value(m.x1 + m.t0 * (m.x2 - m.x1)) AS px0, any_value(m.y1 + m.t0 * (m.y2 - m.y1)) AS py0,
           any_value(m.x1 + m.t1 * (m.x2 - m.x1)) AS px1, any_value(m.y1 + m.t1 * (m.y2 - m.y1)) AS py1,
           count(*) FILTER (WHERE (o.y1 > m.my) <> (o.y2 > m.my)
                            AND m.mx < (o.x2 - o.x1) * (m.my - o.y1) / (o.y2 - o.y1) + o.x1) AS crossings,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9) AS on_other,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9
                   AND (m.x2 - m.x1) * (o.x2 - o.x1) + (m.y2 - m.y1) * (o.y2 - o.y1) > 0) AS same_way
    FROM ovr_bm m JOIN ovr_ae o ON o.aid = m.aid AND o.bid = m.bid
    GROUP BY m.sid
), ovr_bk AS (
    SELECT aid, bid, sum((px0 * py1 - px1 * py0) / 2) AS part
    FROM ovr_bc
    WHERE CASE WHEN on_other THEN false ELSE crossings % 2 = 1 END
    GROUP BY aid, bid
), ovr_area AS (
    SELECT c.aid, c.bid, coalesce(ka.part, 0) + coalesce(kb.part, 0) AS area
    FROM ovr c LEFT JOIN ovr_ak ka ON ka.aid = c.aid AND ka.bid = c.bid
    LEFT JOIN ovr_bk kb ON kb.aid = c.aid AND kb.bid = c.bid
),
ovc AS (
    SELECT x.id AS aid, y.id AS bid, y.xmin AS ox, y.ymin AS oy
    FROM land_good x JOIN lc_good y
      ON x.xmin < y.xmax AND y.xmin < x.xmax AND x.ymin < y.ymax AND y.ymin < x.ymax 
), ovc_ae AS (
    SELECT c.aid, c.bid, e.pi, e.ri, e.i, e.x1 - c.ox AS x1, e.y1 - c.oy AS y1, e.x2 - c.ox AS x2, e.y2 - c.oy AS y2
    FROM ovc c JOIN land_edge e ON e.id = c.aid
), ovc_be AS (
    SELECT c.aid, c.bid, e.pi, e.ri, e.i, e.x1 - c.ox AS x1, e.y1 - c.oy AS y1, e.x2 - c.ox AS x2, e.y2 - c.oy AS y2
    FROM ovc c JOIN lc_edge e ON e.id = c.bid
), ovc_at AS (
    SELECT m.aid, m.bid, m.pi, m.ri, m.i, any_value(m.x1) AS x1, any_value(m.y1) AS y1,
           any_value(m.x2) AS x2, any_value(m.y2) AS y2,
           list(q.t) FILTER (WHERE q.t > 0 AND q.t < 1) AS ts
    FROM ovc_ae m JOIN ovc_be o ON o.aid = m.aid AND o.bid = m.bid,
    LATERAL (
        SELECT (m.x2 - m.x1) * (o.y2 - o.y1) - (m.y2 - m.y1) * (o.x2 - o.x1) AS den,
               (o.x1 - m.x1) * (o.y2 - o.y1) - (o.y1 - m.y1) * (o.x2 - o.x1) AS tn,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS un,
               (m.x2 - m.x1) * (m.x2 - m.x1) + (m.y2 - m.y1) * (m.y2 - m.y1) AS rr,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS col1,
               (o.x2 - m.x1) * (m.y2 - m.y1) - (o.y2 - m.y1) * (m.x2 - m.x1) AS col2
    ) k,
    LATERAL (
        SELECT unnest(CASE
            WHEN k.den <> 0 AND k.tn / k.den BETWEEN 0 AND 1 AND k.un / k.den BETWEEN 0 AND 1 THEN [k.tn / k.den]
            WHEN k.den = 0 AND k.rr > 0 AND abs(k.col1) <= 1e-9 * sqrt(k.rr) AND abs(k.col2) <= 1e-9 * sqrt(k.rr) THEN
                [((o.x1 - m.x1) * (m.x2 - m.x1) + (o.y1 - m.y1) * (m.y2 - m.y1)) / k.rr,
                 ((o.x2 - m.x1) * (m.x2 - m.x1) + (o.y2 - m.y1) * (m.y2 - m.y1)) / k.rr]
            ELSE [NULL::DOUBLE] END) AS t
    ) q
    GROUP BY m.aid, m.bid, m.pi, m.ri, m.i
), ovc_as AS (
    SELECT aid, bid, x1, y1, x2, y2, u.s[1] AS t0, u.s[2] AS t1
    FROM (SELECT *, list_sort(list_distinct(list_concat([0.0, 1.0], coalesce(ts, [])))) AS cuts FROM ovc_at) z,
    unnest(list_transform(range(1, len(cuts)), lambda j: [cuts[j], cuts[j + 1]])) AS u(s)
), ovc_am AS (
    SELECT s.*, s.x1 + (s.t0 + s.t1) / 2 * (s.x2 - s.x1) AS mx, s.y1 + (s.t0 + s.t1) / 2 * (s.y2 - s.y1) AS my,
           row_number() OVER () AS sid
    FROM ovc_as s
), ovc_ac AS (
    SELECT m.sid, any_value(m.aid) AS aid, any_value(m.bid) AS bid,
           any_value(m.x1 + m.t0 * (m.x2 - m.x1)) AS px0, any_value(m.y1 + m.t0 * (m.y2 - m.y1)) AS py0,
           any_value(m.x1 + m.t1 * (m.x2 - m.x1)) AS px1, any_value(m.y1 + m.t1 * (m.y2 - m.y1)) AS py1,
           count(*) FILTER (WHERE (o.y1 > m.my) <> (o.y2 > m.my)
                            AND m.mx < (o.x2 - o.x1) * (m.my - o.y1) / (o.y2 - o.y1) + o.x1) AS crossings,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9) AS on_other,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9
                   AND (m.x2 - m.x1) * (o.x2 - o.x1) + (m.y2 - m.y1) * (o.y2 - o.y1) > 0) AS same_way
    FROM ovc_am m JOIN ovc_be o ON o.aid = m.aid AND o.bid = m.bid
    GROUP BY m.sid
), ovc_ak AS (
    SELECT aid, bid, sum((px0 * py1 - px1 * py0) / 2) AS part
    FROM ovc_ac
    WHERE CASE WHEN on_other THEN same_way ELSE crossings % 2 = 1 END
    GROUP BY aid, bid
), ovc_bt AS (
    SELECT m.aid, m.bid, m.pi, m.ri, m.i, any_value(m.x1) AS x1, any_value(m.y1) AS y1,
           any_value(m.x2) AS x2, any_value(m.y2) AS y2,
           list(q.t) FILTER (WHERE q.t > 0 AND q.t < 1) AS ts
    FROM ovc_be m JOIN ovc_ae o ON o.aid = m.aid AND o.bid = m.bid,
    LATERAL (
        SELECT (m.x2 - m.x1) * (o.y2 - o.y1) - (m.y2 - m.y1) * (o.x2 - o.x1) AS den,
               (o.x1 - m.x1) * (o.y2 - o.y1) - (o.y1 - m.y1) * (o.x2 - o.x1) AS tn,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS un,
               (m.x2 - m.x1) * (m.x2 - m.x1) + (m.y2 - m.y1) * (m.y2 - m.y1) AS rr,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS col1,
               (o.x2 - m.x1) * (m.y2 - m.y1) - (o.y2 - m.y1) * (m.x2 - m.x1) AS col2
    ) k,
    LATERAL (
        SELECT unnest(CASE
            WHEN k.den <> 0 AND k.tn / k.den BETWEEN 0 AND 1 AND k.un / k.den BETWEEN 0 AND 1 THEN [k.tn / k.den]
            WHEN k.den = 0 AND k.rr > 0 AND abs(k.col1) <= 1e-9 * sqrt(k.rr) AND abs(k.col2) <= 1e-9 * sqrt(k.rr) THEN
                [((o.x1 - m.x1) * (m.x2 - m.x1) + (o.y1 - m.y1) * (m.y2 - m.y1)) / k.rr,
                 ((o.x2 - m.x1) * (m.x2 - m.x1) + (o.y2 - m.y1) * (m.y2 - m.y1)) / k.rr]
            ELSE [NULL::DOUBLE] END) AS t
    ) q
    GROUP BY m.aid, m.bid, m.pi, m.ri, m.i
), ovc_bs AS (
    SELECT aid, bid, x1, y1, x2, y2, u.s[1] AS t0, u.s[2] AS t1
    FROM (SELECT *, list_sort(list_distinct(list_concat([0.0, 1.0], coalesce(ts, [])))) AS cuts FROM ovc_bt) z,
    unnest(list_transform(range(1, len(cuts)), lambda j: [cuts[j], cuts[j + 1]])) AS u(s)
), ovc_bm AS (
    SELECT s.*, s.x1 + (s.t0 + s.t1) / 2 * (s.x2 - s.x1) AS mx, s.y1 + (s.t0 + s.t1) / 2 * (s.y2 - s.y1) AS my,
           row_number() OVER () AS sid
    FROM ovc_bs s
), ovc_bc AS (
    SELECT m.sid, any_value(m.aid) AS aid, any_value(m.bid) AS bid,
           any_value(m.x1 + m.t0 * (m.x2 - m.x1)) AS px0, any_value(m.y1 + m.t0 * (m.y2 - m.y1)) AS py0,
           any_value(m.x1 + m.t1 * (m.x2 - m.x1)) AS px1, any_value(m.y1 + m.t1 * (m.y2 - m.y1)) AS py1,
           count(*) FILTER (WHERE (o.y1 > m.my) <> (o.y2 > m.my)
                            AND m.mx < (o.x2 - o.x1) * (m.my - o.y1) / (o.y2 - o.y1) + o.x1) AS crossings,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9) AS on_other,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9
                   AND (m.x2 - m.x1) * (o.x2 - o.x1) + (m.y2 - m.y1) * (o.y2 - o.y1) > 0) AS same_way
    FROM ovc_bm m JOIN ovc_ae o ON o.aid = m.aid AND o.bid = m.bid
    GROUP BY m.sid
), ovc_bk AS (
    SELECT aid, bid, sum((px0 * py1 - px1 * py0) / 2) AS part
    FROM ovc_bc
    WHERE CASE WHEN on_other THEN false ELSE crossings % 2 = 1 END
    GROUP BY aid, bid
), ovc_area AS (
    SELECT c.aid, c.bid, coalesce(ka.part, 0) + coalesce(kb.part, 0) AS area
    FROM ovc c LEFT JOIN ovc_ak ka ON ka.aid = c.aid AND ka.bid = c.bid
    LEFT JOIN ovc_bk kb ON kb.aid = c.aid AND kb.bid = c.bid
),
ovp AS (
    SELECT x.id AS aid, y.id AS bid, y.xmin AS ox, y.ymin AS oy
    FROM land_good x JOIN pn_good y
      ON x.xmin < y.xmax AND y.xmin < x.xmax AND x.ymin < y.ymax AND y.ymin < x.ymax 
), ovp_ae AS (
    SELECT c.aid, c.bid, e.pi, e.ri, e.i, e.x1 - c.ox AS x1, e.y1 - c.oy AS y1, e.x2 - c.ox AS x2, e.y2 - c.oy AS y2
    FROM ovp c JOIN land_edge e ON e.id = c.aid
), ovp_be AS (
    SELECT c.aid, c.bid, e.pi, e.ri, e.i, e.x1 - c.ox AS x1, e.y1 - c.oy AS y1, e.x2 - c.ox AS x2, e.y2 - c.oy AS y2
    FROM ovp c JOIN pn_edge e ON e.id = c.bid
), ovp_at AS (
    SELECT m.aid, m.bid, m.pi, m.ri, m.i, any_value(m.x1) AS x1, any_value(m.y1) AS y1,
           any_value(m.x2) AS x2, any_value(m.y2) AS y2,
           list(q.t) FILTER (WHERE q.t > 0 AND q.t < 1) AS ts
    FROM ovp_ae m JOIN ovp_be o ON o.aid = m.aid AND o.bid = m.bid,
    LATERAL (
        SELECT (m.x2 - m.x1) * (o.y2 - o.y1) - (m.y2 - m.y1) * (o.x2 - o.x1) AS den,
               (o.x1 - m.x1) * (o.y2 - o.y1) - (o.y1 - m.y1) * (o.x2 - o.x1) AS tn,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS un,
               (m.x2 - m.x1) * (m.x2 - m.x1) + (m.y2 - m.y1) * (m.y2 - m.y1) AS rr,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS col1,
               (o.x2 - m.x1) * (m.y2 - m.y1) - (o.y2 - m.y1) * (m.x2 - m.x1) AS col2
    ) k,
    LATERAL (
        SELECT unnest(CASE
            WHEN k.den <> 0 AND k.tn / k.den BETWEEN 0 AND 1 AND k.un / k.den BETWEEN 0 AND 1 THEN [k.tn / k.den]
            WHEN k.den = 0 AND k.rr > 0 AND abs(k.col1) <= 1e-9 * sqrt(k.rr) AND abs(k.col2) <= 1e-9 * sqrt(k.rr) THEN
                [((o.x1 - m.x1) * (m.x2 - m.x1) + (o.y1 - m.y1) * (m.y2 - m.y1)) / k.rr,
                 ((o.x2 - m.x1) * (m.x2 - m.x1) + (o.y2 - m.y1) * (m.y2 - m.y1)) / k.rr]
            ELSE [NULL::DOUBLE] END) AS t
    ) q
    GROUP BY m.aid, m.bid, m.pi, m.ri, m.i
), ovp_as AS (
    SELECT aid, bid, x1, y1, x2, y2, u.s[1] AS t0, u.s[2] AS t1
    FROM (SELECT *, list_sort(list_distinct(list_concat([0.0, 1.0], coalesce(ts, [])))) AS cuts FROM ovp_at) z,
    unnest(list_transform(range(1, len(cuts)), lambda j: [cuts[j], cuts[j + 1]])) AS u(s)
), ovp_am AS (
    SELECT s.*, s.x1 + (s.t0 + s.t1) / 2 * (s.x2 - s.x1) AS mx, s.y1 + (s.t0 + s.t1) / 2 * (s.y2 - s.y1) AS my,
           row_number() OVER () AS sid
    FROM ovp_as s
), ovp_ac AS (
    SELECT m.sid, any_value(m.aid) AS aid, any_value(m.bid) AS bid,
           any_value(m.x1 + m.t0 * (m.x2 - m.x1)) AS px0, any_value(m.y1 + m.t0 * (m.y2 - m.y1)) AS py0,
           any_value(m.x1 + m.t1 * (m.x2 - m.x1)) AS px1, any_value(m.y1 + m.t1 * (m.y2 - m.y1)) AS py1,
           count(*) FILTER (WHERE (o.y1 > m.my) <> (o.y2 > m.my)
                            AND m.mx < (o.x2 - o.x1) * (m.my - o.y1) / (o.y2 - o.y1) + o.x1) AS crossings,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9) AS on_other,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9
                   AND (m.x2 - m.x1) * (o.x2 - o.x1) + (m.y2 - m.y1) * (o.y2 - o.y1) > 0) AS same_way
    FROM ovp_am m JOIN ovp_be o ON o.aid = m.aid AND o.bid = m.bid
    GROUP BY m.sid
), ovp_ak AS (
    SELECT aid, bid, sum((px0 * py1 - px1 * py0) / 2) AS part
    FROM ovp_ac
    WHERE CASE WHEN on_other THEN same_way ELSE crossings % 2 = 1 END
    GROUP BY aid, bid
), ovp_bt AS (
    SELECT m.aid, m.bid, m.pi, m.ri, m.i, any_value(m.x1) AS x1, any_value(m.y1) AS y1,
           any_value(m.x2) AS x2, any_value(m.y2) AS y2,
           list(q.t) FILTER (WHERE q.t > 0 AND q.t < 1) AS ts
    FROM ovp_be m JOIN ovp_ae o ON o.aid = m.aid AND o.bid = m.bid,
    LATERAL (
        SELECT (m.x2 - m.x1) * (o.y2 - o.y1) - (m.y2 - m.y1) * (o.x2 - o.x1) AS den,
               (o.x1 - m.x1) * (o.y2 - o.y1) - (o.y1 - m.y1) * (o.x2 - o.x1) AS tn,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS un,
               (m.x2 - m.x1) * (m.x2 - m.x1) + (m.y2 - m.y1) * (m.y2 - m.y1) AS rr,
               (o.x1 - m.x1) * (m.y2 - m.y1) - (o.y1 - m.y1) * (m.x2 - m.x1) AS col1,
               (o.x2 - m.x1) * (m.y2 - m.y1) - (o.y2 - m.y1) * (m.x2 - m.x1) AS col2
    ) k,
    LATERAL (
        SELECT unnest(CASE
            WHEN k.den <> 0 AND k.tn / k.den BETWEEN 0 AND 1 AND k.un / k.den BETWEEN 0 AND 1 THEN [k.tn / k.den]
            WHEN k.den = 0 AND k.rr > 0 AND abs(k.col1) <= 1e-9 * sqrt(k.rr) AND abs(k.col2) <= 1e-9 * sqrt(k.rr) THEN
                [((o.x1 - m.x1) * (m.x2 - m.x1) + (o.y1 - m.y1) * (m.y2 - m.y1)) / k.rr,
                 ((o.x2 - m.x1) * (m.x2 - m.x1) + (o.y2 - m.y1) * (m.y2 - m.y1)) / k.rr]
            ELSE [NULL::DOUBLE] END) AS t
    ) q
    GROUP BY m.aid, m.bid, m.pi, m.ri, m.i
), ovp_bs AS (
    SELECT aid, bid, x1, y1, x2, y2, u.s[1] AS t0, u.s[2] AS t1
    FROM (SELECT *, list_sort(list_distinct(list_concat([0.0, 1.0], coalesce(ts, [])))) AS cuts FROM ovp_bt) z,
    unnest(list_transform(range(1, len(cuts)), lambda j: [cuts[j], cuts[j + 1]])) AS u(s)
), ovp_bm AS (
    SELECT s.*, s.x1 + (s.t0 + s.t1) / 2 * (s.x2 - s.x1) AS mx, s.y1 + (s.t0 + s.t1) / 2 * (s.y2 - s.y1) AS my,
           row_number() OVER () AS sid
    FROM ovp_bs s
), ovp_bc AS (
    SELECT m.sid, any_value(m.aid) AS aid, any_value(m.bid) AS bid,
           any_value(m.x1 + m.t0 * (m.x2 - m.x1)) AS px0, any_value(m.y1 + m.t0 * (m.y2 - m.y1)) AS py0,
           any_value(m.x1 + m.t1 * (m.x2 - m.x1)) AS px1, any_value(m.y1 + m.t1 * (m.y2 - m.y1)) AS py1,
           count(*) FILTER (WHERE (o.y1 > m.my) <> (o.y2 > m.my)
                            AND m.mx < (o.x2 - o.x1) * (m.my - o.y1) / (o.y2 - o.y1) + o.x1) AS crossings,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9) AS on_other,
           bool_or(abs((o.x2 - o.x1) * (m.my - o.y1) - (o.y2 - o.y1) * (m.mx - o.x1))
                       <= 1e-7 * sqrt((o.x2 - o.x1) * (o.x2 - o.x1) + (o.y2 - o.y1) * (o.y2 - o.y1))
                   AND m.mx BETWEEN least(o.x1, o.x2) - 1e-9 AND greatest(o.x1, o.x2) + 1e-9
                   AND m.my BETWEEN least(o.y1, o.y2) - 1e-9 AND greatest(o.y1, o.y2) + 1e-9
                   AND (m.x2 - m.x1) * (o.x2 - o.x1) + (m.y2 - m.y1) * (o.y2 - o.y1) > 0) AS same_way
    FROM ovp_bm m JOIN ovp_ae o ON o.aid = m.aid AND o.bid = m.bid
    GROUP BY m.sid
), ovp_bk AS (
    SELECT aid, bid, sum((px0 * py1 - px1 * py0) / 2) AS part
    FROM ovp_bc
    WHERE CASE WHEN on_other THEN false ELSE crossings % 2 = 1 END
    GROUP BY aid, bid
), ovp_area AS (
    SELECT c.aid, c.bid, coalesce(ka.part, 0) + coalesce(kb.part, 0) AS area
    FROM ovp c LEFT JOIN ovp_ak ka ON ka.aid = c.aid AND ka.bid = c.bid
    LEFT JOIN ovp_bk kb ON kb.aid = c.aid AND kb.bid = c.bid
),
addr_n AS (SELECT egrid, count(DISTINCT addr_id) AS n FROM inside GROUP BY egrid),
rgt_n AS (SELECT aid AS egrid, count(DISTINCT bid) AS n FROM ovr_area WHERE area > 1e-6 GROUP BY aid),
cov AS (SELECT aid AS egrid, sum(area) AS a FROM ovc_area WHERE area > 1e-6 GROUP BY aid),
pn_n AS (SELECT aid AS egrid, count(*) AS n FROM ovp_area WHERE area > 1e-6 GROUP BY aid)
SELECT l.id AS egrid, m.gemeindename || ' (' || CAST(c.bfs_nr AS VARCHAR) || ')' AS gemeinde, r.aname AS grundbuch,
       l.area, coalesce(addr_n.n, 0) AS n_addresses, coalesce(rgt_n.n, 0) AS n_rights,
       coalesce(cov.a, 0.0) AS cover_area, coalesce(pn_n.n, 0) AS n_place_names
FROM land l JOIN cur c ON c.egrid = l.id
LEFT JOIN municipalities m ON m.bfs_nr = c.bfs_nr LEFT JOIN registry_districts r ON r.nbident = c.nbident
LEFT JOIN addr_n ON addr_n.egrid = l.id LEFT JOIN rgt_n ON rgt_n.egrid = l.id
LEFT JOIN cov ON cov.egrid = l.id LEFT JOIN pn_n ON pn_n.egrid = l.id
