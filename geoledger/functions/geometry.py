"""Planar polygon geometry as plain Spark columns.

Geometry is kept as a struct of nested arrays instead of a user-defined type,
so every step stays inside the JVM and Catalyst can prune and push down around
it::

    geom: struct<
        parts:  array<array<array<struct<x: double, y: double>>>>,   -- part > ring > vertex
        xmin, ymin, xmax, ymax: double,                             -- envelope
        area: double,                                               -- holes subtracted
        n_parts: int, n_holes: int>

Shells are stored counter-clockwise and holes clockwise.  That orientation is
what lets :func:`overlay_area` compute the area of an intersection from edge
pairs alone, without clipping.

All builders here return :class:`~pyspark.sql.Column` expressions made of
built-in higher-order functions (``transform``, ``aggregate``, ``exists``), so
they run in the executors' JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One coordinate pair of well-known text after upper-casing: "X Y".
_NUM = r"[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?"
_POINT_RE = rf"^{_NUM} {_NUM}$"

# Error codes of geometry ingest.
NULL_GEOMETRY = "null_geometry"
MALFORMED = "malformed"
ZERO_AREA = "zero_area"

# Old Swiss frame (LV03) to the current one (LV95): a pure false-origin shift.
LV03_SRID = 21781
LV03_TO_LV95 = (2_000_000.0, 1_000_000.0)


def _normalised_wkt(wkt: Column) -> Column:
    """Upper-case, collapse white space and drop blanks around brackets and commas."""
    text = F.regexp_replace(F.upper(F.trim(wkt)), r"\s+", " ")
    return F.regexp_replace(text, r" ?([(),]) ?", "$1")


def wkt_point_texts(wkt: Column) -> Column:
    """Split POLYGON / MULTIPOLYGON text into part > ring > "X Y" texts.

    Anything that is not one of the two types gives rings of empty text, which
    the validity test rejects.
    """
    n = _normalised_wkt(wkt)
    kind = F.regexp_extract(n, r"^(MULTIPOLYGON|POLYGON)\(", 1)
    poly_body = F.regexp_extract(n, r"^POLYGON\(\((.*)\)\)$", 1)
    multi_body = F.regexp_extract(n, r"^MULTIPOLYGON\(\(\((.*)\)\)\)$", 1)
    part_texts = (F.when(kind == "POLYGON", F.array(poly_body))
                  .when(kind == "MULTIPOLYGON", F.split(multi_body, r"\)\),\(\(")))
    return F.transform(
        part_texts,
        lambda p: F.transform(F.split(p, r"\),\("), lambda r: F.split(r, ",")))


def wkt_kind(wkt: Column) -> Column:
    return F.regexp_extract(_normalised_wkt(wkt), r"^(MULTIPOLYGON|POLYGON)\(", 1)


def _numbers(point: Column) -> Column:
    return F.transform(F.split(point, " "), lambda n: n.try_cast("double"))


def _texts_valid(texts: Column) -> Column:
    """Every point parses and every ring is closed with at least four points."""
    return F.forall(
        F.flatten(texts),
        lambda r: (F.size(r) >= 4)
        & F.forall(r, lambda t: t.rlike(_POINT_RE))
        & ((F.element_at(r, 1) == F.element_at(r, -1)) | (_numbers(F.element_at(r, 1)) == _numbers(F.element_at(r, -1)))))


def _vertex(t: Column, dx: Column, dy: Column) -> Column:
    xy = F.split(t, " ")
    return F.struct((xy[0].cast("double") + dx).alias("x"),
                    (xy[1].cast("double") + dy).alias("y"))


def ring_area2(r: Column) -> Column:
    """Twice the signed shoelace area of a closed ring; positive when counter-clockwise.

    Coordinates are taken relative to the first vertex so that national-grid
    magnitudes (millions of metres) do not eat the precision of small rings.
    """
    x0, y0 = r[0]["x"], r[0]["y"]
    return F.aggregate(
        F.sequence(F.lit(1), F.size(r) - 1), F.lit(0.0),
        lambda acc, i: acc + (r[i - 1]["x"] - x0) * (r[i]["y"] - y0)
        - (r[i]["x"] - x0) * (r[i - 1]["y"] - y0))


def parse_polygons(wkt: Column, dx: Column | float = 0.0, dy: Column | float = 0.0) -> Column:
    """Parse WKT into the raw part > ring > vertex array, shifted by (dx, dy).

    Returns NULL when the text is not a POLYGON or MULTIPOLYGON with closed
    rings of parseable coordinates.  Vertex order is kept as stored.
    """
    dx = dx if isinstance(dx, Column) else F.lit(float(dx))
    dy = dy if isinstance(dy, Column) else F.lit(float(dy))
    texts = wkt_point_texts(wkt)
    parts = F.transform(
        texts, lambda p: F.transform(p, lambda r: F.transform(r, lambda t: _vertex(t, dx, dy))))
    return F.when(_texts_valid(texts), parts)


def orient_and_measure(raw_parts: Column) -> Column:
    """Orient shells counter-clockwise and holes clockwise, and add envelope and area."""
    with_area = F.transform(
        raw_parts, lambda p: F.transform(p, lambda r: F.struct(r.alias("v"), ring_area2(r).alias("a2"))))
    oriented = F.transform(
        with_area,
        lambda p: F.transform(
            p, lambda r, j: F.when(
                (j == 0) == (r["a2"] < 0), F.reverse(r["v"])).otherwise(r["v"])))
    area = F.aggregate(
        with_area, F.lit(0.0),
        lambda acc, p: acc + F.abs(p[0]["a2"]) / 2
        - F.aggregate(F.slice(p, 2, 1 << 30), F.lit(0.0), lambda a, h: a + F.abs(h["a2"]) / 2))
    xs = F.flatten(F.flatten(F.transform(raw_parts, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["x"])))))
    ys = F.flatten(F.flatten(F.transform(raw_parts, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["y"])))))
    return F.struct(
        oriented.alias("parts"),
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
        area.alias("area"),
        F.size(raw_parts).alias("n_parts"),
        F.aggregate(raw_parts, F.lit(0), lambda acc, p: acc + F.size(p) - 1).alias("n_holes"))


def measured(raw_parts: Column) -> Column:
    """:func:`orient_and_measure` of a possibly NULL raw array, with the raw array evaluated once.

    The measuring expression refers to its input many times.  Applied to a
    lambda variable (the single element of ``array(raw)``) it refers to the
    variable, so when the optimizer inlines the parse into later projections
    the parse still runs once per row.
    """
    return F.element_at(
        F.transform(F.array(raw_parts), lambda r: F.when(r.isNotNull(), orient_and_measure(r))), 1)


def with_geometry(df: DataFrame, wkt: str = "geometrie_wkt", srid: str | None = None,
                  out: str = "geom", error: str = "geom_error", keep_raw: bool = False) -> DataFrame:
    """Add a typed geometry column ``out`` and an ``error`` code column.

    ``error`` is NULL for usable geometry, else ``null_geometry`` (no text),
    ``malformed`` (does not parse, other type, ring not closed) or
    ``zero_area``.  Zero-area rows keep their geometry (area 0) so that
    measuring jobs can report them; joins keep only usable rows (see
    :func:`usable_rows`).  When ``srid`` names a column, rows in the old Swiss
    frame are shifted into the current one.  ``keep_raw`` also keeps the
    unoriented vertex arrays as ``<out>_raw`` for jobs that must preserve the
    stored vertex order.
    """
    if srid is not None:
        old = F.col(srid) == LV03_SRID
        dx = F.when(old, F.lit(LV03_TO_LV95[0])).otherwise(F.lit(0.0))
        dy = F.when(old, F.lit(LV03_TO_LV95[1])).otherwise(F.lit(0.0))
    else:
        dx, dy = F.lit(0.0), F.lit(0.0)
    raw = f"{out}_raw"
    if keep_raw:
        df = df.withColumn(raw, parse_polygons(F.col(wkt), dx, dy))
        df = df.withColumn(out, measured(F.col(raw)))
    else:
        df = df.withColumn(out, measured(parse_polygons(F.col(wkt), dx, dy)))
    return df.withColumn(
        error,
        F.when(F.col(wkt).isNull(), F.lit(NULL_GEOMETRY))
        .when(F.col(out).isNull(), F.lit(MALFORMED))
        .when(~(F.col(out)["area"] > 0), F.lit(ZERO_AREA)))


def usable_rows(df: DataFrame, out: str = "geom", error: str = "geom_error") -> DataFrame:
    """Rows of a :func:`with_geometry` result whose geometry is usable, without the error column.

    A plain ``filter`` on the error would be pushed below the projection that
    parses the text, and the parse would then run in the filter and again in
    the projection.  Exploding an array that holds the geometry only when it
    is usable keeps or drops the row in the same step that computes it.
    """
    others = [c for c in df.columns if c not in (out, error)]
    keep = F.filter(F.array(F.col(out)), lambda g: g["area"] > 0)
    return df.select(*others, F.explode(keep).alias(out))


# --------------------------------------------------------------------------- edges


def edges(parts: Column, ox: Column, oy: Column) -> Column:
    """All ring edges as ``struct<x1, y1, x2, y2>`` relative to the origin (ox, oy)."""
    rings = F.flatten(parts)
    return F.flatten(F.transform(
        rings,
        lambda r: F.transform(
            F.sequence(F.lit(1), F.size(r) - 1),
            lambda i: F.struct(
                (r[i - 1]["x"] - ox).alias("x1"), (r[i - 1]["y"] - oy).alias("y1"),
                (r[i]["x"] - ox).alias("x2"), (r[i]["y"] - oy).alias("y2")))))


def sweep_edges(parts: Column, ox: Column, oy: Column, lo: Column, hi: Column) -> Column:
    """Non-vertical edges that overlap the x-range (lo, hi), as ``struct<xl, yl, xr, yr, s>``.

    ``xl < xr`` are the edge's ends sorted by x, and ``s`` is +1 for an edge
    running right to left (the upper side of a counter-clockwise shell) and -1
    for one running left to right.
    """
    e = edges(parts, ox, oy)
    e = F.filter(e, lambda v: (v["x1"] != v["x2"])
                 & (F.greatest(v["x1"], v["x2"]) > lo) & (F.least(v["x1"], v["x2"]) < hi))
    return F.transform(e, lambda v: F.when(
        v["x1"] < v["x2"],
        F.struct(v["x1"].alias("xl"), v["y1"].alias("yl"), v["x2"].alias("xr"), v["y2"].alias("yr"),
                 F.lit(-1.0).alias("s")))
        .otherwise(
        F.struct(v["x2"].alias("xl"), v["y2"].alias("yl"), v["x1"].alias("xr"), v["y1"].alias("yr"),
                 F.lit(1.0).alias("s"))))


def _y_at(e: Column, x: Column) -> Column:
    return e["yl"] + (x - e["xl"]) * (e["yr"] - e["yl"]) / (e["xr"] - e["xl"])


def _pair_term(e: Column, f: Column) -> Column:
    lo = F.greatest(e["xl"], f["xl"])
    hi = F.least(e["xr"], f["xr"])
    w = hi - lo
    d0 = _y_at(e, lo) - _y_at(f, lo)
    d1 = _y_at(e, hi) - _y_at(f, hi)
    integral = F.when(d0 * d1 >= 0, w * F.abs(d0 + d1) / 2).otherwise(
        w * (d0 * d0 + d1 * d1) / (2 * (F.abs(d0) + F.abs(d1))))
    return F.when(w > 0, e["s"] * f["s"] * integral).otherwise(F.lit(0.0))


def overlay_area(a: Column, b: Column) -> Column:
    """Area of the intersection of two oriented geometries (``geom`` structs).

    Uses the identity area(A & B) = -1/2 * sum over edge pairs (e of A, f of B)
    of s_e * s_f * integral |y_e(x) - y_f(x)| dx over their shared x-range,
    which follows from writing each polygon's indicator along a vertical line
    as a signed sum of step functions at its edges.  Only edges inside the
    shared x-range of the two envelopes can contribute, so the rest are
    dropped first.  Coordinates are shifted to a local origin for precision.
    """
    ox, oy = F.greatest(a["xmin"], b["xmin"]), F.greatest(a["ymin"], b["ymin"])
    lo, hi = F.lit(0.0), F.least(a["xmax"], b["xmax"]) - ox
    ea = sweep_edges(a["parts"], ox, oy, lo, hi)
    eb = sweep_edges(b["parts"], ox, oy, lo, hi)
    total = F.aggregate(
        ea, F.lit(0.0),
        lambda acc, e: acc + F.aggregate(
            F.filter(eb, lambda f: (f["xr"] > e["xl"]) & (f["xl"] < e["xr"])), F.lit(0.0),
            lambda acc2, f: acc2 + _pair_term(e, f)))
    return F.when(hi > lo, -0.5 * total).otherwise(F.lit(0.0))


# --------------------------------------------------------------------------- points


def point_on_boundary(parts: Column, px: Column, py: Column) -> Column:
    """True when the point lies exactly on a ring edge or vertex."""
    return F.exists(
        edges(parts, F.lit(0.0), F.lit(0.0)),
        lambda e: ((e["x2"] - e["x1"]) * (py - e["y1"]) == (e["y2"] - e["y1"]) * (px - e["x1"]))
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def point_crossings(parts: Column, px: Column, py: Column) -> Column:
    """Number of ring edges a ray from the point towards +x crosses (even-odd rule)."""
    return F.aggregate(
        edges(parts, F.lit(0.0), F.lit(0.0)), F.lit(0),
        lambda acc, e: acc + F.when(
            ((e["y1"] > py) != (e["y2"] > py))
            & (px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]), 1)
        .otherwise(0))


def point_in_interior(g: Column, px: Column, py: Column) -> Column:
    """Strict containment: inside a shell, outside its holes, not on any ring."""
    return ((point_crossings(g["parts"], px, py) % 2 == 1)
            & ~point_on_boundary(g["parts"], px, py))


def point_covered(g: Column, px: Column, py: Column) -> Column:
    """Containment with the boundary counted as inside."""
    return ((point_crossings(g["parts"], px, py) % 2 == 1)
            | point_on_boundary(g["parts"], px, py))


def point_distance(g: Column, px: Column, py: Column) -> Column:
    """Planar distance from a point to a polygon: 0 inside or on it, else to the nearest edge."""
    ox, oy = g["xmin"], g["ymin"]
    qx, qy = px - ox, py - oy

    def seg(e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        ll = dx * dx + dy * dy
        t = F.when(ll > 0, F.least(F.lit(1.0), F.greatest(
            F.lit(0.0), ((qx - e["x1"]) * dx + (qy - e["y1"]) * dy) / ll))).otherwise(F.lit(0.0))
        return F.hypot(qx - (e["x1"] + t * dx), qy - (e["y1"] + t * dy))

    nearest = F.aggregate(edges(g["parts"], ox, oy), F.lit(float("inf")),
                          lambda acc, e: F.least(acc, seg(e)))
    inside = point_crossings(g["parts"], px, py) % 2 == 1
    return F.when(inside, F.lit(0.0)).otherwise(nearest)


def flat_coordinates(parts: Column) -> Column:
    """Flatten part > ring > vertex arrays into ``struct<xs, ys, ring_len, ring_part>``.

    This is the compact, Arrow-friendly form handed to vectorised helpers.
    """
    rings = F.flatten(F.transform(
        parts, lambda p, i: F.transform(p, lambda r: F.struct(r.alias("v"), i.alias("part")))))
    return F.struct(
        F.flatten(F.transform(rings, lambda r: F.transform(r["v"], lambda v: v["x"]))).alias("xs"),
        F.flatten(F.transform(rings, lambda r: F.transform(r["v"], lambda v: v["y"]))).alias("ys"),
        F.transform(rings, lambda r: F.size(r["v"])).alias("ring_len"),
        F.transform(rings, lambda r: r["part"]).alias("ring_part"))


# --------------------------------------------------------------------------- any type of text


_RING_LIST = r"\(r\)(,\(r\))*"
#: The text of each geometry type once its points are abbreviated: p is one, l two or three, r more.
_SHAPES = (r"POINT\(p\)|LINESTRING\([lr]\)|MULTIPOINT\(([plr]|\(p\)(,\(p\))*)\)|MULTILINESTRING\(\([lr]\)(,\([lr]\))*\)"
           rf"|POLYGON\({_RING_LIST}\)|MULTIPOLYGON\(\({_RING_LIST}\)(,\({_RING_LIST}\))*\)")


def wkt_summary(wkt: Column) -> Column:
    """Type and envelope of a point, line or polygon text, or NULL if it does not parse.

    Returns ``struct<kind, xmin, ymin, xmax, ymax>``.  Lines need two points; rings need four and must be
    closed.  Case and extra white space do not matter.
    """
    point = f"{_NUM} {_NUM}"

    def read(text: Column) -> Column:
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, point, "p"), "p,p,p,p(,p)*+", "r"), "p,p(,p)?", "l")
        lists = F.transform(F.regexp_extract_all(text, F.lit(r"\(([^()]+)\)"), 1), lambda r: F.split(r, ","))
        closed = F.forall(lists, lambda r: _numbers(F.element_at(r, 1)) == _numbers(F.element_at(r, -1)))
        kind = F.regexp_extract(text, r"^[A-Z]+", 0)
        valid = shape.rlike(f"^({_SHAPES})$") & (~kind.endswith("POLYGON") | closed)
        xs, ys = (F.transform(F.transform(F.flatten(lists), _numbers), axis) for axis in (lambda p: F.get(p, F.lit(0)), lambda p: F.get(p, F.lit(1))))
        return F.when(valid, F.struct(kind.alias("kind"), F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                                      F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")))

    return F.get(F.transform(F.array(_normalised_wkt(F.regexp_replace(wkt, r"^\s+|\s+$", ""))), read), F.lit(0))


# --------------------------------------------------------------------------- polygon distance


def _side(s: Column, x: Column, y: Column) -> Column:
    return (s["x2"] - s["x1"]) * (y - s["y1"]) - (s["y2"] - s["y1"]) * (x - s["x1"])


def _gap2(s: Column, x: Column, y: Column) -> Column:
    """Squared distance of a point to a segment."""
    dx, dy = s["x2"] - s["x1"], s["y2"] - s["y1"]
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((x - s["x1"]) * dx + (y - s["y1"]) * dy) / length2))).otherwise(0.0)
    return F.pow(x - s["x1"] - t * dx, 2) + F.pow(y - s["y1"] - t * dy, 2)


def polygons_within(a: Column, b: Column, distance: float) -> Column:
    """True if two geometries (``geom`` structs) overlap, touch or come within ``distance`` of each other.

    Either two of their edges are that close, or one of them holds a whole part of the other.  Only
    edges near both envelopes are compared.
    """
    ox, oy = F.greatest(a["xmin"], b["xmin"]), F.greatest(a["ymin"], b["ymin"])
    right, top = F.least(a["xmax"], b["xmax"]) - ox + distance, F.least(a["ymax"], b["ymax"]) - oy + distance

    def near(parts: Column) -> Column:
        return F.filter(edges(parts, ox, oy), lambda e: (F.greatest(e["x1"], e["x2"]) >= -distance) & (F.least(e["x1"], e["x2"]) <= right)
                        & (F.greatest(e["y1"], e["y2"]) >= -distance) & (F.least(e["y1"], e["y2"]) <= top))

    def close(e: Column, f: Column) -> Column:
        apart = ((F.greatest(e["x1"], e["x2"]) + distance < F.least(f["x1"], f["x2"])) | (F.greatest(f["x1"], f["x2"]) + distance < F.least(e["x1"], e["x2"]))
                 | (F.greatest(e["y1"], e["y2"]) + distance < F.least(f["y1"], f["y2"])) | (F.greatest(f["y1"], f["y2"]) + distance < F.least(e["y1"], e["y2"])))
        crossing = ((_side(e, f["x1"], f["y1"]) * _side(e, f["x2"], f["y2"]) < 0) & (_side(f, e["x1"], e["y1"]) * _side(f, e["x2"], e["y2"]) < 0))
        gap = F.least(_gap2(e, f["x1"], f["y1"]), _gap2(e, f["x2"], f["y2"]), _gap2(f, e["x1"], e["y1"]), _gap2(f, e["x2"], e["y2"]))
        return ~apart & (crossing | (gap <= distance * distance))

    def holds_part(outer: Column, inner: Column) -> Column:
        return F.exists(inner["parts"], lambda p: point_crossings(outer["parts"], p[0][0]["x"], p[0][0]["y"]) % 2 == 1)

    touching = F.exists(F.transform(F.array(near(b["parts"])), lambda eb: F.exists(near(a["parts"]), lambda e: F.exists(eb, lambda f: close(e, f)))), lambda x: x)
    return touching | holds_part(a, b) | holds_part(b, a)


# --------------------------------------------------------------------------- common borders


def _directed(e: Column) -> Column:
    """An edge as its start, unit direction and length."""
    length = F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])
    return F.struct(e["x1"].alias("x"), e["y1"].alias("y"), ((e["x2"] - e["x1"]) / length).alias("ux"), ((e["y2"] - e["y1"]) / length).alias("uy"), length.alias("length"))


def _span(start: Column, slope: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """The interval of ``s`` for which ``start + s * slope`` lies between ``low`` and ``high``; empty if its end comes first."""
    level, inside = F.abs(slope) < 1e-12, (start >= low) & (start <= high)
    infinite = F.lit(float("inf"))
    first, last = (low - start) / slope, (high - start) / slope
    return (F.when(level, F.when(inside, -infinite).otherwise(infinite)).otherwise(F.least(first, last)),
            F.when(level, F.when(inside, infinite).otherwise(-infinite)).otherwise(F.greatest(first, last)))


def common_border(a: Column, b: Column, distance: float) -> Column:
    """Length of those stretches of ``a``'s boundary that lie within ``distance`` of ``b``'s boundary.

    Each edge of ``b`` covers an interval of an edge of ``a``; intervals that overlap count once.  So vertices on a
    straight border, ring starts and orientation change nothing.  Holes and all parts belong to a boundary.
    """
    ox, oy = F.greatest(a["xmin"], b["xmin"]), F.greatest(a["ymin"], b["ymin"])
    right, top = F.least(a["xmax"], b["xmax"]) - ox + distance, F.least(a["ymax"], b["ymax"]) - oy + distance

    def near(parts: Column) -> Column:
        return F.transform(F.filter(edges(parts, ox, oy), lambda e: (
            (F.greatest(e["x1"], e["x2"]) >= -distance) & (F.least(e["x1"], e["x2"]) <= right) & (F.greatest(e["y1"], e["y2"]) >= -distance)
            & (F.least(e["y1"], e["y2"]) <= top) & ((e["x1"] != e["x2"]) | (e["y1"] != e["y2"])))), _directed)

    def covered_by(e: Column, f: Column) -> Column:
        gap_x, gap_y = e["x"] - f["x"], e["y"] - f["y"]
        along = _span(gap_x * f["ux"] + gap_y * f["uy"], e["ux"] * f["ux"] + e["uy"] * f["uy"], F.lit(-distance), f["length"] + distance)
        aside = _span(gap_y * f["ux"] - gap_x * f["uy"], e["uy"] * f["ux"] - e["ux"] * f["uy"], F.lit(-distance), F.lit(distance))
        return F.struct(F.greatest(F.lit(0.0), along[0], aside[0]).alias("low"), F.least(e["length"], along[1], aside[1]).alias("high"))

    def covered(e: Column, others: Column) -> Column:
        intervals = F.array_sort(F.filter(F.transform(others, lambda f: covered_by(e, f)), lambda i: i["high"] > i["low"]))
        return F.aggregate(intervals, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("end")), lambda s, i: F.struct(
            (s["sum"] + F.greatest(F.lit(0.0), i["high"] - F.greatest(i["low"], s["end"]))).alias("sum"), F.greatest(s["end"], i["high"]).alias("end")), lambda s: s["sum"])

    return F.aggregate(F.transform(F.array(near(b["parts"])), lambda others: F.aggregate(near(a["parts"]), F.lit(0.0), lambda total, e: total + covered(e, others))),
                       F.lit(0.0), lambda total, x: total + x)
