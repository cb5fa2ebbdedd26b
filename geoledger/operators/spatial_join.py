"""Spatial joins as grid-cell equi-joins.

Spark has no spatial index, and a theta join on geometry would be planned as a
nested loop.  Instead each envelope is exploded to the grid cells it covers
and the two sides are equi-joined on the cell, which Spark executes as an
ordinary shuffled (or, when AQE measures a small side, broadcast) hash join
(Patel and DeWitt, SIGMOD 1996).  A pair that shares several cells is kept
only in the cell holding the lower-left corner of the intersection of the two
envelopes (Dittrich and Seeger, ICDE 2000), so no ``distinct`` shuffle is
needed afterwards.

Candidate pairs are found on narrow rows (key and envelope only); the exact
predicate then runs after the full geometries are attached by key.  This keeps
large polygons, which cover many cells, from being copied once per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions import geometry as G

DEFAULT_CELL = 100.0
MIN_SHARED_AREA = 1e-6


def _cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    cx0, cx1 = F.floor(xmin / size), F.floor(xmax / size)
    cy0, cy1 = F.floor(ymin / size), F.floor(ymax / size)
    return F.flatten(F.transform(
        F.sequence(cx0, cx1),
        lambda cx: F.transform(F.sequence(cy0, cy1),
                               lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def envelope_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   cell_size: float = DEFAULT_CELL, margin: Column | float | None = None) -> DataFrame:
    """Pairs of keys whose closed envelopes meet.

    ``left`` and ``right`` carry their key and the columns ``xmin, ymin, xmax,
    ymax``.  ``margin`` widens the left envelopes (a constant or a per-row
    column), which turns the join into a within-distance candidate search.
    Each pair is returned once.
    """
    m = F.lit(0.0) if margin is None else (margin if isinstance(margin, Column) else F.lit(float(margin)))
    lb = left.select(
        F.col(left_key).alias("_lk"),
        (F.col("xmin") - m).alias("_lx0"), (F.col("ymin") - m).alias("_ly0"),
        (F.col("xmax") + m).alias("_lx1"), (F.col("ymax") + m).alias("_ly1"))
    rb = right.select(
        F.col(right_key).alias("_rk"),
        F.col("xmin").alias("_rx0"), F.col("ymin").alias("_ry0"),
        F.col("xmax").alias("_rx1"), F.col("ymax").alias("_ry1"))
    lc = lb.select("*", F.explode(_cells(lb._lx0, lb._ly0, lb._lx1, lb._ly1, cell_size)).alias("c")) \
        .select("*", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).drop("c")
    rc = rb.select("*", F.explode(_cells(rb._rx0, rb._ry0, rb._rx1, rb._ry1, cell_size)).alias("c")) \
        .select("*", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).drop("c")
    j = lc.join(rc, ["cx", "cy"])
    meet = ((j._lx0 <= j._rx1) & (j._rx0 <= j._lx1) & (j._ly0 <= j._ry1) & (j._ry0 <= j._ly1))
    home = ((F.floor(F.greatest(j._lx0, j._rx0) / cell_size) == j.cx)
            & (F.floor(F.greatest(j._ly0, j._ry0) / cell_size) == j.cy))
    return j.filter(meet & home).select(F.col("_lk").alias(left_key), F.col("_rk").alias(right_key))


def _keep_where(df: DataFrame, value: Column, name: str, keep) -> DataFrame:
    """Add ``value`` as column ``name`` and keep the rows where ``keep(value)`` holds.

    A filter on a computed column is pushed below the projection (here into
    the join condition) with the expression copied, so an expensive value
    would be computed twice.  Exploding an array that holds the value only
    when it is kept computes it once.
    """
    kept = F.filter(F.array(value), keep)
    return df.select("*", F.explode(kept).alias(name))


def _envelope(df: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    return df.select(key, *(F.col(f"{geom}.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")))


def overlay_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  cell_size: float = DEFAULT_CELL, min_area: float = MIN_SHARED_AREA) -> DataFrame:
    """Polygon pairs that overlap beyond touching, with the shared ``area``.

    Both sides carry a unique key, a ``geom`` column and any attributes to keep
    (names must not clash).  For valid polygons "intersects and does not
    touch" is the same as a positive shared area; slivers up to ``min_area``
    m² count as touching.
    """
    cand = envelope_pairs(_envelope(left, left_key), _envelope(right, right_key),
                          left_key, right_key, cell_size)
    lg = left.withColumnRenamed("geom", "_lg")
    rg = right.withColumnRenamed("geom", "_rg")
    j = cand.join(lg, left_key).join(rg, right_key)
    return _keep_where(j, G.overlay_area(F.col("_lg"), F.col("_rg")), "area",
                       lambda a: a > min_area).drop("_lg", "_rg")


def contains_pairs(polygons: DataFrame, points: DataFrame, poly_key: str, point_key: str,
                   cell_size: float = DEFAULT_CELL, boundary: bool = False) -> DataFrame:
    """Pairs of polygon and point where the polygon contains the point.

    ``points`` carries ``px, py``.  With ``boundary`` False the containment is
    strict (points on a ring belong to no polygon); with True the boundary
    counts as inside.
    """
    pts = points.select(point_key, F.col("px").alias("xmin"), F.col("py").alias("ymin"),
                        F.col("px").alias("xmax"), F.col("py").alias("ymax"))
    cand = envelope_pairs(pts, _envelope(polygons, poly_key), point_key, poly_key, cell_size)
    j = cand.join(points, point_key).join(polygons.withColumnRenamed("geom", "_pg"), poly_key)
    test = (G.point_covered if boundary else G.point_in_interior)(F.col("_pg"), F.col("px"), F.col("py"))
    return j.filter(test).drop("_pg")


def distance_pairs(points: DataFrame, polygons: DataFrame, point_key: str, poly_key: str,
                   radius: Column | float, cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Pairs of point and polygon within ``radius`` (boundary included), with ``distance``.

    ``radius`` may be a constant or a column of ``points``.  The distance is 0
    for a point inside or on the polygon, else to its nearest edge.
    """
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    pts = points.select("*", r.alias("_r"))
    env = pts.select(point_key, "_r", F.col("px").alias("xmin"), F.col("py").alias("ymin"),
                     F.col("px").alias("xmax"), F.col("py").alias("ymax"))
    cand = envelope_pairs(env, _envelope(polygons, poly_key), point_key, poly_key, cell_size,
                          margin=F.col("_r"))
    j = cand.join(pts, point_key).join(polygons.withColumnRenamed("geom", "_pg"), poly_key)
    return _keep_where(j, G.point_distance(F.col("_pg"), F.col("px"), F.col("py")), "distance",
                       lambda d: d <= F.col("_r")).drop("_pg", "_r")
