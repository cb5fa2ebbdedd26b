"""Geometry expressions and spatial joins on hand-made shapes with known answers."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoledger.functions import geometry as G
from geoledger.operators import spatial_join as SJ

SQUARE = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))"
SQUARE_CW = "POLYGON((0 0, 0 10, 10 10, 10 0, 0 0))"
HOLED = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0),(2 2, 2 4, 4 4, 4 2, 2 2))"
TWO_PARTS = "MULTIPOLYGON(((0 0, 2 0, 2 2, 0 2, 0 0)),((5 5, 8 5, 8 8, 5 8, 5 5)))"
# An L shape: the 10 x 10 square without its upper-right 5 x 5 quarter.
CONCAVE = "POLYGON((0 0, 10 0, 10 5, 5 5, 5 10, 0 10, 0 0))"
RIGHT_NEIGHBOUR = "POLYGON((10 0, 20 0, 20 10, 10 10, 10 0))"
SHIFTED = "POLYGON((5 5, 15 5, 15 15, 5 15, 5 5))"
TRIANGLE = "POLYGON((0 0, 10 0, 0 10, 0 0))"


def _layer(spark, rows, key="id"):
    df = spark.createDataFrame(rows, f"{key} string, geometrie_wkt string")
    return G.usable_rows(G.with_geometry(df)).drop("geometrie_wkt")


def _measure(spark, wkt):
    df = spark.createDataFrame([(wkt,)], "geometrie_wkt string")
    return G.with_geometry(df).select("geom.*", "geom_error").first()


@pytest.mark.parametrize("wkt, area, holes, parts", [
    (SQUARE, 100.0, 0, 1), (SQUARE_CW, 100.0, 0, 1), (HOLED, 96.0, 1, 1),
    (TWO_PARTS, 13.0, 0, 2), (CONCAVE, 75.0, 0, 1), (TRIANGLE, 50.0, 0, 1),
    ("  polygon (( 0 0,10 0 , 10 10,0 10,0 0 ))", 100.0, 0, 1),
])
def test_area_holes_and_parts(spark, wkt, area, holes, parts):
    g = _measure(spark, wkt)
    assert g["geom_error"] is None
    assert g["area"] == pytest.approx(area)
    assert (g["n_holes"], g["n_parts"]) == (holes, parts)


@pytest.mark.parametrize("wkt, error", [
    (None, "null_geometry"),
    ("POLYGON((0 0, 10 0, 10 10, 0 10", "malformed"),
    ("POLYGON((0 0, 10 0, 10 10, 0 10, 1 1))", "malformed"),
    ("LINESTRING(0 0, 1 1)", "malformed"),
    ("POLYGON((0 0, 10 0, 20 0, 0 0))", "zero_area"),
])
def test_error_codes(spark, wkt, error):
    assert _measure(spark, wkt)["geom_error"] == error


def test_shells_counter_clockwise_and_holes_clockwise(spark):
    df = spark.createDataFrame([(SQUARE_CW,), (HOLED,)], "geometrie_wkt string")
    got = G.with_geometry(df).select(
        F.transform(F.col("geom.parts")[0], lambda r: G.ring_area2(r)).alias("a")).collect()
    assert got[0]["a"][0] > 0
    assert got[1]["a"][0] > 0 and got[1]["a"][1] < 0


@pytest.mark.parametrize("a, b, area", [
    (SQUARE, SHIFTED, 25.0),
    (SQUARE, RIGHT_NEIGHBOUR, 0.0),
    (HOLED, SQUARE, 96.0),
    (CONCAVE, SHIFTED, 0.0),  # the L lacks exactly the quarter the shifted square covers
    (TWO_PARTS, SQUARE, 13.0),
    (TRIANGLE, SHIFTED, 0.0),
    (SQUARE, TRIANGLE, 50.0),
])
def test_overlay_area(spark, a, b, area):
    left = _layer(spark, [("a", a)], "a_id")
    right = _layer(spark, [("b", b)], "b_id")
    got = left.crossJoin(right.withColumnRenamed("geom", "g2")).select(
        G.overlay_area(F.col("geom"), F.col("g2")).alias("area")).first()["area"]
    assert got == pytest.approx(area, abs=1e-9)


def test_touching_pairs_are_not_overlays(spark):
    left = _layer(spark, [("a", SQUARE)], "a_id")
    right = _layer(spark, [("b", RIGHT_NEIGHBOUR), ("c", SHIFTED)], "b_id")
    pairs = SJ.overlay_pairs(left, right, "a_id", "b_id", cell_size=7.0).collect()
    assert [(r["a_id"], r["b_id"]) for r in pairs] == [("a", "c")]


def test_points_on_the_border_belong_to_no_polygon(spark):
    polys = _layer(spark, [("a", SQUARE), ("b", RIGHT_NEIGHBOUR)], "pid")
    # Made-up points: inside a, on the shared edge, on a vertex, inside the hole region of nothing.
    pts = spark.createDataFrame([(1, 5.0, 5.0), (2, 10.0, 5.0), (3, 0.0, 0.0), (4, 15.0, 5.0)],
                                "k long, px double, py double")
    strict = {(r["k"], r["pid"]) for r in SJ.contains_pairs(polys, pts, "pid", "k", 4.0).collect()}
    assert strict == {(1, "a"), (4, "b")}
    closed = {(r["k"], r["pid"]) for r in SJ.contains_pairs(polys, pts, "pid", "k", 4.0, boundary=True).collect()}
    assert closed == {(1, "a"), (2, "a"), (2, "b"), (3, "a"), (4, "b")}


def test_distance_counts_the_boundary(spark):
    polys = _layer(spark, [("a", SQUARE)], "pid")
    pts = spark.createDataFrame([(1, 11.0, 5.0), (2, 13.0, 14.0), (3, 5.0, 5.0)], "k long, px double, py double")
    got = {r["k"]: r["distance"] for r in SJ.distance_pairs(pts, polys, "k", "pid", 5.0, 3.0).collect()}
    assert got == {1: pytest.approx(1.0), 2: pytest.approx(5.0), 3: 0.0}


_coord = st.integers(min_value=0, max_value=40)


@settings(max_examples=25, deadline=None)
@given(ax=_coord, ay=_coord, aw=st.integers(1, 30), ah=st.integers(1, 30),
       bx=_coord, by=_coord, bw=st.integers(1, 30), bh=st.integers(1, 30),
       cell=st.sampled_from([3.0, 10.0, 100.0]))
def test_rectangle_overlay_is_symmetric_and_cell_independent(spark, ax, ay, aw, ah, bx, by, bw, bh, cell):
    def rect(x, y, w, h):
        return f"POLYGON(({x} {y},{x + w} {y},{x + w} {y + h},{x} {y + h},{x} {y}))"
    a, b = rect(ax, ay, aw, ah), rect(bx, by, bw, bh)
    expect = max(0, min(ax + aw, bx + bw) - max(ax, bx)) * max(0, min(ay + ah, by + bh) - max(ay, by))
    left = _layer(spark, [("a", a)], "a_id")
    right = _layer(spark, [("b", b)], "b_id")
    ab = SJ.overlay_pairs(left, right, "a_id", "b_id", cell).collect()
    ba = SJ.overlay_pairs(right.withColumnRenamed("b_id", "x_id"), left.withColumnRenamed("a_id", "y_id"),
                          "x_id", "y_id", cell).collect()
    got_ab = ab[0]["area"] if ab else 0.0
    got_ba = ba[0]["area"] if ba else 0.0
    assert got_ab == pytest.approx(expect, abs=1e-6)
    assert got_ba == pytest.approx(expect, abs=1e-6)


def test_written_parcel_table_is_oriented_and_quarantines_errors(spark, odd, tmp_path):
    from geoledger.plans import cadastre as C
    from geoledger.sources.tables import read_table

    path = str(tmp_path / "parcels")
    C.write_parcel_geometry(C.parcel_geometry_table(read_table(spark, odd, "parcels")), path)
    written = spark.read.parquet(path)
    good = written.filter(F.col("status") == "usable")
    signs = good.select(F.explode(F.transform(
        "geom.parts", lambda p: F.transform(p, lambda r, i: (i == 0) == (G.ring_area2(r) > 0)))).alias("s"))
    assert signs.select(F.explode("s").alias("ok")).filter(~F.col("ok")).count() == 0
    assert good.filter(F.col("error").isNotNull()).count() == 0
    bad = written.filter(F.col("status") == "quarantine")
    assert bad.count() > 0 and bad.filter(F.col("error").isNull()).count() == 0
    assert written.select("egrid").distinct().count() == written.count()
