"""Connected regions and building addresses on small made-up layers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.functions import geometry as G
from geoledger.plans import land_use as LU


def ring(x0, y0, x1, y1):
    return f"({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0})"


def box(x0, y0, x1, y1, *holes):
    return f"POLYGON({', '.join([ring(x0, y0, x1, y1), *(ring(*h) for h in holes)])})"


def regions(spark, rows):
    layer = spark.createDataFrame(rows, "lc_id long, art_txt string, geometrie_wkt string")
    return {r["lc_id"]: r["region_id"] for r in LU.cover_regions(layer, cell_size=25.0).collect()}


def test_what_adjoins(spark):
    rows = [
        (1, "wood", box(0, 0, 10, 10)), (2, "wood", box(10, 10, 20, 20)), (3, "lawn", box(10, 0, 20, 10)),  # one shared corner; another class
        (4, "wood", box(20.001, 10, 30, 20)), (5, "wood", box(30.002, 10, 40, 20)),  # one and two millimetres away
        (10, "wood", box(100, 0, 200, 100, (110, 10, 190, 90))), (11, "wood", box(140, 40, 150, 50)),  # an island in a clearing
        (12, "wood", box(300, 0, 400, 100)), (13, "wood", box(340, 40, 350, 50)),  # one inside the other
        (20, "wood", box(500, 0, 600, 10)), (21, "wood", box(540, -50, 550, 60)),  # edges cross, no corner lies inside
        (30, "wood", f"MULTIPOLYGON(({ring(700, 0, 710, 10)}), ({ring(900, 0, 910, 10)}))"), (31, "wood", box(910, 5, 920, 15)),
        (40, "wood", "POLYGON((0 0, 1 0, 2 0, 0 0))"), (41, "wood", "POLYGON((0 0, 1"), (42, None, box(0, 0, 10, 10)), (43, "wood", None),
    ]
    assert regions(spark, rows) == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 10: 10, 11: 11, 12: 12, 13: 12, 20: 20, 21: 20, 30: 30, 31: 30}


def test_regions_equal_an_all_pairs_comparison(spark):
    rng = random.Random(4)
    boxes = {}
    for i in range(150):
        x, y = rng.randrange(0, 300, 5), rng.randrange(0, 300, 5)
        boxes[i] = (x, y, x + rng.choice([5, 10, 60]), y + rng.choice([5, 10]))
    kind = {i: rng.choice("ab") for i in boxes}
    label, changed = {i: i for i in boxes}, True
    while changed:
        changed = False
        for i, a in boxes.items():
            for j, b in boxes.items():
                meet = a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
                if meet and kind[i] == kind[j] and label[j] < label[i]:
                    label[i], changed = label[j], True
    assert regions(spark, [(i, kind[i], box(*b)) for i, b in boxes.items()]) == label


def test_region_table_adds_up(spark, odd):
    found = jobs.contiguous_cover(spark, odd)
    areas = jobs.geometry_measures(spark, odd).filter("art_txt IS NOT NULL AND area > 0")
    total, want = found.agg(F.sum("area"), F.sum("n_areas")).first(), areas.agg(F.sum("area"), F.count("*")).first()
    assert abs(total[0] - want[0]) < 1e-3 and total[1] == want[1]


def test_courtyards_are_outside_and_walls_inside(spark):
    cover = spark.createDataFrame([(1, "building", box(0, 0, 30, 30, (10, 10, 20, 20))), (2, "building", box(50, 0, 60, 10)), (3, "garden", box(70, 0, 80, 10))],
                                  "lc_id long, art_txt string, geometrie_wkt string")
    points = [(1, 15.0, 15.0), (2, 10.0, 15.0), (3, 75.0, 5.0), (4, None, 5.0), (5, 60.0, 10.0)]
    addresses = spark.createDataFrame([(i, "Dorfweg ", str(i // 5), 4500, " ort", x, y) for i, x, y in points],
                                      "addr_id long, strassenname string, hausnummer string, plz int, ortschaft string, lage_x double, lage_y double")
    found = {tuple(r) for r in LU.address_building_check(addresses.union(addresses), cover).collect()}
    assert found == {("address_off_building", 1), ("address_off_building", 3), ("address_without_position", 4),
                     *(("repeated_address", i) for i in (1, 2, 3, 4))}


def test_any_geometry_text_is_summarised(spark):
    texts = {
        "POINT(1 2)": ("POINT", 1, 2, 1, 2), " point ( -1.5   2e1 )\n": ("POINT", -1.5, 20, -1.5, 20), "LINESTRING(0 0, 3 4)": ("LINESTRING", 0, 0, 3, 4),
        "LINESTRING(0 0, 1 1, 2 2, 3 3, 4 4)": ("LINESTRING", 0, 0, 4, 4), box(0, 0, 2, 3): ("POLYGON", 0, 0, 2, 3),
        box(0, 0, 9, 9, (1, 1, 2, 2)): ("POLYGON", 0, 0, 9, 9), f"MULTIPOLYGON(({ring(0, 0, 1, 1)}), ({ring(5, 5, 6, 7)}))": ("MULTIPOLYGON", 0, 0, 6, 7),
        "MULTIPOINT(1 1, 2 2)": ("MULTIPOINT", 1, 1, 2, 2), "MULTILINESTRING((0 0, 1 1), (2 2, 3 3))": ("MULTILINESTRING", 0, 0, 3, 3),
        "POINT(1)": None, "POINT(1 2, 3 4)": None, "LINESTRING(0 0)": None, "LINESTRING(0 0, 1": None, "POLYGON((0 0, 1 0, 1 1, 0 1))": None,
        "POLYGON((0 0, 1 0, 0 0))": None, "POLYGON(0 0, 1 0, 1 1, 0 0)": None, "POINT(1 2) x": None, "": None, None: None,
        "LINESTRING(" + ", ".join(f"{i} {i}" for i in range(30_000)) + ")": ("LINESTRING", 0, 0, 29_999, 29_999),
    }
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", G.wkt_summary(F.col("t")).alias("s")).collect()
    assert {r["t"]: tuple(r["s"]) if r["s"] else None for r in found} == texts
