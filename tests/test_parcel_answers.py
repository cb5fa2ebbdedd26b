"""Full parcel answers against the jobs that they are made of, and the cadastre's checks on made-up parcels."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from geoledger import jobs
from geoledger.plans import parcel_answers as PA


def square(x0, y0, x1, y1):
    return f"POLYGON(({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


def test_answers_hold_what_the_single_jobs_return(spark, odd):
    found = {r["egrid"]: r for r in jobs.parcel_info_export(spark, odd).collect()}
    details = {r["egrid"]: r for r in jobs.parcel_details(spark, odd).collect()}
    usable = {r["egrid"]: r for r in jobs.parcel_geometry_ingest(spark, odd).filter("error IS NULL").collect()}
    assert set(found) == set(details) & set(usable)
    lists = defaultdict(lambda: defaultdict(list))
    for name, job, key, fields in (
            ("land_cover", jobs.land_cover_fractions, "egrid", ("art_txt", "area", "area_percent")),
            ("addresses", jobs.parcel_addresses, "egrid", ("strassenname", "hausnummer", "plz", "ortschaft")),
            ("related", jobs.rights_on_parcels, "egrid", ("right_egrid", "nummer", "art_txt", "area")),
            ("related", jobs.parcels_under_rights, "right_egrid", ("egrid", "nummer", "art_txt", "area")),
            ("place_names", jobs.parcel_place_names, "egrid", ("flurname",))):
        for row in job(spark, odd).orderBy("pos").collect():
            lists[name][row[key]].append(tuple(row[f] for f in fields))
    for egrid, row in found.items():
        assert (row["grundbuchamt"], row["nfgeometer"], row["nummer"]) == (details[egrid]["grundbuchamt"], details[egrid]["nfgeometer"], usable[egrid]["nummer"])
        for name in ("land_cover", "addresses", "related"):
            got, want = [tuple(x) for x in row[name]], lists[name][egrid]
            assert [[pytest.approx(v, rel=1e-6) if isinstance(v, float) else v for v in x] for x in want] == [list(x) for x in got]
        assert [(n,) for n in row["place_names"]] == lists["place_names"][egrid]


def test_cadastre_findings(spark):
    land, day = "Liegenschaft", datetime(2026, 1, 1)
    rows = [("a", land, 100, 1, "d", square(0, 0, 10, 10)), ("b", land, 100, 1, "d", square(8, 0, 18, 10)), ("c", land, 103, 1, "d", square(20, 0, 30, 10)),
            ("e", land, None, 2, "d", square(90, 0, 100, 10)), ("f", land, 100, 9, None, square(200, 0, 210, 10)), ("g", land, 200, 1, "d", square(90, 50, 110, 60)),
            ("r", "Baurecht", 4, 1, "d", square(1, 1, 3, 3)), ("s", "Baurecht", 4, 1, "x", square(50, 50, 52, 52))]
    parcels = spark.createDataFrame([(e, "1", art, area, bfs, nb, wkt, 2056, day) for e, art, area, bfs, nb, wkt in rows],
                                    "egrid string, nummer string, art_txt string, flaechenmass long, bfs_nr int, nbident string, geometrie_wkt string, srid int, imported_at timestamp")
    towns = spark.createDataFrame([(1, square(0, 0, 100, 100)), (2, "POLYGON((0 0")], "bfs_nr int, geometrie_wkt string")
    districts = spark.createDataFrame([("d",)], "nbident string")
    found = {(r["rule"], r["egrid"]): r["amount"] for r in PA.cadastre_audit(parcels.union(parcels), towns, districts).collect()}
    assert found == {("land_overlap", "a"): pytest.approx(20), ("land_overlap", "b"): pytest.approx(20), ("right_without_land", "s"): pytest.approx(4),
                     ("outside_municipality", "g"): pytest.approx(100), ("area_differs", "c"): pytest.approx(3), ("missing_area", "e"): None,
                     ("unknown_municipality", "f"): None, ("unknown_district", "f"): None, ("unknown_district", "s"): None}
    assert PA.cadastre_audit(parcels.limit(0), towns, districts).count() == 0


def test_neighbours_and_their_common_border(spark):
    ring_with_hole = "POLYGON((200 0, 230 0, 230 30, 200 30, 200 0), (210 10, 210 20, 220 20, 220 10, 210 10))"
    shapes = {
        "a": "POLYGON((0 0, 10 0, 10 3, 10 6, 10 10, 0 10, 0 0))",  # extra vertices on the border
        "b": "POLYGON((20 10, 10 10, 10 0, 20 0, 20 10))",  # clockwise, starts elsewhere
        "c": square(10, 10, 20, 20),  # meets a in a corner
        "d": square(20.005, 5, 30, 40),  # five millimetres beside b and c
        "e": square(30.02, 5, 40, 40),  # two centimetres beside d
        "h": ring_with_hole, "i": square(210, 10, 220, 20),  # an island that fills the hole
        "z": "POLYGON((300 0, 310 0, 300 10, 300 0))", "y": "POLYGON((310 0, 310 10, 300 10, 310 0))",  # a slanted border
    }
    parcels = spark.createDataFrame([(k, k.upper(), "Liegenschaft", w, 2056, datetime(2026, 1, 1)) for k, w in shapes.items()],
                                    "egrid string, nummer string, art_txt string, geometrie_wkt string, srid int, imported_at timestamp").selectExpr(
        "*", "0L AS flaechenmass", "1 AS bfs_nr", "'' AS nbident")
    found = {(r["egrid"], r["neighbour"]): r["border"] for r in PA.parcel_neighbours(parcels, cell_size=16.0).collect()}
    want = {("a", "b"): 10, ("b", "c"): 10, ("b", "d"): 5, ("c", "d"): 10, ("h", "i"): 40, ("y", "z"): 200 ** 0.5}
    assert found == {pair: pytest.approx(length, abs=0.05) for (a, b), length in want.items() for pair in ((a, b), (b, a))}


@pytest.mark.parametrize("write", [PA.write_parcel_answers])
def test_rows_are_computed_once_to_be_written(spark, tmp_path, write):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(300, numPartitions=3).selectExpr("cast(id as string) egrid", "id % 2 bfs_nr").mapInArrow(count, "egrid string, bfs_nr long")
    write(rows, str(tmp_path / "out"))
    assert computed.value == 300 and spark.read.parquet(str(tmp_path / "out")).count() == 300


def test_audit_does_not_gather_the_parcels_of_a_municipality(spark, sf_small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.cadastre_audit(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(egrid" in plan
    assert "hashpartitioning(bfs_nr" not in plan and "hashpartitioning(nbident" not in plan
