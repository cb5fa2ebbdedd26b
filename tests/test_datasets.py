"""Dataset scans and validation, strict JSON, locating and viewer documents on made-up rows."""

from __future__ import annotations

import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.functions.geometry import parse_polygons
from geoledger.functions.text import strict_json
from geoledger.plans import datasets, edits, viewer
from geoledger.sources.tables import SCHEMAS
from tests.conftest import duckdb_over


def table(spark, name, rows):
    """Rows of an input table; columns that a row does not name are NULL."""
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], SCHEMAS[name])


def field(name, type_name, sort, length=None, exposed=True):
    return Row(field_id=name, name=name, alias=None, type_name=type_name, str_length=length, sort=sort, exposed=exposed)


def made_up_dataset(spark):
    """Two made-up views of one table: all rows, and those of the row filter ``wells_open``."""
    place = {"dtype": "datasetview", "pub_scope": "child", "db_service_url": "db", "schema_name": "s", "table_name": "wells"}
    fields = [field("depth", "int2", 1), field("label", "varchar", 2, 4), field("level", "float8", 3), field("hidden", "int4", 4, exposed=False)]
    products = table(spark, "products", [
        {"dp_id": "all", "identifier": "wells", "geo_field_name": "geom", "fields": fields, **place},
        {"dp_id": "open", "identifier": "open wells", "row_filter_view_name": "wells_open", "fields": fields[:1], **place}])
    own = {"db_service_url": "db", "schema_name": "s", "table_name": "wells"}
    pairs = lambda **values: [Row(name=n, value=v) for n, v in values.items()]
    features = table(spark, "dataset_features", [
        {"feature_id": 1, "filter_views": ["wells_open"], "geometrie_wkt": "POINT(1 2)", "attrs": pairs(depth="12", label="abcd", level="12345678.5"), **own},
        {"feature_id": 2, "filter_views": [], "attrs": pairs(depth="40000", label="abcde", level="1,5", hidden="x"), **own},
        {"feature_id": 3, "attrs": [Row(name="depth", value="deep"), Row(name="depth", value="7")], **own},
        {"feature_id": 4, **own},
        {"feature_id": 5, "attrs": pairs(depth="x"), **(own | {"table_name": "other"})}])
    return products, features


def test_scan_returns_each_views_rows_with_typed_values(spark):
    got = {(r["dp_id"], r["feature_id"]): (r["geometry"], [a["value"] for a in r["attributes"]])
           for r in datasets.dataset_scan(*made_up_dataset(spark)).collect()}
    assert got == {("all", 1): ("POINT(1 2)", ["12", "abcd", "12345678.5"]), ("all", 2): (None, ["40000", "abcde", None]),
                   ("all", 3): (None, [None, None, None]), ("all", 4): (None, [None, None, None]), ("open", 1): (None, ["12"])}


def test_validation_reports_each_broken_rule(spark):
    got = {tuple(r) for r in datasets.validate_features(*made_up_dataset(spark)).collect()}
    assert got == {("all", 2, "depth", "range", "40000"), ("all", 2, "label", "length", "abcde"), ("all", 2, "level", "type", "1,5"),
                   ("all", 3, "depth", "type", "deep")}


def test_scan_reads_every_row_that_a_view_shows(spark, sf_small):
    want = duckdb_over(sf_small).execute("""
        SELECT count(*) FROM dataset_features f JOIN products p USING (db_service_url, schema_name, table_name)
        WHERE p.dtype = 'datasetview' AND (p.row_filter_view_name IS NULL OR list_contains(f.filter_views, p.row_filter_view_name))""").fetchone()[0]
    assert want and jobs.dataset_scan(spark, sf_small).count() == want
    assert jobs.validate_features(spark, sf_small).count() > 0


def test_json_must_fill_the_whole_text(spark):
    texts = {'{"a":1}': True, ' [1, "x"] ': True, '{"a":1} x': False, '{"a":1},"b":2': False, "1],[2": False, '1},{"v":2': False, "": False,
             '{"a":1,"a":2}': False, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["ok"] for r in df.select("t", strict_json(F.col("t")).isNotNull().alias("ok")).collect()} == texts


def test_rings_close_by_number(spark):
    df = spark.createDataFrame([("POLYGON((0 0, 1 0, 1 1, 0.0 0.00))",), ("POLYGON((0 0, 1 0, 1 1, 0 1))",)], "w string")
    assert [r[0] for r in df.select(parse_polygons(F.col("w")).isNotNull()).collect()] == [True, False]


def test_viewer_layers_are_queryable_and_offer_their_own_search_term(spark):
    products = table(spark, "products", [
        {"dp_id": "g", "dtype": "layergroup", "identifier": "group", "pub_scope": "root"},
        {"dp_id": "r", "dtype": "rasterview", "identifier": "raster", "pub_scope": "child"},
        {"dp_id": "f", "dtype": "facadelayer", "identifier": "facade", "pub_scope": "child"},
        {"dp_id": "v", "dtype": "datasetview", "identifier": "view", "pub_scope": "child", "search_type": "2_if_loaded"}])
    edges = table(spark, "product_edges", [
        {"parent_id": "g", "child_id": c, "edge_kind": "list", "sort": i, "visible": True} for i, c in enumerate("vrf")]
        + [{"parent_id": "f", "child_id": "v", "edge_kind": "facade"}])
    layers = viewer.map_sublayers(products, edges).filter("list_id = 'g'").first()["sublayers"]
    assert [(x["name"], x["queryable"], x["searchterms"]) for x in layers] == [("view", True, ["view"]), ("raster", True, []), ("facade", True, [])]


def test_address_edits_add_up_over_batches(spark, tmp_path):
    addresses = table(spark, "addresses", [{"addr_id": i, "strassenname": "Old", "hausnummer": "1"} for i in (1, 2, 3)])
    payloads = ['{"op": "update", "id": 1, "attrs": {"strassenname": "First"}}', '{"op": "delete", "id": 2}',
                '{"op": "update", "id": 1, "attrs": {"hausnummer": "9"}}', '{"op": "create", "id": 4, "attrs": {"strassenname": "New"}}',
                '{"op": "delete", "id": 3} and more']
    log = table(spark, "request_log", [{"req_id": i, "ts": datetime.datetime(2024, 1, 1, i), "action": "edit", "status": 200, "payload": p}
                                       for i, p in enumerate(payloads)]).cache()
    want = {(1, "First", "9"), (3, "Old", "1"), (4, "New", None)}
    for name, batches in {"one": ["true"], "two": ["req_id < 2", "req_id >= 2"], "late": ["req_id >= 2", "req_id < 2", "req_id < 2"]}.items():
        place = str(tmp_path / name)
        edits.write_address_table(addresses, place)
        for batch in batches:
            edits.merge_address_edits(log.filter(batch), place)
        rows = edits.read_address_table(spark, place).select("addr_id", "strassenname", "hausnummer").collect()
        assert len(rows) == 3 and {tuple(r) for r in rows} == want


def test_one_address_edit_leaves_all_other_files_untouched(spark, tmp_path):
    addresses = table(spark, "addresses", [{"addr_id": i, "strassenname": "Old", "hausnummer": str(i)} for i in range(500)])
    log = table(spark, "request_log", [{"req_id": 1, "ts": datetime.datetime(2024, 1, 1), "action": "edit", "status": 200,
                                        "payload": '{"op": "update", "id": 7, "attrs": {"strassenname": "New"}}'}])
    place = tmp_path / "addresses"
    edits.write_address_table(addresses, str(place))

    def files():
        return {str(f): f.stat().st_mtime_ns for f in place.rglob("*.parquet")}

    before = files()
    edits.merge_address_edits(log, str(place))
    after = files()
    replaced = {f.split("bucket=")[1].split("/")[0] for f in before.items() ^ after.items() for f in [f[0]]}
    assert len(replaced) == 1 and len(before) > 60
    rows = edits.read_address_table(spark, str(place)).collect()
    assert len(rows) == 500 and [r["addr_id"] for r in rows if r["strassenname"] == "New"] == [7]
