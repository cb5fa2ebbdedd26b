"""Service documents, download packages and usage reviews."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

import pytest

from geoledger import jobs
from geoledger.plans import downloads as DL
from geoledger.plans import reviews as R
from geoledger.sources.tables import Tables

ENTRIES = """
WITH um AS ({user_memberships}), gr AS ({group_roles}), rp AS ({role_permissions}), va AS ({view_attributes}), da AS ({data_api_datasets})
SELECT 'permission' AS service, 'users' AS section, to_json({{'name': name, 'groups': groups, 'roles': roles}}) AS entry FROM um
UNION ALL SELECT 'permission', 'groups', to_json({{'name': name, 'roles': roles}}) FROM gr
UNION ALL SELECT 'permission', 'roles', json_object('role', role, 'permissions', json_object('all_services',
    json_group_object(resource, CASE WHEN writable THEN json_object('writable', true) ELSE json_object() END))) FROM rp GROUP BY role
UNION ALL SELECT 'permission', 'dataproducts', to_json({{'name': p.identifier, 'attributes': va.attr_names}}) FROM va JOIN products p USING (dp_id)
UNION ALL SELECT 'permission', 'dataproducts', json_object('name', identifier, 'attributes', json_array()) FROM (
    SELECT DISTINCT p.dp_id, p.identifier, d.display_template FROM products p, dependencies d, unnest(d.links) AS u(l)
    WHERE p.dtype = 'rasterview' AND d.dtype = 'featureinfo' AND d.display_template IS NOT NULL AND u.l.relation_type = '1_display' AND u.l.dsv_id = p.dp_id)
UNION ALL SELECT 'permission', 'dataproducts', json_object('name', any_value(p.identifier), 'sublayers', to_json(list(c.identifier ORDER BY c.identifier)))
    FROM products p JOIN product_edges e ON e.parent_id = p.dp_id JOIN products c ON c.dp_id = e.child_id
    WHERE (p.dtype, e.edge_kind) IN (('facadelayer', 'facade'), ('layergroup', 'list')) GROUP BY p.dp_id
UNION ALL SELECT 'data', 'datasets', json_object('name', name, 'db_url', db_url, 'db_write_url', db_write_url, 'schema', schema, 'table_name', table_name,
    'primary_key', primary_key, 'geometry', json_object('geometry_column', geometry_column, 'geometry_type', geometry_type, 'srid', srid, 'allow_null', true),
    'fields', to_json(coalesce(list_transform(fields, lambda f: json_object('name', f.name, 'data_type', f.data_type, 'constraints', f.constraints::JSON)), []))) FROM da
"""


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def test_packages_hold_sound_features_only(spark, odd, tmp_path):
    t = Tables(spark, odd)
    written = DL.write_packages(DL.reviewed_features(t.products, t.dataset_features), str(tmp_path / "out"))
    rows = written.collect()
    for status in ("exported", "rejected"):
        files = spark.read.schema(written.schema).parquet(str(tmp_path / "out" / f"status={status}"))
        assert Counter((r["dp_id"], r["feature_id"]) for r in files.collect()) == Counter((r["dp_id"], r["feature_id"]) for r in rows if r["status"] == status)
    assert not [d for d in os.listdir(tmp_path / "out" / "status=rejected") if d.startswith("dp_id=")]
    broken = {(r["dp_id"], r["feature_id"]) for r in jobs.validate_features(spark, odd).collect()}
    assert rows and any(r["reasons"] == ["geometry"] for r in rows)
    for r in rows:
        assert (r["status"] == "exported") == (not r["reasons"])
        assert ((r["dp_id"], r["feature_id"]) in broken) == any(x != "geometry" for x in r["reasons"])
    listed = {r["dp_id"]: r for r in DL.package_list(t.products, written).collect()}
    assert set(listed) == {r["dp_id"] for r in jobs.wfs_layers(spark, odd).collect()}
    scanned = Counter(r["dp_id"] for r in jobs.dataset_scan(spark, odd).collect())
    for dp_id, r in listed.items():
        assert r["features"] == scanned[dp_id] == r["exported"] + r["rejected"]
        assert (r["xmin"] is None) == (not any(x["dp_id"] == dp_id and x["status"] == "exported" and x["geometry"] for x in rows))


def test_requests_through_loops_and_repeated_edges_count_once(spark):
    products = spark.createDataFrame([(i, i.upper(), "root" if i != "x" else "deleted") for i in "abcdx"], "dp_id string, identifier string, pub_scope string").selectExpr(
        "*", "'datasetview' AS dtype", "identifier AS title", "'' AS description", "'' AS search_type", "'' AS search_facet")
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("x", "c"), ("ghost", "d"), ("x", "ghost"), ("d", None)], "parent_id string, child_id string")
    day = datetime(2026, 1, 1)
    log = [(1, day, "u", 200, ["A", "B", "A"]), (1, day, "u", 200, ["A", "B", "A"]), (2, day, "v", 200, ["X", None]), (3, day, None, 200, ["C"]),
           (4, day, "w", 500, ["A"]), (5, day, "w", 200, None), (6, day, "w", 200, ["a", "A "])]
    requests = spark.createDataFrame(log, "req_id long, ts timestamp, user_name string, status int, layers array<string>").selectExpr("*", "'getmap' AS action")
    found = {r[0]: tuple(r[2:5]) for r in R.layer_usage_review(requests, products, edges).collect()}
    assert found == {"a": (1, 3, 2), "b": (1, 3, 2), "c": (1, 3, 2), "d": (0, 1, 1)}
