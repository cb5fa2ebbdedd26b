"""Layer trees of any depth, and stored JSON that is only nearly right; all rows are made up."""

from __future__ import annotations

import json

from geoledger.plans import viewer as V
from geoledger.plans.trees import nested_groups


def test_groups_nest_to_any_depth_and_loops_end(spark):
    names = [f"g{i}" for i in range(10)]
    groups = spark.createDataFrame([(n, n, n == "g0", json.dumps({"name": n})) for n in [*names, "x", "y", "self", "bare"]],
                                   "dp_id string, identifier string, root_published boolean, head string")
    members = spark.createDataFrame([("leaf", "leaf", False, '{"name":"leaf"}')], "dp_id string, identifier string, root_published boolean, doc string")
    links = [*zip(names, names[1:]), ("g9", "leaf"), ("g0", "leaf"), ("x", "y"), ("y", "x"), ("x", "leaf"), ("y", "leaf"), ("self", "self"), ("self", "leaf"), ("bare", "missing")]
    edges = spark.createDataFrame([(a, b, "list", None) for a, b in [*links, *links]], "parent_id string, child_id string, edge_kind string, sort int")
    docs = {r["dp_id"]: json.loads(r["doc"]) for r in nested_groups(edges, groups, members).collect()}
    leaf = {"name": "leaf"}
    want = {"name": "g9", "layers": [leaf]}
    for n in reversed(names[:-1]):
        want = {"name": n, "layers": [want] + ([leaf] if n == "g0" else [])}
    assert docs["g0"] == want
    assert {n: docs[n] for n in docs if n not in names} == {n: {"name": n, "layers": [leaf]} for n in ("x", "y", "self")}


def test_stored_json_of_integrations(spark):
    products = spark.createDataFrame([("m", "map one", "root")], "dp_id string, identifier string, pub_scope string")
    stored = {"nan": ('{"x": NaN}', "[NaN]"), "half": (r'{"x": "\ud800"}', r'["\ud800"]'), "twice": ('{"a": 1, "a": 2}', '[{"a": 1, "a": 2}, 3]'),
              "more": ('{"a": 1} x', "[1] x"), "other": ("[1]", '{"a": 1}'), "none": (None, None)}
    rows = [(k, "ccc", k, "m", *v) for k, v in stored.items()]
    dependencies = spark.createDataFrame(rows, "dep_id string, dtype string, name string, map_id string, notify_layers string, locator_layers string")
    configs = {r["dep_id"]: json.loads(r["config"]) for r in V.client_integrations(dependencies, products).collect()}
    assert set(configs) == {"half", "twice"} and configs["twice"]["a"] == 2 and configs["half"]["x"] == "\ud800"
    filters = [(r["dep_id"], r["pos"], json.loads(r["filter"])) for r in V.locator_filters(dependencies, products).collect()]
    assert sorted(filters) == [("half", 0, "\ud800"), ("twice", 0, {"a": 2}), ("twice", 1, 3)]
