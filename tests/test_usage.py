"""Request-log analytics over many layers."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from geoledger.plans import reviews as R
from geoledger.plans import usage as U
from geoledger.sources.tables import SCHEMAS


def test_layers_with_few_users_need_no_full_sketch(spark):
    # Made-up log: 3,000 layers with two users each, and one layer with 3,000 users.
    n = F.col("id")
    log = spark.range(6000).select(
        n.alias("req_id"), F.timestamp_seconds(n).alias("ts"), F.concat(F.lit("user"), n % 3000).alias("user_name"), F.lit("getmap").alias("action"),
        F.array(F.concat(F.lit("layer"), F.floor(n / 2)), F.lit("base")).alias("layers"))
    users = U.distinct_users_per_layer(log)
    got = {r["layer"]: (r["users_est"], r["requests"]) for r in users.collect()}
    assert len(got) == 3001 and abs(got.pop("base")[0] - 3000) <= 150
    assert set(got.values()) == {(2, 2)}
    # A hash aggregate would reserve the largest sketch for every layer.
    assert "ObjectHashAggregate" in users._jdf.queryExecution().executedPlan().toString()


def _catalog(spark):
    products = spark.createDataFrame([("g", "layergroup", "group", "public"), ("a", "datasetview", "forest", "public"), ("b", "datasetview", "lake", "public")],
                                     "dp_id string, dtype string, identifier string, pub_scope string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["products"] if f.name not in products.columns]
    edges = spark.createDataFrame([("g", "b", "list", 1, True), ("g", "a", "list", 2, True)], SCHEMAS["product_edges"])
    return products.select("*", *missing), edges


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_requests_are_ordered_by_number_and_not_by_path(spark):
    products, edges = _catalog(spark)
    log = spark.createDataFrame([(1, "getmap", ["forest", "group"], [50])], "req_id long, action string, layers array<string>, opacities array<int>")
    drawn = U.expand_layer_requests(log, products, edges)
    assert [tuple(r) for r in drawn.orderBy("pos").collect()] == [(1, 1, "forest", 50), (1, 2, "lake", 100), (1, 3, "forest", 100)]
    sorts = re.findall(r"Sort \[req_id#\d+L? ASC[^\n]*", _plan(drawn))
    assert sorts and not any("path#" in s for s in sorts)


def test_usage_is_gathered_by_short_keys(spark):
    products, edges = _catalog(spark)
    log = spark.createDataFrame([(1, "mara", ["group", "forest"]), (2, "mara", ["lake"]), (3, None, ["forest"])], "req_id long, user_name string, layers array<string>").select(
        "*", F.timestamp_seconds("req_id").alias("ts"), F.lit("getmap").alias("action"), F.lit(200).alias("status"))
    review = R.layer_usage_review(log, products, edges)
    got = {r["identifier"]: (r["direct_requests"], r["all_requests"], r["users"]) for r in review.collect()}
    assert got == {"group": (1, 1, 1), "forest": (2, 2, 1), "lake": (1, 2, 1)}
    assert not re.search(r"Aggregate\(keys=\[dp_id#\d+, user_name#\d+", _plan(review))
