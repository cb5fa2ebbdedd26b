"""Request-log analytics: activity per user and day, layer popularity, distinct users, layer expansion."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.functions.time import utc_date
from geoledger.plans import catalog as K
from geoledger.session import stored


def distinct_requests(request_log: DataFrame) -> DataFrame:
    """One row per req_id (repeated deliveries are exact copies)."""
    return request_log.dropDuplicates(["req_id"])


def user_activity_daily(request_log: DataFrame) -> DataFrame:
    """Requests, errors and edits per UTC day and user (anonymous traffic as NULL user).

    A hash aggregate with map-side partial counts: the dominant service
    account's rows are combined in every task before the shuffle.
    """
    r = distinct_requests(request_log.select("req_id", "ts", "user_name", "action", "status"))
    return r.groupBy(utc_date("ts").alias("day"), "user_name").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.count(F.when(F.col("action") == "edit", 1)).alias("edits"),
        F.max("ts").alias("last_ts"))


def layer_requests(request_log: DataFrame) -> DataFrame:
    """(req_id, ts, user_name, layer): each distinct layer named by a getmap request, once."""
    r = request_log.filter(F.col("action") == "getmap").select(
        "req_id", "ts", "user_name", F.explode(F.array_distinct("layers")).alias("layer"))
    return r.filter(F.col("layer").isNotNull()).dropDuplicates(["req_id", "layer"])


def top_layers_daily(request_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested layers of each UTC day (ties by layer name)."""
    counts = layer_requests(request_log).groupBy(utc_date("ts").alias("day"), "layer").agg(
        F.count("*").alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("layer"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", "rank", "layer", "requests"))


def distinct_users_per_layer(request_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct named users per layer (HyperLogLog), with exact request counts.

    ``rsd`` is the relative standard deviation of the estimate.  The sketch of a
    layer grows with its users up to a fixed size, so the many layers with
    few users need little memory, and one requested by most users no more than the full sketch.
    """
    lr = layer_requests(request_log).filter(F.col("user_name").isNotNull())
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # log2 of the sketch's registers
    return lr.groupBy("layer").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("user_name"), size)).alias("users_est"),
        F.count("*").alias("requests"))


_PATH_KEY = "array<struct<n:boolean,sort:int,identifier:string>>"


def _share(part: str, value: Column, transparency: str) -> Column:
    """One more product's opacity in the exact fraction ``num`` / ``den``; opaque products leave it as it is."""
    factor = 100 - F.col(transparency) if part == "num" else F.lit(100)
    whole = F.col(transparency) == 0
    return F.when(whole, value.cast("decimal(38,0)")).otherwise((value * factor).cast("decimal(38,0)")).alias(part)


def layer_leaves(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Every product expanded to the leaf layers it draws, one row per path from it to a leaf.

    Groups and maps expand through their list edges, facades through their
    facade edges; other products are leaves of themselves.  A parent's
    repeated edges to one child count once, with the child's least sort.
    ``path`` holds the (sort NULL last, sort, identifier) keys from the root
    down, so ordering by it gives drawing order.  ``num`` / ``den`` is the
    exact product of (100 - transparency)/100 over every product on the path.
    This is a catalog-sized table.  Each level is written to the shared folder
    until none is left; a product that contains itself is not entered again.
    """
    p = products.select("dp_id", "dtype", "identifier",
                        F.coalesce("transparency", F.lit(0)).cast("long").alias("tr"))
    kids = (edges.filter(F.col("child_id").isNotNull())
            .groupBy("parent_id", "edge_kind", "child_id").agg(F.min("sort").alias("c_sort"))
            .join(p.select(F.col("dp_id").alias("child_id"), F.col("dtype").alias("c_dtype"),
                           F.col("identifier").alias("c_identifier"), F.col("tr").alias("c_tr")), "child_id"))
    expands = F.when(F.col("dtype").isin(K.LAYERGROUP, K.MAP), F.lit("list")).when(
        F.col("dtype") == K.FACADE, F.lit("facade"))
    frontier = p.select(F.col("dp_id").alias("root_id"), "dp_id", "dtype", "identifier",
                        _share("num", F.lit(1), "tr"), _share("den", F.lit(1), "tr"),
                        F.array().cast(_PATH_KEY).alias("path"), F.array("dp_id").alias("entered"))
    leaves = frontier.filter(expands.isNull())
    while not frontier.isEmpty():
        inner = frontier.filter(expands.isNotNull()).withColumn("ek", expands)
        frontier = stored(inner.join(
            kids, (F.col("dp_id") == F.col("parent_id")) & (F.col("ek") == F.col("edge_kind"))
            & ~F.array_contains("entered", F.col("child_id"))).select(
            "root_id", F.col("child_id").alias("dp_id"), F.col("c_dtype").alias("dtype"),
            F.col("c_identifier").alias("identifier"), _share("num", F.col("num"), "c_tr"),
            _share("den", F.col("den"), "c_tr"),
            F.concat("path", F.array(F.struct(F.col("c_sort").isNull().alias("n"), F.col("c_sort").alias("sort"),
                                              F.col("c_identifier").alias("identifier")))).alias("path"),
            F.concat("entered", F.array("child_id")).alias("entered")), "layer-level")
        leaves = leaves.unionByName(frontier.filter(expands.isNull()))
    return leaves.select("root_id", F.col("dp_id").alias("leaf_id"), F.col("identifier").alias("leaf"),
                         "path", "num", "den")


def expand_layer_requests(request_log: DataFrame, products: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand each map request's layers into the ordered leaf layers drawn, with multiplied opacity.

    The catalog is expanded once (:func:`layer_leaves`) and the leaves of each
    name are numbered in drawing order, then the requested names are joined to it.  So the request log
    is read once whatever the depth of the layer tree, and its rows carry a number instead of the path.  Opacity is the requested one
    (100 when absent) times (100 - transparency)% of every product on the
    path, computed exactly in decimals and rounded half to even.
    """
    req = (request_log.filter((F.col("action") == "getmap") & F.col("layers").isNotNull())
           .select("req_id", "layers", "opacities").dropDuplicates(["req_id"]))
    items = req.select("req_id", "opacities", F.posexplode("layers").alias("k", "name")).select(
        "req_id", "k", "name",
        F.coalesce(F.try_element_at("opacities", F.col("k") + 1), F.lit(100)).cast("long").alias("req_op"))
    named = products.select(F.col("dp_id").alias("root_id"), F.col("identifier").alias("name"))
    drawing = Window.partitionBy("name").orderBy("path", "leaf_id")
    leaves = (layer_leaves(products, edges).join(named, "root_id")
              .select("name", F.row_number().over(drawing).alias("nth"), "leaf", "num", "den"))
    hits = items.join(leaves, "name")
    shown, den = (F.col("req_op") * F.col("num")).cast("decimal(38,0)"), F.col("den")
    whole = F.floor(shown / den).cast("long")  # the quotient is rounded, so whole numbers decide
    whole = whole - F.when(whole * den > shown, 1).otherwise(0)
    twice = 2 * (shown - whole * den)
    opacity = whole + F.when((twice > den) | ((twice == den) & (whole % 2 == 1)), 1).otherwise(0)
    drawn = hits.select("req_id", "k", "nth", "leaf", opacity.cast("int").alias("opacity"))
    w = Window.partitionBy("req_id").orderBy("k", "nth")
    return drawn.select("req_id", F.row_number().over(w).alias("pos"), "leaf", "opacity")
