"""Reviews that hold the catalog and its permissions against their actual use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.operators.closure import reachable
from geoledger.plans import access as A
from geoledger.plans import catalog as K
from geoledger.session import stored


def served_requests(request_log: DataFrame) -> DataFrame:
    """Requests that succeeded and named layers, once each."""
    return (request_log.filter((F.col("status") < 400) & F.col("layers").isNotNull())
            .select("req_id", "ts", "user_name", "action", "layers").dropDuplicates(["req_id"]))


def layer_usage_review(request_log: DataFrame, products: DataFrame, edges: DataFrame) -> DataFrame:
    """How often, by how many users and when each live product was last requested, directly or through groups.

    A request uses the products that it names and everything below them.  Requests are
    first counted per user and set of named layers.  Each set is then followed down the product graph once, so a request that
    reaches a product on several ways still counts once, and the log is never joined to the graph.
    Products that nobody requested stay, with zeros.  Sets and products have short keys here, since their pairs outnumber the requests.
    """
    named = F.array_sort(F.array_distinct(F.array_compact("layers")))
    counts = stored(served_requests(request_log).select(named.alias("layers"), "user_name", "ts")
                    .groupBy("layers", "user_name").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts"))
                    .withColumn("layer_set", F.unhex(F.md5(F.to_json("layers")))), "layer-sets")
    live = stored(K.live_products(products).select("dp_id", "identifier", F.monotonically_increasing_id().alias("product")), "live-products")
    links = edges.select(F.col("parent_id").alias("node"), F.col("child_id").alias("next_node")).dropna().distinct()
    tops = products.select(F.col("dp_id").alias("node"), F.col("dp_id").alias("top"))
    below = (reachable(tops, links).join(live.select(F.col("dp_id").alias("node"), "product"), "node")
             .join(products.select(F.col("dp_id").alias("top"), F.col("identifier").alias("layer")), "top")
             .groupBy("layer", "product").agg(F.max(F.col("node") == F.col("top")).alias("direct")))
    used = (counts.select("layer_set", "layers").dropDuplicates(["layer_set"]).select("layer_set", F.explode("layers").alias("layer"))
            .join(below, "layer").select("layer_set", "product", "direct")
            .repartition("layer_set").groupBy("layer_set", "product").agg(F.max("direct").alias("direct")))  # dealt as the next join needs it
    usage = (used.join(counts.drop("layers"), "layer_set").groupBy("product", "user_name")
             .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("direct"), F.col("n")).otherwise(0)).alias("own"), F.max("ts").alias("ts"))
             .groupBy("product").agg(F.sum("own").alias("direct_requests"), F.sum("n").alias("all_requests"),
                                   F.count("user_name").alias("users"), F.max("ts").alias("last_used")))
    return (live.join(usage, "product", "left").fillna(0, ["direct_requests", "all_requests", "users"])
            .select("dp_id", "identifier", "direct_requests", "all_requests", "users", "last_used"))


def access_review(request_log: DataFrame, principals: DataFrame, products: DataFrame, edges: DataFrame,
                  dependencies: DataFrame) -> DataFrame:
    """For every permission that a role holds: who could use it, and whether anyone did.

    ``finding`` is ``no_holder``, ``unused``, ``write_unused`` (a write permission only read with) or ``in_use``.  The log is
    reduced to one row per user and resource before it meets the roles, so a user with most of
    the requests is counted in many tasks.  A request counts for each of its user's roles that hold the resource.
    """
    edit = F.col("action") == "edit"
    uses = (served_requests(request_log).filter(F.col("user_name").isNotNull())
            .select("user_name", "ts", F.coalesce(edit, F.lit(False)).alias("edit"), F.explode(F.array_distinct("layers")).alias("resource"))
            .groupBy("user_name", "resource").agg(F.count(F.when(~F.col("edit"), 1)).alias("reads"), F.count(F.when(F.col("edit"), 1)).alias("writes"),
                                                  F.max("ts").alias("last_used")))
    holders = stored(A.user_roles(principals).withColumnRenamed("role_name", "role"), "role-holders")
    permissions = A.role_permissions(principals, products, edges, dependencies)
    used = holders.join(uses, "user_name").groupBy("role", "resource").agg(
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"), F.max("last_used").alias("last_used"))
    reviewed = (permissions.join(holders.groupBy("role").agg(F.count(F.lit(1)).alias("holders")), "role", "left")
                .join(used, ["role", "resource"], "left").fillna(0, ["holders", "reads", "writes"]))
    finding = (F.when(F.col("holders") == 0, "no_holder").when(F.col("reads") + F.col("writes") == 0, "unused")
               .when(F.col("writable") & (F.col("writes") == 0), "write_unused").otherwise("in_use"))
    return reviewed.select("role", "resource", "writable", "holders", "reads", "writes", "last_used", finding.alias("finding"))
