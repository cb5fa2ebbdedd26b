"""What depends on a database table, before it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.operators.closure import reachable
from geoledger.plans import access as A
from geoledger.plans import catalog as K

SOURCE = ["db_service_url", "schema_name", "table_name"]


def table_change_impact(products: DataFrame, edges: DataFrame, dependencies: DataFrame, principals: DataFrame) -> DataFrame:
    """Every live product and dependency that a change of a database table affects, with the number of users who may see it.

    A table affects its dataset views, the facades, groups and maps above them at any level, the dependencies that
    link one of the views, and the client integrations of an affected map.  Deleted products neither appear nor pass the effect on.
    """
    live = products.filter(K.is_live(F.col("pub_scope")))
    views = live.filter(F.col("dtype") == K.DATASETVIEW).dropna(subset=SOURCE).select(F.col("dp_id").alias("node"), *SOURCE)
    ids = live.select("dp_id")
    links = (edges.join(ids.withColumnRenamed("dp_id", "parent_id"), "parent_id", "left_semi").join(ids.withColumnRenamed("dp_id", "child_id"), "child_id", "left_semi")
             .select(F.col("child_id").alias("node"), F.col("parent_id").alias("next_node")).distinct())
    affected = reachable(views, links).withColumnRenamed("node", "object_id")
    linked = (dependencies.select(F.col("dep_id").alias("object_id"), F.explode("links.dsv_id").alias("node")).join(views, "node").select("object_id", *SOURCE))
    clients = (dependencies.filter(F.col("dtype") == "ccc").select("dep_id", F.col("map_id").alias("object_id")).join(affected, "object_id")
               .select(F.col("dep_id").alias("object_id"), *SOURCE))
    described = products.select(F.col("dp_id").alias("object_id"), "dtype", F.col("identifier").alias("name"), F.col("identifier").alias("resource")).union(
        dependencies.select("dep_id", "dtype", "name", F.split_part("name", F.lit("."), F.lit(1))))
    users = A.effective_permissions(principals, products, edges, dependencies).groupBy("resource").agg(F.count(F.lit(1)).alias("users"))
    return (affected.select("object_id", *SOURCE).union(linked).union(clients).distinct().join(described, "object_id").join(users, "resource", "left")
            .select(*SOURCE, "object_id", "dtype", "name", F.coalesce("users", F.lit(0)).alias("users")))
