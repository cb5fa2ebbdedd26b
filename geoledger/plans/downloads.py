"""Bulk downloads: every downloadable dataset as a package of its sound features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.functions import geometry as G
from geoledger.plans import datasets as DS
from geoledger.plans import services as S
from geoledger.session import stored
from geoledger.sources.sinks import write_partitioned

ENVELOPE = ("xmin", "ymin", "xmax", "ymax")


def reviewed_features(products: DataFrame, features: DataFrame) -> DataFrame:
    """Every feature of every downloadable dataset, with the ``reasons`` that speak against it.

    A reason is ``<field>: <rule>`` for a broken rule, or ``geometry`` for a text that is no geometry of the dataset's type.  A feature without
    geometry is sound.  ``status`` is ``exported`` or ``rejected``.
    """
    offered = products.join(S.wfs_layers(products).select("dp_id").distinct(), "dp_id", "left_semi")
    types = offered.select("dp_id", F.regexp_replace(F.upper("geo_type"), r"\s+", "").alias("geo_type")).dropDuplicates(["dp_id"])
    broken = (DS.validate_features(offered, features).groupBy("dp_id", "feature_id")
              .agg(F.sort_array(F.collect_set(F.concat_ws(": ", "field", "rule"))).alias("broken")))
    rows = (DS.dataset_scan(offered, features).join(types, "dp_id").join(broken, ["dp_id", "feature_id"], "left")
            .withColumn("shape", F.explode(F.array(G.wkt_summary(F.col("geometry"))))))  # computed once, not again in every column
    sound = F.col("geometry").isNull() | F.coalesce(F.col("shape.kind") == F.col("geo_type"), F.lit(False))
    reasons = F.concat(F.coalesce("broken", F.array().cast("array<string>")), F.when(sound, F.array().cast("array<string>")).otherwise(F.array(F.lit("geometry"))))
    return (rows.withColumn("reasons", reasons)
            .select("dp_id", "feature_id", "geometry", "attributes", *(F.col(f"shape.{c}").alias(c) for c in ENVELOPE), "reasons",
                    F.when(F.size("reasons") == 0, "exported").otherwise("rejected").alias("status")))


def write_packages(reviewed: DataFrame, path: str) -> DataFrame:
    """Write packages and quarantine, and return the rows of both.

    ``status=exported/dp_id=<dataset>`` is a dataset's package.  A large dataset spans several files.
    ``status=rejected`` is one table with the faulty features of all datasets and their reasons.  The returned rows come from the
    table that both were written from, as reading them from thousands of packages would take longer.
    """
    rows = stored(reviewed, "reviewed-features")
    write_partitioned(rows.filter(F.col("status") == "exported").drop("status"), f"{path}/status=exported", "dp_id", "feature_id")
    rows.filter(F.col("status") == "rejected").drop("status").write.mode("overwrite").parquet(f"{path}/status=rejected")
    return rows


def package_list(products: DataFrame, written: DataFrame) -> DataFrame:
    """One row per downloadable dataset: its features, how many were exported or rejected, and the package's envelope."""
    exported = F.col("status") == "exported"
    counts = written.groupBy("dp_id").agg(
        F.count(F.lit(1)).alias("features"), F.count(F.when(exported, 1)).alias("exported"), F.count(F.when(~exported, 1)).alias("rejected"),
        *((F.min if c.endswith("min") else F.max)(F.when(exported, F.col(c))).alias(c) for c in ENVELOPE))
    return (S.wfs_layers(products).select("dp_id", F.col("name").alias("identifier")).join(counts, "dp_id", "left")
            .fillna(0, ["features", "exported", "rejected"]).select("dp_id", "identifier", "features", "exported", "rejected", *ENVELOPE))
