"""The land register's history: every state of a parcel with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("nummer", "art_txt", "flaechenmass", "bfs_nr", "nbident", "geometrie_wkt", "srid")


def parcel_history(parcels: DataFrame) -> DataFrame:
    """Every state a parcel has had over all deliveries, with its validity and what changed.

    A delivery that changes nothing continues the state before it.  Values compare as stored, and NULL equals
    NULL.  The latest state is open-ended (``valid_to`` is NULL), and the first one has no ``changed``.
    Repeated deliveries of one version are copies and count once.
    """
    order = Window.partitionBy("egrid").orderBy("imported_at")
    versions = (parcels.select("egrid", "imported_at", *STATE).dropDuplicates(["egrid", "imported_at"])
                .withColumn("before", F.lag(F.struct(*STATE)).over(order)))
    differs = F.array_sort(F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in STATE))))
    states = (versions.withColumn("changed", F.when(F.col("before").isNotNull(), differs))
              .filter(F.col("changed").isNull() | (F.size("changed") > 0)))
    return states.select("egrid", F.row_number().over(order).alias("version"), F.col("imported_at").alias("valid_from"),
                         F.lead("imported_at").over(order).alias("valid_to"), "changed", *STATE)


def write_parcel_history(history: DataFrame, path: str) -> None:
    """Write the history sorted by parcel, so that reading one parcel skips most files."""
    (history.repartitionByRange("egrid", "version").sortWithinPartitions("egrid", "version")
     .write.mode("overwrite").parquet(path))
