"""Structured Streaming jobs over the web-map service log.

Files can arrive in any order and repeat requests of earlier files.  Repeated
deliveries are exact copies, so each micro-batch drops the repeats within
itself and those that the stored requests of the same days hold already.  That
needs no state in memory and no limit on how late a request may arrive.

Every sink is written through ``foreachBatch`` with the micro-batch id in the
output path and dynamic partition overwrite.  A batch that is replayed after a
failure does not compare itself with its own earlier output and replaces it.
Together with the checkpoint this gives the same final rows after any stop and
restart.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoledger.functions.time import utc_date
from geoledger.sources.tables import SCHEMAS

SESSION_GAP_SECONDS = 30 * 60
BATCH_SIZE = 1 << 30  # bytes


def log_stream(spark: SparkSession, source_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The request log below ``source_dir`` as a stream, repeats included.

    Each micro-batch takes files of up to ``batch_size`` bytes (at least one).  A log delivered in
    many small files so needs no more batches than the same log in a few large ones.
    """
    reader = spark.readStream.schema(SCHEMAS["request_log"]).option("maxBytesPerTrigger", batch_size)
    folder, name = _split_source(source_dir)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _split_source(source: str):
    """A stream reads a folder; a single Parquet file is read as its folder filtered to that name."""
    path = source.rstrip("/")
    local = path[5:] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def _write_batch(rows: DataFrame, batch_id: int, path: str, partition_cols: list[str]) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(path))


def _store_new_requests(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add the requests of a batch that the table lacks, by UTC day.

    Rows are gathered by day before they are written.  Otherwise each task would
    write a file for every day, and a table of many tiny files is slow to write, list and read.
    """
    fresh = batch.dropDuplicates(["req_id"]).withColumn("day", utc_date("ts"))
    if _exists(batch.sparkSession, table_dir):
        first, last = batch.agg(F.min(utc_date("ts")), F.max(utc_date("ts"))).first()
        schema = fresh.select("req_id", "day").schema.add("batch_id", "long")
        known = (batch.sparkSession.read.schema(schema).parquet(table_dir)
                 .filter(F.col("day").between(F.lit(first), F.lit(last)) & (F.col("batch_id") != batch_id)))
        fresh = fresh.join(known, "req_id", "left_anti")
    _write_batch(fresh.hint("rebalance", "day"), batch_id, table_dir, ["day"])


def _run(spark: SparkSession, source_dir: str, checkpoint_dir: str, write, columns: Sequence[str] = ("*",)) -> None:
    q = (log_stream(spark, source_dir).select(*columns).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def run_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, columns: Sequence[str] = ("*",)) -> None:
    """Stream the log into a clean request table partitioned by UTC day; resumes from the checkpoint.

    A table for one purpose can do with some ``columns``, which must include ``req_id`` and ``ts``.
    """
    _run(spark, source_dir, checkpoint_dir, lambda batch, batch_id: _store_new_requests(batch, batch_id, table_dir), columns)


def read_clean_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean request table written by :func:`run_ingest`."""
    return spark.read.parquet(table_dir).drop("batch_id")


def run_layer_usage(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Count the requests of each map layer per UTC hour; late rows add to their own hour.

    Each micro-batch stores its new requests and then the counts that these add.
    """
    requests = f"{table_dir}/requests"

    def write(batch: DataFrame, batch_id: int) -> None:
        _store_new_requests(batch, batch_id, requests)
        own = batch.sparkSession.read.schema(batch.schema.add("batch_id", "long")).parquet(requests).filter(F.col("batch_id") == batch_id)
        hour = F.timestamp_seconds(F.unix_seconds("ts") - F.pmod(F.unix_seconds("ts"), F.lit(3600)))
        counts = (own.filter(F.col("action") == "getmap")
                  .select(hour.alias("window_start"), F.explode(F.array_distinct("layers")).alias("layer"))
                  .filter(F.col("layer").isNotNull()).groupBy("window_start", "layer").agg(F.count("*").alias("requests")))
        _write_batch(counts, batch_id, f"{table_dir}/usage", [])

    _run(spark, source_dir, checkpoint_dir, write)


def read_layer_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals: for each hour and layer the sum of what all batches added."""
    return spark.read.parquet(f"{table_dir}/usage").groupBy("window_start", "layer").agg(F.sum("requests").alias("requests"))


def sessionize(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each named user: a new session starts after more than ``gap_seconds`` of silence.

    Requests of a user within one time slot of that length always belong together.  So the
    requests are first summed up by user, slot and action, which spreads a user with a large share of all
    requests over many tasks.  Only these sums are put in order by user to find the silences between them.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("ts")
    sums = (requests.filter(F.col("user_name").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_name", F.floor(at / F.lit(gap)).alias("slot"), "action")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n")))
    by_user = Window.partitionBy("user_name").orderBy("first_ts")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    silence = F.unix_micros("first_ts") - F.unix_micros(F.max("last_ts").over(before))
    started = sums.withColumn("started", F.when(silence.isNull() | (silence > gap), F.col("first_ts")))
    return (started.withColumn("session_start", F.max("started").over(so_far))
            .groupBy("user_name", "session_start", "action").agg(F.max("last_ts").alias("last_ts"), F.sum("n").alias("n"))
            .groupBy("user_name", "session_start").agg(
                F.max("last_ts").alias("session_end"), F.sum("n").alias("n_requests"), F.count("action").alias("n_actions")))
