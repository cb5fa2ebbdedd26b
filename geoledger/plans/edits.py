"""Feature edits from the service log applied to the address table as a merge.

Edits of one address are folded without a per-key loop: the last create or
delete (in (ts, req_id) order) resets the row, and every attribute then takes
the value of the last later update that lists it.  Each of these is a
``max_by`` aggregate, which Spark combines map-side, so an address edited a
million times still aggregates in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from geoledger.functions.text import strict_json
from geoledger.session import stored
from geoledger.sources.sinks import write_partitioned

ADDRESS_COLUMNS = ("addr_id", "strassenname", "hausnummer", "plz", "ortschaft", "lage_x", "lage_y")
EDITABLE = ("strassenname", "hausnummer")
OPS = ("create", "update", "delete")
REJECTS = "req_id long, ts timestamp, payload string"
EDITS = "req_id long, ts timestamp, action string, status int, payload string, bucket int"


def _parsed(request_log: DataFrame) -> DataFrame:
    e = (request_log.filter((F.col("action") == "edit") & (F.col("status") == 200))
         .select("req_id", "ts", "payload").dropDuplicates(["req_id"]))
    v = strict_json(F.col("payload"))
    id_v = F.try_variant_get(v, "$.id", "variant")
    id_type = F.schema_of_variant(id_v)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    int_id = F.coalesce(id_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))
    op = F.try_variant_get(v, "$.op", "string")
    return e.select("req_id", "ts", "payload", v.alias("v"), (is_obj & int_id & op.isin(*OPS)).alias("ok"),
                    op.alias("op"), F.try_variant_get(id_v, "$", "bigint").alias("addr_id"))


def edit_rejects(request_log: DataFrame) -> DataFrame:
    """Successful edit requests whose payload cannot be applied (quarantine)."""
    return _parsed(request_log).filter(~F.coalesce(F.col("ok"), F.lit(False))).select("req_id", "ts", "payload")


def address_edits(request_log: DataFrame) -> DataFrame:
    """Applicable edits: (addr_id, ord, op, and per editable attribute whether it is listed and its value)."""
    p = _parsed(request_log).filter("ok")
    attrs = F.try_variant_get(F.col("v"), "$.attrs", "variant")
    keys = F.coalesce(F.json_object_keys(F.to_json(attrs)), F.array().cast("array<string>"))
    cols = []
    for a in EDITABLE:
        cols.append(F.array_contains(keys, a).alias(f"has_{a}"))
        cols.append(F.try_variant_get(attrs, f"$.{a}", "string").alias(a))
    return p.select("addr_id", F.struct("ts", "req_id").alias("ord"), "op", *cols)


def address_snapshot(addresses: DataFrame, request_log: DataFrame) -> DataFrame:
    """One row per remaining address after applying the log's edits."""
    base = addresses.select(*ADDRESS_COLUMNS).dropDuplicates(["addr_id"]).withColumn("_in_base", F.lit(True))
    e = address_edits(request_log)
    resets = e.filter(F.col("op").isin("create", "delete")).groupBy("addr_id").agg(
        F.max("ord").alias("reset_ord"),
        F.max_by(F.struct("op", *EDITABLE, *(f"has_{a}" for a in EDITABLE)), "ord").alias("reset"))
    upd = (e.filter(F.col("op") == "update").join(resets.select("addr_id", "reset_ord"), "addr_id", "left")
           .filter(F.col("reset_ord").isNull() | (F.col("ord") > F.col("reset_ord"))))
    upd_agg = upd.groupBy("addr_id").agg(*(
        agg for a in EDITABLE for agg in (
            F.max_by(F.col(a), F.when(F.col(f"has_{a}"), F.col("ord"))).alias(f"u_{a}"),
            F.max(F.when(F.col(f"has_{a}"), F.col("ord"))).alias(f"uo_{a}"))))
    j = base.join(resets, "addr_id", "full").join(upd_agg, "addr_id", "left")
    created = F.coalesce(F.col("reset.op") == "create", F.lit(False))
    deleted = F.coalesce(F.col("reset.op") == "delete", F.lit(False))
    present = ~deleted & (created | F.coalesce(F.col("_in_base"), F.lit(False)))
    out = []
    for c in ADDRESS_COLUMNS[1:]:
        if c in EDITABLE:
            start = F.when(created, F.when(F.col(f"reset.has_{c}"), F.col(f"reset.{c}"))).otherwise(F.col(c))
            val = F.when(F.col(f"uo_{c}").isNotNull(), F.col(f"u_{c}")).otherwise(start)
        else:
            val = F.when(created, F.lit(None).cast(addresses.schema[c].dataType)).otherwise(F.col(c))
        out.append(val.alias(c))
    return j.filter(present).select("addr_id", *out)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("addr_id"), F.lit(buckets)).cast("int").alias("bucket")


def write_address_table(addresses: DataFrame, table_dir: str, rows_per_bucket: int = 50_000, least_buckets: int = 64) -> None:
    """Write the address table (one row per addr_id) with no edits applied yet.

    The rows lie in hash buckets of ``addr_id``, about ``rows_per_bucket`` in each.  Beside ``table_dir``, ``_base`` keeps them as they are
    here, ``_edits`` is for the edits that merges apply, and ``_layout`` has the number of buckets.
    """
    spark, rows = addresses.sparkSession, addresses.select(*ADDRESS_COLUMNS).dropDuplicates(["addr_id"])
    buckets = max(least_buckets, rows.count() // rows_per_bucket)
    for name, schema in (("edits", EDITS), ("rejects", REJECTS)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table_dir}_{name}")
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{table_dir}_layout")
    write_partitioned(rows.select("*", _bucket(buckets)), f"{table_dir}_base", "bucket", "addr_id")
    spark.read.schema(_stored_schema(rows)).parquet(f"{table_dir}_base").repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(table_dir)


def _stored_schema(addresses: DataFrame) -> StructType:
    return StructType([*(addresses.schema[c] for c in ADDRESS_COLUMNS), StructField("bucket", IntegerType())])


def read_address_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The address table written by :func:`write_address_table` and :func:`merge_address_edits`."""
    return spark.read.parquet(table_dir).filter(F.col("addr_id").isNotNull()).select(*ADDRESS_COLUMNS)


def merge_address_edits(request_log: DataFrame, table_dir: str) -> None:
    """Merge the log's edits into the address table at ``table_dir``.

    Only buckets with an edited address are read and rewritten (dynamic partition overwrite); all other files stay as they are.  Applied
    edits are kept in the same buckets, and an edited bucket is made from its original rows and all its edits in order of time.  So several
    batches, in any order, give the same table as one batch with all their edits, and a batch that
    was cut short can run again.  Each rewritten bucket carries one marker row with a NULL id, which readers skip.
    Edits that cannot be applied are added to ``<table_dir>_rejects``.
    """
    spark = request_log.sparkSession
    buckets = spark.read.parquet(f"{table_dir}_layout").first()["buckets"]
    base = spark.read.parquet(f"{table_dir}_base")
    edits = stored(_parsed(request_log).filter("ok").select("req_id", "ts", F.lit("edit").alias("action"), F.lit(200).alias("status"), "payload", _bucket(buckets)),
                   "new-edits")
    # At most one number for each bucket; as literals they let Spark skip the other buckets' files.
    touched = [r["bucket"] for r in edits.select("bucket").distinct().collect()]
    earlier = spark.read.schema(EDITS).parquet(f"{table_dir}_edits").filter(F.col("bucket").isin(touched))
    every = stored(edits.join(earlier.select("req_id"), "req_id", "left_anti").select(*edits.columns).unionByName(earlier), "bucket-edits")
    known = spark.read.schema(REJECTS).parquet(f"{table_dir}_rejects")
    edit_rejects(request_log).join(known, "req_id", "left_anti").write.mode("append").parquet(f"{table_dir}_rejects")
    if not touched:
        return
    changed = address_snapshot(base.filter(F.col("bucket").isin(touched)), every.drop("bucket")).select("*", _bucket(buckets))
    # A bucket whose every address was deleted is still written, and thereby emptied.
    markers = spark.createDataFrame([(b,) for b in touched], "bucket int").select(
        *(F.lit(None).cast(changed.schema[c].dataType).alias(c) for c in ADDRESS_COLUMNS), "bucket")
    for rows, place in ((every, f"{table_dir}_edits"), (changed.unionByName(markers), table_dir)):
        (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(place))

