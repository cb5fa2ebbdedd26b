"""Streams over the request log survive a stop and restart: no row lost, none counted twice."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from geoledger.sources.tables import SCHEMAS, read_table
from geoledger.streaming import request_log as ST


def _split_log(spark, folder, out):
    """Write the log as three files in no order of time; the third repeats some rows of the first."""
    log = read_table(spark, folder, "request_log").orderBy(F.xxhash64("req_id"), "req_id").collect()
    n = len(log)
    chunks = [log[: n // 3], log[n // 3: 2 * n // 3], log[2 * n // 3:] + log[: n // 10]]
    schema = read_table(spark, folder, "request_log").schema
    paths = []
    for i, rows in enumerate(chunks):
        path = os.path.join(out, f"part-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_ingest_resumes_without_loss_or_repeats(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_log(spark, sf_small, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    # First run sees two files, then stops; the restart sees the third as well.
    for i in (0, 1):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), os.path.join(source, f"{i}-{f}"))
    ST.run_ingest(spark, source, table, checkpoint)
    first = ST.read_clean_requests(spark, table).count()
    ST.run_ingest(spark, source, table, checkpoint)
    assert ST.read_clean_requests(spark, table).count() == first
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[2], f), os.path.join(source, f"2-{f}"))
    ST.run_ingest(spark, source, table, checkpoint)
    got = ST.read_clean_requests(spark, table)
    want = read_table(spark, sf_small, "request_log").select("req_id").distinct()
    assert got.count() == want.count()
    assert got.groupBy("req_id").count().filter(F.col("count") > 1).count() == 0
    assert got.select("req_id").exceptAll(want).count() == 0


def test_layer_usage_is_the_same_after_a_restart(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_log(spark, sf_small, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(source, f"{i}-{f}"))
        ST.run_layer_usage(spark, source, table, checkpoint)
    got = {(r["window_start"], r["layer"]): r["requests"] for r in ST.read_layer_usage(spark, table).collect()}
    log = read_table(spark, sf_small, "request_log").filter(F.col("action") == "getmap").dropDuplicates(["req_id"])
    want = (log.select(F.date_trunc("hour", "ts").alias("w"), F.explode(F.array_distinct("layers")).alias("layer"))
            .filter(F.col("layer").isNotNull()).groupBy("w", "layer").count().collect())
    assert got == {(r["w"], r["layer"]): r["count"] for r in want}


def _requests(spark, first, count, days, out, files=1):
    """``count`` made-up map requests from ``first`` on, spread over ``days`` days, appended to ``out``."""
    n = F.col("id")
    schema = SCHEMAS["request_log"]
    known = {"req_id": n, "ts": F.timestamp_seconds(n % days * 86400 + n), "user_name": F.lit("mara"), "action": F.lit("getmap"),
             "layers": F.array(F.lit("forest")), "status": F.lit(200)}
    (spark.range(first, first + count, 1, files)
     .select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)).write.mode("append").parquet(out))


def test_each_day_is_written_to_few_files(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, table = f"{work}/source", f"{work}/table"
    _requests(spark, 0, 4000, 20, source)
    wide = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with much data, every task has rows of every day
    try:
        ST.run_ingest(spark, source, table, f"{work}/checkpoint")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", wide)
    assert ST.read_clean_requests(spark, table).count() == 4000
    assert len(glob.glob(f"{table}/day=*/batch_id=*/*.parquet")) == 20


def test_many_small_files_are_one_batch_and_repeats_of_earlier_batches_are_dropped(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, table = f"{work}/source", f"{work}/table"
    _requests(spark, 0, 600, 3, source, files=6)
    ST.run_layer_usage(spark, source, table, f"{work}/checkpoint")
    assert len(glob.glob(f"{table}/usage/batch_id=*")) == 1
    _requests(spark, 500, 200, 3, source, files=2)
    ST.run_layer_usage(spark, source, table, f"{work}/checkpoint")
    assert ST.read_layer_usage(spark, table).agg(F.sum("requests")).first()[0] == 700


def test_sessions_span_the_files_of_a_log(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, table = f"{work}/source", f"{work}/table"
    _requests(spark, 0, 900, 2, source, files=9)
    ST.run_ingest(spark, source, table, f"{work}/checkpoint")
    assert len({p.rsplit("=", 1)[1] for p in glob.glob(f"{table}/day=*/batch_id=*")}) == 1
    got = ST.sessionize(ST.read_clean_requests(spark, table)).orderBy("session_start").collect()
    assert [(r["user_name"], r["n_requests"], r["n_actions"]) for r in got] == [("mara", 450, 1)] * 2


def test_sessions_sort_sums_of_requests_and_not_the_requests(spark):
    start = 1_767_225_600
    at = [0, 1799, 1800, 3600, 5401, 5401, 7201, 9002]  # seconds; silences of exactly 30 minutes do not end a session
    rows = [(i, "mara", start + s, ("getmap", "identify", None)[i % 3]) for i, s in enumerate(at)] + [(99, None, start, "getmap")]
    requests = (spark.createDataFrame(rows, "req_id long, user_name string, at long, action string")
                .withColumn("ts", F.timestamp_seconds("at")).drop("at"))
    found = ST.sessionize(requests)
    got = found.select(F.unix_seconds("session_start") - start, F.unix_seconds("session_end") - start, "n_requests", "n_actions")
    assert sorted(map(tuple, got.collect())) == [(0, 3600, 4, 2), (5401, 7201, 3, 2), (9002, 9002, 1, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.rindex("Window") < plan.rindex("Aggregate")
