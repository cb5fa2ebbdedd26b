"""Session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "geoledger") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .getOrCreate())


def ship_with_tasks(module) -> None:
    """Pickle the functions of ``module`` by value when Spark sends them to Python workers.

    Python code that runs inside tasks (Arrow batch functions, Pandas UDFs)
    is otherwise pickled by reference, which needs this package installed on
    every executor.  By value, a plain ``spark-submit`` of the driver script is
    enough.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the session's ``spark.checkpoint.dir``, or else the folder given to
    ``setCheckpointDir``.  When neither is set, a local session gets a fresh
    temporary folder.  A cluster's executors could not see such a folder, so
    there the missing setting is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    directory = context._jsc.sc().getCheckpointDir()
    if directory.isDefined():
        return directory.get().rstrip("/")
    if not (context.master == "local" or context.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="geoledger-ckpt-")
    context.setCheckpointDir(folder)
    return context._jsc.sc().getCheckpointDir().get().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one run of job ``name``; Spark creates it on writing."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage: what follows is computed from the files, which survive a
    lost executor, and nothing upstream runs twice.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
