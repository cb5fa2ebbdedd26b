"""Table sinks shared by the jobs that write their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols, spread_key: str | Column, form: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ``partition_cols``, in Spark's format ``form``.

    Rows are range partitioned by the partition values, then ``spread_key``.
    Many small partition values share one task and get one file each.  A value
    holding a third of all rows spans several tasks, split along
    ``spread_key``, instead of being written by a single one.  Each file is
    sorted by the same keys, so readers can skip files by their statistics.

    Range partitioning reads its input twice, first to find the ranges.  If ``df`` is costly, pass it
    through :func:`geoledger.session.stored` before.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    key = F.col(spread_key) if isinstance(spread_key, str) else spread_key
    order = [*(F.col(c) for c in cols), key]
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(*cols).format(form).save(path))
