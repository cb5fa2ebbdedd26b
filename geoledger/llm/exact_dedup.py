"""Exact duplicates found by sorting the corpus by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.text import ascii_lower
from geoledger.session import stored

#: Parts into which each text's copies are dealt, so that no group of copies has to fit one task.
COPY_PARTS = 64


def exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Sampled splitters divide the normalised texts into ranges.  Each task
    sorts its range, which spills to disk when it must, so that equal texts lie
    side by side and are found by comparing whole neighbours.  The splitters are
    short: the first characters of a text, a hash of it and the part to which
    the copy belongs.  So a text with very many copies spans several tasks, and
    the first row of each such part is merged at the end.

    ``keep`` is ``smallest`` or ``largest``: which ``doc_id`` of a group stays.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  A null text counts as empty, so null and empty
    texts form one group.  Rows that repeat a ``doc_id`` count as members, of which one at most is kept.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    content = ascii_lower(F.coalesce("text", F.lit("")))
    ranges = ["head", "hash", "part"]
    ranged = (documents.select("doc_id", content.alias("content"))
              .select("doc_id", "content", F.left("content", F.lit(32)).alias("head"), F.xxhash64("content").alias("hash"),
                      F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
              .repartitionByRange(*ranges))
    neighbours = Window.partitionBy(*ranges, "content")
    first = F.col("doc_id").asc() if keep == "smallest" else F.col("doc_id").desc()
    runs = stored(ranged.select("doc_id", F.sha2("content", 256).alias("text_sha256"),
                                F.row_number().over(neighbours.orderBy(first)).alias("place"),
                                F.count(F.lit(1)).over(neighbours).alias("run_size")), "content-sort")
    groups = (runs.filter("place = 1").groupBy("text_sha256")
              .agg(best("doc_id").alias("keep_id"), F.sum("run_size").alias("group_size")))
    return (runs.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256"))
