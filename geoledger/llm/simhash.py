"""Near copies by SimHash fingerprints, joined with masks that cannot miss a pair."""

from __future__ import annotations

import sys
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm.batches import bounded
from geoledger.operators.components import components
from geoledger.session import ship_with_tasks, stored

WORDS = 4
SEED = 42
#: Fingerprints of a bucket that one task compares with each other; larger buckets are joined by midpoints.
COMPARED = 2_000


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if over half of the four-word shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[WORDS - 1:] or ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(joined[i:j - 1], SEED) for i, j in zip([0, *ends], last, strict=False)), "<u8", len(last))
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                 for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides every difference between any two fingerprints within ``radius``.

    Each bit gets a vector of ``radius + 1`` bits that is not zero, in turn.  Mask ``v`` keeps the
    fingerprint's bits whose vector has an odd product with ``v``.  For ``radius``
    differing bits, the equations "product with ``v`` is even" have a solution other than zero.
    """
    vectors = (1 << radius + 1) - 1
    return [sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of differing bits of signed 64-bit fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number, only the absolute value would count


def bucket_links(points: np.ndarray, radius: int) -> np.ndarray:
    """For each of a bucket's fingerprints, the place of the first one that it is connected to."""
    near = differing(points[:, None], points) <= radius
    label = np.arange(len(points))
    while True:
        least = np.where(near, label, len(points)).min(1)
        if (least == label).all():
            return label
        label = least[least]


def _compare(radius: int):
    """A task function that links the fingerprints of each run of rows with the same table and key."""
    def compare(batches):
        held = np.zeros((3, 0), np.int64)

        def links(rows):
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)]) if rows.shape[1] else np.zeros(0, np.int64)
            sizes, points = np.diff(np.r_[starts, rows.shape[1]]), rows[2]
            pairs = starts[sizes == 2]
            pairs = pairs[differing(points[pairs], points[pairs + 1]) <= radius]
            a, b = [points[pairs + 1]], [points[pairs]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                own = points[start:start + size]
                label = bucket_links(own, radius)
                tied = np.flatnonzero(label != np.arange(size))
                a.append(own[tied])
                b.append(own[label[tied]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.array([c.to_numpy() for c in batch.columns], np.int64)], axis=1)
            last = np.flatnonzero((held[:2] != held[:2, -1:]).any(0))
            complete = last[-1] + 1 if len(last) else 0
            if complete:
                yield links(held[:, :complete])
                held = held[:, complete:]
        yield links(held)

    return compare


def _midpoints(masks: list[int], radius: int):
    """A task function that names the points half way from a fingerprint to its possible partners in its bucket."""
    def midpoints(batches):
        flips = {}
        for batch in batches:
            tables, points = batch.column("table").to_numpy(), batch.column("fingerprint").to_numpy()
            for table in np.unique(tables).tolist():
                if table not in flips:
                    free = [1 << bit for bit in range(64) if not masks[table] >> bit & 1]
                    flips[table] = np.array([sum(c) for n in range((radius + 1) // 2 + 1) for c in combinations(free, n)], np.uint64).view(np.int64)
                own = points[tables == table]
                for at in range(0, len(own), 500):
                    part = own[at:at + 500]
                    yield pa.RecordBatch.from_arrays([pa.array((part[:, None] ^ flips[table]).ravel()), pa.array(np.repeat(part, len(flips[table])))],
                                                     names=["midpoint", "a"])

    return midpoints


def fingerprint_links(prints: DataFrame, radius: int = 4, compared: int = COMPARED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` of each other.

    ``prints`` has the distinct values in column ``fingerprint``.  They meet in one table per covering mask, keyed by
    the bits that the mask keeps, and are compared there in full.  In a bucket of more
    than ``compared`` fingerprints, partners are found without comparing all pairs: two
    points within ``radius`` have a point half way, so each names all points that near to it in the
    free bits, and those who name the same point are tied together.
    """
    ship_with_tasks(sys.modules[__name__])
    masks = covering_masks(radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("table"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(signed))))
    postings = (prints.select("fingerprint", tables.alias("t"))
                .select(F.col("t.table").alias("table"), F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key"), "fingerprint"))
    crowded = stored(postings.groupBy("table", "key").count().filter(F.col("count") > compared).select("table", "key"), "crowded-buckets")
    links = (postings.join(crowded, ["table", "key"], "left_anti").repartition("table", "key").sortWithinPartitions("table", "key", "fingerprint")
             .mapInArrow(_compare(radius), "a long, b long"))
    if crowded.isEmpty():
        return links
    points = postings.join(crowded, ["table", "key"], "left_semi").select("table", "fingerprint").mapInArrow(_midpoints(masks, radius), "midpoint long, a long")
    points = stored(points.distinct(), "midpoints")
    hubs = points.groupBy("midpoint").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return links.union(points.join(hubs, "midpoint").filter("a <> b").select("a", "b").distinct())


def simhash_components(documents: DataFrame, radius: int = 4) -> DataFrame:
    """Connect documents whose SimHash fingerprints differ in at most ``radius`` bits.

    Only distinct fingerprints are compared, so copies cost nothing.  No pair within the radius is missed (see
    :func:`covering_masks`).

    Returns per row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable by links.  A text of fewer than four words is one shingle.  Null texts and texts without words
    have fingerprint zero and are linked like any other.  Repeated rows are all returned.  A component
    whose ids are all null has a null ``component_id``.  Other columns are ignored.  An empty table gives an empty result.
    """
    ship_with_tasks(sys.modules[__name__])
    ship_with_tasks(sys.modules[bounded.__module__])

    def fingerprints(batches):
        for batch in bounded(batches, "text", most_bytes=1_000_000):
            found = np.fromiter((fingerprint(t or b"") for t in batch.column("text").to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
                  .mapInArrow(fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    labels = components(fingerprint_links(prints.select("fingerprint"), radius)).withColumnRenamed("id", "fingerprint")
    named = prints.join(labels, "fingerprint", "left").withColumn("group", F.coalesce("component_id", "fingerprint")).drop("component_id")
    first = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(named.join(first, "group").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
