"""Similarity join of documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm import batches as arrow
from geoledger.llm import shingles
from geoledger.operators.components import components
from geoledger.session import ship_with_tasks, stored

#: Two sets are linked if PERCENT of their union is shared.
PERCENT = 80
#: A linked pair shares one of each set's KEYS smallest shingles, but for a chance of 0.2 ** 16, about one in 10 ** 11.
KEYS = 16
BITMAP = 2048
FAN = 16
#: Documents of one bucket that a task compares at once; larger buckets are dealt into blocks.
BLOCK = 20_000


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


class SignatureTree:
    """Nodes over the sets of a bucket: OR-combined bitmaps, size ranges and how many shingles may share a bit.

    The sets are sorted by size and smallest shingles, so similar ones are near
    each other.  ``levels[0]`` are the sets, each higher level combines ``FAN`` nodes.
    """

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), BITMAP // 8), np.uint8)
        for row, own in zip(bits, sets, strict=True):
            flags = np.zeros(BITMAP, np.uint8)
            flags[(own >> np.uint64(40)).astype(np.int64) % BITMAP] = 1
            row[:] = np.packbits(flags)
        bits = bits.view(np.uint64)
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.levels = [(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64))]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, extra = self.levels[-1]
            at = np.arange(0, len(low), FAN)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold a linked pair, by their sizes and by the most shingles they can share."""
        bits, low, high, extra = self.levels[level]
        keep = (100 * high[a] >= PERCENT * low[b]) & (100 * high[b] >= PERCENT * low[a])
        rows = np.flatnonzero(keep)
        most = np.bitwise_count(bits[a[rows]] & bits[b[rows]]).sum(1, dtype=np.int64) + np.minimum(extra[a[rows]], extra[b[rows]])
        keep[rows] = (100 + PERCENT) * most >= PERCENT * (low[a[rows]] + low[b[rows]])
        return keep


def bucket_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets of a bucket that are connected by linked pairs.

    Both sides of the traversal start at the root.  A pair of nodes is dropped if
    no sets below it can be linked, or if all sets below it are connected already.
    So a group of near copies costs about one comparison for each.  What reaches the
    leaves is compared in full.
    """
    order = sorted(range(len(sets)), key=lambda i: (sets[i][:2].tolist(), len(sets[i])))
    sets = [sets[i] for i in order]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []

    def compare(i: int, j: int) -> None:
        x, y = find(i), find(j)
        if x != y and linked(sets[i], sets[j]):
            root[max(x, y)] = min(x, y)
            links.append((order[i], order[j]))

    for i in range(1, len(sets)):
        compare(i - 1, i)
        compare(0, i)
    if len(sets) < 3 or len({find(i) for i in range(len(sets))}) == 1:
        return links
    tree = SignatureTree(sets)
    top = len(tree.levels) - 1
    waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                compare(i, j)
            continue
        below, span = len(tree.levels[level - 1][1]), FAN ** (level - 1)
        steps = np.arange(FAN)
        a, b = (x.ravel() for x in np.broadcast_arrays((a[:, None] * FAN + steps)[:, :, None], (b[:, None] * FAN + steps)[:, None, :]))
        own = (a < below) & (b < below) & (a <= b if level > 1 else a < b)
        a, b = a[own], b[own]
        labels = np.fromiter(map(find, range(len(sets))), np.int64, len(sets))
        at = np.arange(0, len(sets), span)
        low, high = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        open_pairs = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[open_pairs], b[open_pairs]
        keep = tree.possible(level - 1, a, b)
        a, b = a[keep], b[keep]
        waiting += [(level - 1, a[i:i + 4096], b[i:i + 4096]) for i in range(0, len(a), 4096)]
    return links


def _profiles(batches):
    for batch in arrow.bounded(batches, "text", most_bytes=1_000_000):
        sets = shingles.shingle_sets([t or "" for t in batch.column("text").to_pylist()])
        ids = batch.column("doc_id")
        keys = [s[:min(KEYS, len(s) - -(-PERCENT * len(s) // 100) + 1)].view(np.int64) if len(s) else s.view(np.int64) for s in sets]
        names = [hashlib.blake2b(s.tobytes() if len(s) else b"%d" % (i or 0), digest_size=16, person=b"" if len(s) else b"empty").digest()
                 for i, s in zip(ids.to_pylist(), sets, strict=True)]
        yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                                          pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_id", "keys"])


def _link_buckets(batches):
    held: list[tuple[int, np.ndarray]] = []
    current = None

    def links():
        """Tie what the bucket connects to its smallest id, so that most buckets name the same links."""
        label = {doc_id: doc_id for doc_id, _ in held}

        def find(i: int) -> int:
            while label[i] != i:
                label[i] = i = label[label[i]]
            return i

        for i, j in bucket_links([s for _, s in held]):
            x, y = find(held[i][0]), find(held[j][0])
            label[max(x, y)] = min(x, y)
        found = [(i, find(i)) for i in label if find(i) != i]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])

    for batch in arrow.bounded(batches, "text", most_bytes=1_000_000):
        sets = shingles.shingle_sets([t or "" for t in batch.column("text").to_pylist()])
        for key, doc_id, own in zip(zip(batch.column("bucket").to_pylist(), batch.column("blocks").to_pylist(), strict=True), batch.column("doc_id").to_pylist(), sets, strict=True):
            if key != current:
                yield from links()
                held, current = [], key
            held.append((doc_id, own))
    yield from links()


def jaccard_components(documents: DataFrame) -> DataFrame:
    """Connect documents that share at least 80 % of their five-word shingles.

    Documents with equal sets are represented by the one with the smallest id.
    Representatives meet in buckets named by their smallest shingles; buckets with the same members
    are one.  Within a bucket a :class:`SignatureTree` leads to the linked
    pairs, which are compared in full.  A bucket of more than ``BLOCK`` documents is dealt
    into blocks, and each pair of blocks is a task of its own.

    Returns per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links.  Null texts and texts without words have no shingles and are linked with
    nothing.  ``doc_id`` identifies a document.
    """
    for module in (sys.modules[__name__], arrow, shingles):
        ship_with_tasks(module)
    texts = documents.select("doc_id", "text")
    profiles = stored(texts.mapInArrow(_profiles, "doc_id long, n_shingles long, set_id binary, keys array<long>"), "shingle-profiles")
    sets = stored(profiles.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "shingle-sets")
    postings = profiles.join(sets, ["set_id", "doc_id"], "left_semi").select("doc_id", F.explode("keys").alias("bucket"))
    same = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    buckets = (postings.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), *same).filter("n > 1")
               .groupBy("n", "members_0", "members_1").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    members = postings.join(buckets, "bucket").select("doc_id", "bucket", F.explode(pairs).alias("pair"))
    members = stored(members.select("doc_id", "bucket", F.concat_ws("-", "pair.i", "pair.j").alias("blocks")), "shingle-buckets")
    links = (members.join(texts, "doc_id").repartition("bucket", "blocks").sortWithinPartitions("bucket", "blocks")
             .mapInArrow(_link_buckets, "a long, b long"))
    labels = components(links)
    named = sets.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return profiles.join(named, "set_id").select("doc_id", "n_shingles", "component_id")
