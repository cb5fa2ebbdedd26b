"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import bisect
import json
import sys
import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.batches import bounded
from geoledger.llm.bpe import REMEMBERED, Chunks, Vocabulary, gather, merge_words
from geoledger.session import ship_with_tasks, stored

#: A plan says how often a sequence with certain piece lengths occurs.
Plan = list[tuple[int, tuple[int, ...]]]


def _largest_pair(lengths: list[int], counts: dict[int, int], room: int) -> tuple[int, int]:
    """The largest sum of two pieces that fits ``room``, and the largest piece that fits beside one at least as large."""
    best = second = 0
    for small in lengths:
        if 2 * small > room:
            break
        at = bisect.bisect_right(lengths, room - small) - 1
        if lengths[at] == small and counts[small] < 2:
            continue
        best, second = max(best, small + lengths[at]), small
    return best, second


def fix_dominant(counts: dict[int, int], capacity: int) -> tuple[Plan, dict[int, int]]:
    """Fix sequences that no other choice can beat, and return them with what is left.

    A set of pieces dominates if whatever else could go with its largest piece
    can be swapped for it without needing more sequences.  That holds for a piece
    that nothing fits beside, for two that fill a sequence, for the largest partner
    where only one fits or where it outweighs every two, and for the largest two
    where just two fit.  Removing pieces only removes alternatives, so a set is
    fixed as often as its pieces last.
    """
    counts, fixed, changed = {w: n for w, n in counts.items() if n}, [], True
    while changed:
        changed = False
        for w in sorted(counts, reverse=True):
            while counts.get(w):
                room, rest = capacity - w, counts | {w: counts[w] - 1}
                lengths = sorted(x for x, n in rest.items() if n)
                small = [x for x in lengths[:3] for _ in range(min(rest[x], 3))][:3]
                if not small or small[0] > room:
                    chosen = (w,)
                else:
                    partner = lengths[bisect.bisect_right(lengths, room) - 1]
                    chosen = (w, partner) if partner == room or sum(small[:2]) > room or len(small) < 2 else None
                    if not chosen and (len(small) < 3 or sum(small) > room):
                        best, second = _largest_pair(lengths, rest, room)
                        if partner >= best:
                            chosen = (w, partner)
                        elif partner + second <= room and (partner != second or rest[second] > 1):
                            chosen = (w, partner, second)
                if not chosen:
                    break
                times = min(counts[x] // chosen.count(x) for x in chosen)
                fixed.append((times, chosen))
                for x in chosen:
                    counts[x] -= times
                counts, changed = {x: n for x, n in counts.items() if n}, True
    return fixed, counts


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Put pieces, longest first, where they leave the least room; equal sequences are handled together."""
    open_plans: dict[int, Plan] = {}
    rooms: list[int] = []

    def add(room: int, times: int, pieces: tuple[int, ...]) -> None:
        if times:
            if room not in open_plans:
                open_plans[room] = []
                bisect.insort(rooms, room)
            open_plans[room].append((times, pieces))

    for w in sorted(counts, reverse=True):
        left = counts[w]
        while left:
            at = bisect.bisect_left(rooms, w)
            if at == len(rooms):
                each = capacity // w
                add(capacity - each * w, left // each, (w,) * each)
                add(capacity - left % each * w, int(left % each > 0), (w,) * (left % each))
                break
            room = rooms[at]
            times, pieces = open_plans[room].pop()
            if not open_plans[room]:
                del open_plans[room], rooms[at]
            used = min(times, left)
            add(room, times - used, pieces)
            add(room - w, used, (*pieces, w))
            left -= used
    return [plan for plans in open_plans.values() for plan in plans]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Plan as few sequences as possible for ``counts`` pieces of each length: dominance first, best fit for the rest."""
    fixed, rest = fix_dominant(counts, capacity)
    return fixed + best_fit(rest, capacity)


class ChunkTokens:
    """Token ids of texts by a vocabulary that lower-cases, drops white space and marks the ends of words.

    What stands between two blanks is tokenised alone and remembered.  Latin chunks go
    through :func:`merge_words`, many at once; the ``tokenizers`` library does the others.
    """

    def __init__(self, content: str):
        self.content = content
        self.chunks = None

    def _load(self) -> None:
        import os

        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer, self.vocabulary = Tokenizer.from_str(self.content), Vocabulary(self.content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(self.content)["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split") + "| ")  # no chunk has a blank, so it parts them

    def _learn(self, new: list[str]) -> None:
        # Below U+0250 there are no combining marks, and lower case does not depend on neighbours.
        plain = np.array([(c.isascii() or max(c) < "\u0250") and "<|" not in c for c in new], bool)
        found = self.words.findall(" ".join(compress(new, plain.tolist())).lower() + " ")
        blank = np.array([w == " " for w in found], bool)
        words = " ".join([w for w in found if w != " "]).encode().split()
        flat, word_sizes = merge_words(words, self.vocabulary)
        bounds = np.r_[0, np.r_[0, np.cumsum(word_sizes)][np.cumsum(~blank)[blank]]][:np.count_nonzero(plain) + 1]
        rest = [np.array(x.ids, np.uint32) for x in
                self.tokenizer.encode_batch_fast(list(compress(new, (~plain).tolist())), add_special_tokens=False)]
        sizes = np.zeros(len(new), np.int64)
        sizes[plain], sizes[~plain] = np.diff(bounds), np.fromiter(map(len, rest), np.int64, len(rest))
        starts = np.zeros(len(new), np.int64)
        starts[plain], starts[~plain] = bounds[:-1], len(flat) + np.cumsum(sizes[~plain]) - sizes[~plain]
        self.starts, self.sizes = np.concatenate([self.starts, len(self.flat) + starts]), np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat, *rest])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none may be null."""
        if self.chunks is None:
            self._load()
        if self.chunks is None or len(self.chunks) > REMEMBERED:
            self.chunks, self.flat, self.starts, self.sizes = Chunks(), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        split = pc.split_pattern(texts, " ")
        parts = split.flatten().dictionary_encode()
        places = np.fromiter(map(self.chunks.__getitem__, parts.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(parts.dictionary))[parts.indices.to_numpy()]
        new, self.chunks.new = self.chunks.new, []
        if new:
            self._learn(new)
        sizes = self.sizes[places]
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.split(gather(self.flat, self.starts[places], sizes), ends[:-1])


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    See :class:`ChunkTokens` for the vocabularies that fit.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    for module in (__name__, bounded.__module__, Vocabulary.__module__):
        ship_with_tasks(sys.modules[module])
    with open(tokenizer_path, encoding="utf-8") as file:
        kept = documents.sparkSession.sparkContext.broadcast({"content": file.read()})
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches):
        # Spark keeps a broadcast object in each Python worker, so what is remembered lasts from task to task.
        if "tokens" not in kept.value:
            kept.value["tokens"] = ChunkTokens(kept.value["content"])
        tokens = kept.value["tokens"]
        for batch in bounded(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(pc.fill_null(batch.column("text"), "")), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, k, start, len(part), zlib.crc32(part.tobytes())) for k, start in enumerate(range(0, len(ids), capacity))
                         for part in [ids[start:start + capacity]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows), strict=True)], names=names)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, rows_per_part: int = 50_000) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as possible.

    Pieces of one length are interchangeable, so the plan needs only the number of
    pieces of each length.  These at most ``capacity`` numbers are all that the driver
    gets.  Each piece then takes the place that its rank among the pieces
    of its length has in the plan.  Ranks are counted in parts of about
    ``rows_per_part`` rows, so a frequent length is spread over many tasks.

    Returns per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.  Null and empty texts are one piece with the end token alone.  An empty
    table gives an empty result.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer_path, capacity), "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    slots: dict[int, list[tuple[int, int, int]]] = {w: [] for w in counts}  # per length: pieces, first sequence, offset
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for w in lengths:
            slots[w].append((times, sequence, offset))
            offset += w
        sequence += times
    places = documents.sparkSession.sparkContext.broadcast(
        {w: (np.cumsum([0, *(t for t, _, _ in s)]), np.array([q for _, q, _ in s]), np.array([o for _, _, o in s])) for w, s in slots.items()})

    parts = max(64, sum(counts.values()) // rows_per_part)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")))
              .join(offsets, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank") - 1).alias("rank")))

    def place(batches):
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequences, offsets = np.zeros((2, len(ranks)), np.int64)
            for w in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == w)
                starts, first, offset = places.value[w]
                at = np.searchsorted(starts, ranks[own], side="right") - 1
                sequences[own], offsets[own] = first[at] + ranks[own] - starts[at], offset[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences), pa.array(offsets)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
