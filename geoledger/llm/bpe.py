"""Byte-pair encoding of whole corpora in numpy: many words are merged at once."""

from __future__ import annotations

import hashlib
import json
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geoledger.llm import batches as arrow
from geoledger.session import ship_with_tasks

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks of text whose ids are remembered between batches.
REMEMBERED = 400_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level vocabulary, read from a ``tokenizers`` JSON file's content."""

    def __init__(self, content: str):
        import regex

        spec = json.loads(content)
        byte_of, ids = printable_bytes(), spec["model"]["vocab"]
        self.size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(byte_of[c] for c in token)
        for token in spec["added_tokens"]:
            self.bytes[token["id"]] = token["content"].encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.words = regex.compile(WORDS)
        self.first = np.zeros(256, np.int64)
        self.last = np.zeros(256, np.int64)  # some vocabularies mark the last character of a word
        mark = spec["model"].get("end_of_word_suffix") or ""
        for char, byte in byte_of.items():
            self.first[byte], self.last[byte] = ids[char], ids[char + mark]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, made = (np.array([ids[x] for x in part], np.int64) for part in
                             ((a for a, _ in merges), (b for _, b in merges), (a + b for a, b in merges)))
        keys = left * self.size + right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.rank_order], made
        self.none = len(merges)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, found by binary search, or ``none``."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), self.none - 1)
        return np.where(self.keys[at] == wanted, self.rank_order[at], self.none)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty words: all their ids in one flat array, and how many each word has.

    The symbols of all words lie in one array.  Each round finds every word's
    pair of lowest rank and merges it wherever it occurs in that word, from the
    left.  A merged symbol only takes part in later merges, so this equals merging
    one occurrence at a time.  Words without a pair left are set aside.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - 1
    symbols = vocabulary.first[data]
    symbols[ends] = vocabulary.last[data[ends]]
    owner = np.repeat(np.arange(len(words)), sizes)
    done_symbols, done_owner = [], []
    rank = None
    while len(symbols):
        if rank is None:
            rank = np.full(len(symbols), vocabulary.none)
            rank[:-1] = np.where(owner[1:] == owner[:-1], vocabulary.ranks(symbols[:-1], symbols[1:]), vocabulary.none)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lengths = np.diff(np.r_[starts, len(symbols)])
        lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        active = lowest < vocabulary.none
        if not active.all():
            done_symbols.append(symbols[~active])
            done_owner.append(owner[~active])
            symbols, owner, rank, lowest = symbols[active], owner[active], rank[active], lowest[active]
            if not len(symbols):
                break
        merge = rank == lowest
        # In a run such as "aaaa" the pairs overlap: every second one merges.
        chained = merge[1:] & merge[:-1]
        if chained.any():
            at = np.arange(len(merge))
            run_start = np.maximum.accumulate(np.where(merge & ~np.r_[False, chained], at, 0))
            merge &= (at - run_start) % 2 == 0
        places = np.flatnonzero(merge)
        symbols[places] = vocabulary.made[rank[places]]
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[places] = True
        changed[places[places > 0] - 1] = True
        before = np.flatnonzero(~kept) - 2  # the symbol before a merged pair now has another neighbour
        changed[before[before >= 0]] = True
        symbols, owner, rank, changed = symbols[kept], owner[kept], rank[kept], np.flatnonzero(changed[kept])
        inner = changed[changed < len(symbols) - 1]
        rank[changed] = vocabulary.none
        same = inner[owner[inner] == owner[inner + 1]]
        rank[same] = vocabulary.ranks(symbols[same], symbols[same + 1])
    if not done_symbols:
        return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
    all_owner = np.concatenate(done_owner)
    order = np.argsort(all_owner, kind="stable")
    return np.concatenate(done_symbols)[order].astype(np.uint32), np.bincount(all_owner, minlength=len(words))


class Chunks(dict):
    """Numbers chunks in the order in which they are first looked up; ``new`` lists those since the last encoding."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = at = len(self)
        self.new.append(chunk)
        return at


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``flat`` that begin at ``starts`` and have ``sizes``, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes texts, remembering the ids of chunks it has met.

    A chunk is what stands between two blanks.  A blank before a character that is
    no white space always begins a word, so chunks can be encoded alone.  The few
    texts where a blank meets other white space are split into words as a whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        sizes = np.fromiter(map(len, vocabulary.bytes), np.int64, vocabulary.size)
        self.token_bytes = np.frombuffer(b"".join(vocabulary.bytes), np.uint8), np.cumsum(sizes) - sizes, sizes
        self.forget()

    def forget(self) -> None:
        self.chunks = Chunks()
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.joined = np.zeros(0, bool)

    def _learn(self) -> None:
        """Encode the chunks that were looked up for the first time, together.

        A chunk that begins a text is named with a blank at its end, which no
        other chunk has, since only that one has no blank before it.  Chunks that
        begin with white space get no ids: their texts are encoded as a whole.
        """
        v, new, self.chunks.new = self.vocabulary, self.chunks.new, []
        kind = np.fromiter((2 if c.endswith(" ") else int(not c or c[0].isspace()) for c in new), np.int8, len(new))
        inner = " ".join(["", *(c for c, k in zip(new, kind.tolist(), strict=True) if not k)])
        begins = [v.words.findall(c[:-1]) for c in new if c.endswith(" ")]
        words = v.words.findall(inner) + [w for part in begins for w in part]
        ids, word_sizes = merge_words([w.encode() for w in words], v)
        inner_bytes = np.frombuffer(inner.encode(), np.uint8)
        id_ends, word_ends = np.cumsum(self.token_bytes[2][ids]), np.cumsum(np.r_[0, word_sizes])
        bounds = np.searchsorted(id_ends, np.r_[np.flatnonzero(inner_bytes == 32), len(inner_bytes)], side="right")
        begin_bounds = word_ends[len(words) - sum(map(len, begins)) + np.cumsum([0, *map(len, begins)])]
        starts, sizes = np.zeros((2, len(new)), np.int64)
        starts[kind == 0], sizes[kind == 0] = bounds[:-1], np.diff(bounds)
        starts[kind == 2], sizes[kind == 2] = begin_bounds[:-1], np.diff(begin_bounds)
        self.starts, self.sizes = np.concatenate([self.starts, starts + len(self.ids)]), np.concatenate([self.sizes, sizes])
        self.ids, self.joined = np.concatenate([self.ids, ids]), np.concatenate([self.joined, kind == 1])

    def _whole(self, text: str) -> np.ndarray:
        """The ids of a text that is split into special tokens and words as a whole."""
        v, found = self.vocabulary, []
        for i, part in enumerate(v.specials.split(text) if v.specials else [text]):
            found.append(np.array([v.special[part]], np.uint32) if i % 2 else merge_words([w.encode() for w in v.words.findall(part)], v)[0])
        return np.concatenate(found)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the ``tokenizers`` library gives them without adding special tokens."""
        if len(self.chunks) > REMEMBERED:
            self.forget()
        number, places = self.chunks.__getitem__, []
        for text in texts:
            if any(token in text for token in self.vocabulary.special):
                places.append(None)
                continue
            parts = text.split(" ")
            parts[0] += " "
            places.append(np.fromiter(map(number, parts), np.int64, len(parts)))
        if self.chunks.new:
            self._learn()
        return [self._whole(text) if at is None or self.joined[at].any() else gather(self.ids, self.starts[at], self.sizes[at])
                for text, at in zip(texts, places, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        flat, starts, sizes = self.token_bytes
        return gather(flat, starts[ids], sizes[ids]).tobytes().decode("utf-8", "replace")


def encoded_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every whole text with a byte-level vocabulary.

    ``tokenizer_path`` is a JSON file of the ``tokenizers`` library; the caller's
    process reads it once and Spark hands its content to the tasks.

    Returns per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as unsigned
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8).  Null texts count as empty and have no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    ship_with_tasks(sys.modules[__name__])
    ship_with_tasks(arrow)

    def encode(batches):
        encoder = Encoder(Vocabulary(content.value))
        for batch in arrow.bounded(batches, "text"):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
