"""Language identification by comparing ranks of frequent character n-grams."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm import batches as arrow
from geoledger.session import ship_with_tasks

#: N-grams in a language's profile and, at most, in a document's.
PROFILE = 400
BITS = 21  # a code point takes 21 bits, so three fit a 64-bit number


def letter_stream(text: str) -> np.ndarray:
    """Code points of ``text`` in lower case, with one blank for each run of other characters, and one at both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    if not len(codes):
        return codes
    present = np.flatnonzero(np.bincount(codes))
    letters = np.zeros(codes.max() + 1, bool)
    letters[[c for c in present.tolist() if chr(c).isalpha()]] = True
    codes = np.r_[32, np.where(letters[codes], codes, 32), 32]
    return codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]


def ngrams(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters and their counts; none reaches across words."""
    one, blank = stream, stream == 32
    two = (one[:-1] << BITS) | one[1:]
    three = (two[:-1] << BITS) | one[2:]
    return np.unique(np.concatenate([one[~blank], two, three[~blank[1:-1]]]), return_counts=True)


def frequent(grams: np.ndarray, counts: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The ``most`` most frequent n-grams, most frequent first; equally frequent ones in order of their codes."""
    return grams[np.lexsort((grams, -counts))[:most]]


def fit_profiles(documents: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Learn each language's profile: its ``size`` most frequent n-grams over all whole texts with that ``lang``.

    Rows without a language or text are left out.  The driver receives the
    profiles only: ``size`` numbers for each distinct value of ``lang``.
    """
    ship_with_tasks(sys.modules[__name__])
    ship_with_tasks(arrow)

    def count(batches):
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in arrow.bounded(batches, "text"):
            found: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found.setdefault(lang, []).append(ngrams(letter_stream(text)) if text else (np.zeros(0, np.int64),) * 2)
            for lang, parts in found.items():
                parts += [totals[lang]] if lang in totals else []
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                totals[lang] = grams, np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    counts = (documents.filter("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).filter(F.col("rank") <= size).select("lang", "rank", "gram").collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_languages(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Give every document the language whose profile its own n-gram ranks are least out of place in.

    An n-gram that a profile lacks counts as displaced by the profile's length.
    Returns per row: ``doc_id``, ``lang_pred`` and ``score``, which is the closeness to the
    chosen language as a share of the closeness to all.  Texts that are null or have no
    letter, and all texts if there is no profile, get ``und`` and score 0.  Languages
    equally close are taken in alphabetical order.
    """
    ship_with_tasks(sys.modules[__name__])
    ship_with_tasks(arrow)
    names = sorted(profiles)
    longest = max(map(len, profiles.values()), default=0)
    order = {n: np.argsort(profiles[n]) for n in names}
    tables = [(np.array(profiles[n], np.int64)[order[n]], order[n]) for n in names]

    def judge(text: str | None) -> tuple[str, float]:
        stream = letter_stream(text or "")
        if not names or not (stream != 32).any():
            return "und", 0.0
        own = frequent(*ngrams(stream), longest)
        place, close = np.arange(len(own)), []
        for grams, ranks in tables:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            distance = np.where(grams[at] == own, np.abs(ranks[at] - place), longest)
            close.append(1 - distance.sum() / (longest * len(own)))
        best = int(np.argmax(close))
        return names[best], float(close[best] / sum(close)) if sum(close) > 0 else 0.0

    def predict(batches):
        for batch in arrow.bounded(batches, "text"):
            judged = [judge(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x for x, _ in judged], pa.string()),
                                              pa.array([x for _, x in judged], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
