"""Toxicity scores from a string kernel that tolerates gaps and inserted characters."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm.batches import bounded
from geoledger.llm.bpe import REMEMBERED, Chunks
from geoledger.llm.text import let
from geoledger.session import ship_with_tasks

#: Three characters count as a common subsequence if the last is at most REACH places after the first;
#: each place that they span multiplies their weight by DECAY.
REACH, DECAY = 5, 0.6
LETTERS = 64  # the alphabet: 0 for characters that the training words lack, then the most frequent ones
BLOCK = 2048  # words that the training handles at a time
SPELT = 4  # so many single characters in a row, with blanks between, are also read as one word


def subsequences(words: list[str], alphabet: str):
    """The gapped triples of all words: for each pair of gaps the codes, their weight and each code's word.

    Only letters and digits count; ``^`` and ``$`` mark a word's ends.
    The words lie in one array, far enough apart that no triple reaches into the next one.
    """
    words = [f"^{w if w.isalnum() else ''.join(filter(str.isalnum, w))}$" for w in words]
    number = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int64)
    number[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
    gap = "\0" * REACH
    codes = np.frombuffer((gap.join(words) + gap).encode("utf-32-le", "replace"), np.uint32)
    chars = number[np.minimum(codes, len(number) - 1)]
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + REACH)
    end = len(chars) - REACH
    for second in range(1, REACH):
        for third in range(second + 1, REACH + 1):
            a, b, c = chars[:end], chars[second:second + end], chars[third:third + end]
            found = np.flatnonzero((a > 0) & (b > 0) & (c > 0))
            yield (a[found] * LETTERS + b[found]) * LETTERS + c[found], DECAY ** (third + 1), owner[found]


def kernel_sums(words: list[str], alphabet: str, weights: np.ndarray, row_of: np.ndarray) -> np.ndarray:
    """For each word the weights of its triples, summed and divided by the word's own length in kernel space.

    ``weights`` has a row for each triple that has any weight, and ``row_of`` says which, or -1;
    with one column per landmark the result is the kernel between words and landmarks.
    """
    total, norm = np.zeros((len(words), weights.shape[1])), np.zeros(len(words))
    for codes, weight, owner in subsequences(words, alphabet):
        rows = row_of[codes]
        weighted = np.flatnonzero(rows >= 0)
        for j in range(weights.shape[1]):
            total[:, j] += weight * np.bincount(owner[weighted], weights[rows[weighted], j], len(words))
        norm += weight * weight * np.bincount(owner, minlength=len(words))
    return total / np.sqrt(np.maximum(norm, 1e-12))[:, None]


def machine_rows(words: list[str], alphabet: str, triples: np.ndarray, row_of: np.ndarray, project: np.ndarray) -> np.ndarray:
    """For each word its kernel with the landmarks, seen through ``project``, and a 1 for the bias; a block of words at a time to save memory."""
    x = np.ones((len(words), project.shape[1] + 1))
    for at in range(0, len(words), BLOCK):
        x[at:at + BLOCK, :-1] = kernel_sums(words[at:at + BLOCK], alphabet, triples, row_of) @ project
    return x


def support_vector_machine(x: np.ndarray, labels: np.ndarray, costs: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(x.shape[1])
    inside = np.ones(len(x), bool)
    for _ in range(steps):
        square, side, rows = np.eye(x.shape[1]), np.zeros(x.shape[1]), np.flatnonzero(inside)
        for at in range(0, len(rows), BLOCK):
            part = rows[at:at + BLOCK]
            own = x[part] * costs[part, None]
            square += own.T @ x[part]
            side += own.T @ labels[part]
        w = np.linalg.solve(square, side)
        now = labels * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


@dataclass
class ToxicityModel:
    """``weights`` of character triples (see :func:`kernel_sums`), a ``bias``, and the ``slope`` and ``shift`` that make a score of a decision."""

    alphabet: str
    weights: np.ndarray
    row_of: np.ndarray
    bias: float
    slope: float = 4.0
    shift: float = 0.0

    def decisions(self, words: list[str]) -> np.ndarray:
        parts = [kernel_sums(words[at:at + BLOCK], self.alphabet, self.weights, self.row_of)[:, 0] for at in range(0, len(words), BLOCK)]
        return np.concatenate([np.zeros(0), *parts]) + self.bias

    def score(self, decision: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * decision + self.shift, -50, 50)))


def fit_words(toxic: list[tuple[str, int]], clean: list[tuple[str, int]], landmarks: int = 160, cost: float = 20_000) -> ToxicityModel:
    """Train on words with the number of texts that have them: a kernel machine over Nyström landmarks.

    The landmarks are words of both kinds.  A first machine shows which clean words
    look most toxic; they become landmarks of the second one.  As the machine is linear in the
    kernel, it comes down to one weight for each character triple.
    """
    words, labels = [w for w, _ in toxic + clean], np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    letters, counts = np.unique(np.array(list("^$".join(["", *words, ""]))), return_counts=True)
    alphabet = "".join(sorted(letters[np.lexsort((letters, -counts))[:LETTERS - 1]].tolist()))
    if not toxic:
        return ToxicityModel(alphabet, np.zeros((0, 1)), np.full(LETTERS ** 3, -1, np.int32), -1.0)
    share = np.array([n for _, n in toxic + clean], float) ** 0.5
    costs = np.where(labels > 0, share / share[labels > 0].sum(), share / max(share[labels < 0].sum(), 1)) * cost
    chosen = [w for w, _ in toxic[:landmarks // 2]] + [w for w, _ in clean[:landmarks // 4]]
    for _ in range(2):
        parts = list(subsequences(chosen, alphabet))
        present = np.unique(np.concatenate([codes for codes, _, _ in parts]))
        row_of = np.full(LETTERS ** 3, -1, np.int32)
        row_of[present] = np.arange(len(present))
        triples, norm = np.zeros((len(present), len(chosen))), np.zeros(len(chosen))
        for codes, weight, owner in parts:
            np.add.at(triples, (row_of[codes], owner), weight)
            norm += weight * weight * np.bincount(owner, minlength=len(chosen))
        triples /= np.sqrt(np.maximum(norm, 1e-12))
        values, vectors = np.linalg.eigh(kernel_sums(chosen, alphabet, triples, row_of))
        strong = values > 1e-6 * values.max()
        project = vectors[:, strong] / np.sqrt(values[strong])
        machine = support_vector_machine(machine_rows(words, alphabet, triples, row_of, project), labels, costs)
        model = ToxicityModel(alphabet, (triples @ (project @ machine[:-1]))[:, None], row_of, float(machine[-1]))
        doubtful = np.argsort(-model.decisions([w for w, _ in clean]), kind="stable")[:landmarks // 4].tolist()
        chosen = list(dict.fromkeys([*chosen, *(clean[i][0] for i in doubtful)]))
    return model


class TextScorer:
    """The highest decision over the words of a text; decisions are remembered by word."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.words, self.known, self.single = Chunks(), np.zeros(0), np.zeros(0, bool)

    def decide(self, texts: list[str]) -> np.ndarray:
        if len(self.words) > REMEMBERED:
            self.forget()
        split = [text.lower().split() for text in texts]
        places = [np.fromiter(map(self.words.__getitem__, parts), np.int64, len(parts)) for parts in split]
        new, self.words.new = self.words.new, []
        if new:
            self.known = np.concatenate([self.known, self.model.decisions(new)])
            self.single = np.concatenate([self.single, np.fromiter((len(w) == 1 for w in new), bool, len(new))])
        found = np.array([self.known[at].max() if len(at) else self.model.bias for at in places])
        for i, at in enumerate(places):
            if np.count_nonzero(alone := self.single[at]) >= SPELT:
                edges = np.flatnonzero(np.diff(np.r_[False, alone, False]))
                spelt = ["".join(split[i][a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a >= SPELT]
                if spelt:
                    found[i] = max(found[i], self.model.decisions(spelt).max())
        return found


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_words: int = 40_000) -> ToxicityModel:
    """Learn from labelled texts which words make them toxic.

    Learns from at most ``most_rows`` labelled documents, chosen by a hash of their
    id; these ids are what is broadcast.  A word is toxic if chance would
    hardly place it in so many toxic texts and so few others.  Copies of a text would
    lend all its words false weight, so texts whose three-word sequences have
    the same least hash count once.  The driver gets at most ``most_words`` words of each kind, and
    a number for each labelled document to turn decisions into scores.

    Rows whose ``toxic`` is null are left out.  Without toxic words every text gets the same low score.
    """
    for module in (__name__, bounded.__module__, Chunks.__module__):
        ship_with_tasks(sys.modules[module])
    sample = labels.filter("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    split = F.split(F.lower("text"), "[^\\p{L}\\p{N}]+")
    words = (rows.select("toxic", let(split, lambda words: F.struct(
                 F.array_min(F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, 3)))).alias("sketch"),
                 F.array_distinct(words).alias("words"))).alias("found"))
             .select("toxic", "found.sketch", F.explode("found.words").alias("word")).filter(F.char_length("word").between(3, 40)).distinct())
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).persist()
    is_clean = F.col("toxic") <= 0.5 * F.col("n")
    total = counts.agg(F.count(F.lit(1)), F.sum("toxic"), F.sum("n"), F.count_if(is_clean)).first()
    base = min(max((total[1] or 0) / max(total[2] or 0, 1), 0.01), 0.5)
    least = math.ceil(math.log(10 * max(total[0], 1)) / -math.log(base))
    toxic = counts.filter((F.col("toxic") >= least) & (F.col("toxic") >= 0.9 * F.col("n"))).orderBy(F.desc("toxic"), "word").limit(most_words).collect()
    # Each partition sends its first words to the driver, so most of those that come too late are left out before.
    share = min(1.25 * (most_words + 1000) / max(total[3], 1), 1.0)
    early = F.xxhash64("word") <= F.lit(min(int(share * 2 ** 64), 2 ** 64 - 1) - 2 ** 63)
    clean = counts.filter(is_clean & early).orderBy(F.xxhash64("word"), "word").limit(most_words).collect()
    counts.unpersist()
    model = fit_words([(r["word"], r["toxic"]) for r in toxic], [(r["word"], r["n"]) for r in clean])
    if toxic:
        judged = rows.mapInArrow(_decider(model, "toxic"), "toxic int, decision double").collect()
        x, y = np.array([r["decision"] for r in judged]), np.array([r["toxic"] for r in judged])
        model.slope, model.shift = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve through labels ``y`` at ``x``, slightly regularised."""
    features, w = np.c_[x, np.ones(len(x))], np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -50, 50)))
        gradient = features.T @ (p - y) + 0.1 * w * [1, 0]
        w = w - np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + np.diag([0.1, 1e-6]), gradient)
    return float(w[0]), float(w[1])


def _decider(model: ToxicityModel, key: str):
    def decide(batches):
        scorer = TextScorer(model)
        for batch in bounded(batches, "text", most_bytes=1_000_000):
            found = scorer.decide([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found, pa.float64())], names=[key, "decision"])

    return decide


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text from 0 to 1 by its most toxic word.

    Returns per row: ``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5 on).
    Null and empty texts get the score of a text without any known word.
    """
    for module in (__name__, bounded.__module__, Chunks.__module__):
        ship_with_tasks(sys.modules[module])
    decided = documents.select("doc_id", "text").mapInArrow(_decider(model, "doc_id"), "doc_id long, decision double")
    slope, shift = F.lit(model.slope), F.lit(model.shift)
    score = 1 / (1 + F.exp(-(slope * F.col("decision") + shift)))
    return decided.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
