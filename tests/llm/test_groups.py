"""Fingerprint joins, clustering and the prefix trie against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from geoledger.llm import clustering, prefix_trie, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    """The smallest id that each item reaches; ``values`` maps ids to items."""
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if label[j] < label[i] and linked(values[i], values[j]):
                    label[i], changed = label[j], True
    return label


def test_every_pair_within_the_radius_meets_in_a_table():
    rng = random.Random(1)
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(3000):
            difference = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(not difference & m for m in masks)


def test_fingerprints_and_their_groups(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=150)) for _ in range(8)]
    texts = [None, "", " \n", "One", "one", "ÀB c", "a b c d", "a b c d e", *base, *(t.replace(t.split()[9], "new") for t in base), base[0].upper(), " ".join(rng.choices(vocabulary, k=70_000))]
    rows = [(3 * i + 1, t, "clash", 7) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, component_id string, fingerprint int").repartition(3)
    prints = {i: plain_fingerprint(t) for i, t, _, _ in rows}
    labels = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    found = [tuple(r) for r in simhash.simhash_components(documents).collect()]
    assert sorted(found) == sorted((i, f"{prints[i]:016x}", labels[i]) for i in [*prints, rows[4][0]])
    assert simhash.simhash_components(documents.limit(0)).count() == 0
    assert [tuple(r) for r in simhash.simhash_components(spark.createDataFrame([(None, "x")], "doc_id long, text string")).collect()][0][2] is None


@pytest.mark.parametrize("compared", [2000, 3])
def test_dense_buckets_lose_no_link(spark, compared):
    """Chains of fingerprints three or four bits apart, many of them in one bucket."""
    rng = random.Random(3)
    values = set()
    for _ in range(3):
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for bit in rng.sample(range(64), rng.choice([2, 4, 5])):
                value ^= 1 << bit
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(4)
    links = [tuple(r) for r in simhash.fingerprint_links(prints, 4, compared).collect()]
    near = plain_components({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= 4)
    pairs = {(signed[a], signed[b]) for a, b in links}
    assert plain_components({v: v for v in values}, lambda a, b: (a, b) in pairs or (b, a) in pairs) == near


def plain_clusters(vectors, k, rounds):
    kept = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    for step in range(rounds + 1):
        nearest = {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids)) for i, v in kept.items()}
        if step < rounds:
            for j in range(len(centroids)):
                own = [kept[i] for i, (_, at) in nearest.items() if at == j]
                centroids[j] = [sum(c) // len(own) for c in zip(*own, strict=True)] if own else centroids[j]
    inertia = defaultdict(int)
    for d, j in nearest.values():
        inertia[j] += d
    return {(i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, (d, j) in nearest.items()}


@pytest.mark.parametrize("n", [400, 5])
def test_clusters_are_exact(spark, n):
    rng = np.random.default_rng(5)
    middles = rng.normal(0, 0.3, (9, 64))
    vectors = [(i, (middles[i % 9] + rng.normal(0, 0.1, 64)).astype(np.float32).tolist()) for i in range(n)]
    vectors += [(n + i, vectors[0][1]) for i in range(3)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None, *[0.5] * 63], [math.nan, *[0.5] * 63], [math.inf, *[0.5] * 63]]
    vectors += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in vectors], "vec_id long, embedding array<float>, cluster string").repartition(3)
    assert {tuple(r) for r in clustering.cluster_vectors(table).collect()} == plain_clusters(vectors, 16, 3)
    assert clustering.cluster_vectors(table.filter("vec_id >= 1000")).count() == 0


def test_bounds_hold_and_rule_out_centroids():
    rng = np.random.default_rng(6)
    points = rng.integers(-40, 40, (300, 64))
    simplex = clustering.Simplex(points[:12], 8)
    apexes = simplex.apexes(points)
    for i in range(20):
        true = np.sqrt(clustering.squared(points, points[i]))
        foot = ((apexes[:, :-1] - apexes[i, :-1]) ** 2).sum(1)
        assert (np.sqrt(foot + (apexes[:, -1] - apexes[i, -1]) ** 2) <= true + 1e-6).all()
        assert (np.sqrt(foot + (apexes[:, -1] + apexes[i, -1]) ** 2) >= true - 1e-6).all()


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 4
        path = (*turns.get(c - c % 20, [])[:h], *turns[c][h:])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        parts = [below[x] for x in children[node]]
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return sorted((m[0], len(node), members[node[:-1]][0] if node else -1, len(m), len(children[node]), *below[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, m in members.items())


@pytest.fixture(scope="module")
def conversation_rows():
    """Made-up chat turns: shared openings, absent families, null roles and texts, a long and a repeated conversation."""
    rng = random.Random(8)
    said = ["Hello there", "hello  there", "", None, "How are you\ttoday", "fine thanks", "a b c d e"]
    rows = [(c, t, rng.choice(["user", "bot", None]), rng.choice(said)) for c in range(15, 150) if c % 20 or c % 40 for t in range(rng.randint(1, 6))]
    rows += [(205, t, "user", said[0]) for t in range(5)] + [(206, t, "user", said[0]) for t in range(5)]
    rows += [(300, t, "bot", f"turn {t}") for t in range(40)] + [(301, t, "bot", f"turn {t}") for t in range(40)]
    return [*rows, (400, None, "user", "first"), (400, 0, "bot", "second"), (401, 1, "bot", "twice"), (401, 1, "bot", "twice"), (None, 1, "bot", "lost")]


@pytest.mark.parametrize("block", [1024, 8])
def test_prefix_trie(spark, monkeypatch, conversation_rows, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    table = spark.createDataFrame([(*r, 1, "clash") for r in conversation_rows], "conv_id long, turn long, role string, text string, depth int, node string").repartition(3)
    found = [tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(table).collect()]
    assert sorted(found) == plain_trie(conversation_rows)


def test_prefix_trie_of_nothing_and_after_a_collision(spark, monkeypatch, conversation_rows):
    table = spark.createDataFrame(conversation_rows[:40], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
    good, tried = prefix_trie.bases, []

    def bases(attempt):
        tried.append(attempt)
        return [0] * 3 if attempt == 0 else good(attempt)

    monkeypatch.setattr(prefix_trie, "bases", bases)
    monkeypatch.setattr(prefix_trie, "pow", lambda b, e, m: 0 if b == 0 else pow(b, e, m), raising=False)
    found = [tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(table).collect()]
    assert sorted(found) == plain_trie(conversation_rows[:40])
    assert max(tried) == 1
