"""Corpus operators against plain versions of the same rules, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from geoledger.llm import bpe, jaccard_join, language_id, licenses, main_text, packing, quality_rules, shingles, toxicity, warc
from geoledger.operators.components import components
from geoledger.llm.exact_dedup import exact_duplicates
from geoledger.session import job_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, content string, part long"


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, repeated, long, near copies, and letters whose case must not change."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(12)]
    near = []
    for text in base[:6]:
        words = text.split(" ")
        for place in (3, 60, 117):
            near.append(" ".join([*words[:place], "changed", *words[place + 1:]]))
    odd = [None, "", " \t\n", "one", "One", "ÀB", "àb", "a b c d", "A B C D", "x y", "\n\nline\nline\n\nline", "loop " * 300]
    return [*odd, *base, *near, base[0].upper(), " ".join(rng.choices(vocabulary, k=9000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The table has extra columns named like some that the operators use."""
    rows = [(i * 3 + 1, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", 0, "clash", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_exact_copies(documents, empty, texts, keep, best):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(ascii_lower(t), []).append(i * 3 + 1)
    want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(documents, keep).collect()} == want
    assert exact_duplicates(empty, keep).count() == 0


def test_text_statistics(documents, texts):
    for row in quality_rules.text_statistics(documents).collect():
        text = texts[row["doc_id"] // 3] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_outliers_are_rejected_and_sound_texts_stay(spark, empty):
    rng = random.Random(3)
    sound = [" ".join("word" if rng.random() < 0.5 else "other" + rng.choice("abcdefgh") * rng.randint(0, 4) for _ in range(60)) for _ in range(150)]
    junk = [" ".join("#$%&*" + rng.choice("abcdef") * 3 for _ in range(60)) for _ in range(10)]
    rows = [(i, " ".join(f"{w}{k}" for k, w in enumerate(t.split(" "))), "en", "s", 0, "", 0) for i, t in enumerate(sound + junk)]
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, kept in verdicts.items() if not kept} == set(range(150, 160))
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_near_copies_equal_all_pairs(documents, empty, texts):
    sets = {}
    for i, t in enumerate(texts):
        words = WORD.findall(ascii_lower(t))
        sets[i * 3 + 1] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_components(documents).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert jaccard_join.jaccard_components(empty).count() == 0


def test_signature_tree_loses_no_connection():
    rng = np.random.default_rng(5)
    base = [rng.integers(0, 2 ** 63, 100).astype(np.uint64) for _ in range(20)]
    sets = []
    for k in range(400):
        own = base[k % 20].copy()
        own[rng.choice(100, k % 17, replace=False)] = rng.integers(0, 2 ** 63, k % 17).astype(np.uint64)
        sets.append(np.unique(own))

    def labels(links):
        root = list(range(len(sets)))
        for _ in range(len(sets)):
            before = list(root)
            for i, j in links:
                root[i] = root[j] = min(root[i], root[j])
            if root == before:
                return root
        return root

    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if jaccard_join.linked(sets[i], sets[j])]
    assert labels(jaccard_join.bucket_links(sets)) == labels(pairs)


def test_short_texts_have_one_shingle():
    assert [len(s) for s in shingles.shingle_sets(["", " ", "a", "a b c d", "a b c d e", "a b c d e f"])] == [0, 0, 1, 1, 1, 2]


def test_encoding_equals_the_tokenizers_library(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Vocabulary(file.read()))
    odd = ["", " ", "  two", "a \n b", "<|endoftext|>x <|endoftext|>", "aaaaaaa" * 30, "日本 語　é", "it's I'LL", *(t or "" for t in texts)]
    for text, ids in zip(odd, encoder.encode(odd), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)
    assert bpe.encoded_documents(documents, path).count() == len(texts)


def test_plans_hold_every_piece_once():
    rng = random.Random(1)
    assert packing.plan_sequences({}, 8) == []
    for _ in range(60):
        capacity = rng.choice([5, 10, 64])
        counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(12)}
        used: Counter = Counter()
        for times, pieces in packing.plan_sequences(dict(counts), capacity):
            assert sum(pieces) <= capacity
            used.update({w: times * n for w, n in Counter(pieces).items()})
        assert used == counts


def test_packed_documents_are_whole_and_gapless(documents, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rows = Tokenizer.from_file(path), packing.packed_documents(documents, path, capacity=256).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i * 3 + 1)
        assert own == [(k, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for k, s in enumerate(range(0, len(ids), 256))]
    end: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end[r["sequence_id"]]
        end[r["sequence_id"]] += r["length"]
    assert max(end.values()) <= 256
    assert packing.packed_documents(empty, path).count() == 0


def test_languages(spark, documents, empty):
    rows = [(i, t, lang, "s", 0, "", 0) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5)]
    profiles = language_id.fit_profiles(spark.createDataFrame(rows, SCHEMA))
    asked = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, None), (4, ""), (5, "12 !")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.predict_languages(asked, profiles).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert language_id.fit_profiles(empty) == {}
    assert {r["lang_pred"] for r in language_id.predict_languages(asked, {}).collect()} == {"und"}


def test_toxic_words_are_found_with_gaps():
    """The insults are ordinary mild ones; the clean words are made up."""
    rng = random.Random(2)
    clean = [("".join(rng.choices(["the", "an", "re", "on", "er", "st", "ly"], k=rng.randint(1, 4))), 5) for _ in range(800)]
    model = toxicity.fit_words([("idiot", 50), ("moron", 40), ("loser", 40)], list(dict(clean).items()))
    sound, whole, gapped, spelt, none = toxicity.TextScorer(model).decide(["the anre only", "the Idiot, on", "an idi-ot", "an i d i o t", ""])
    assert min(whole, gapped, spelt) > 0 > max(sound, none)


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "é" * 3000), (2, None, None), (3, "u", "WARC/1.1\r\nWARC-Type: x\r\n\r\nWARC/1.1" * 200), (4, "u", ""), (5, "u", "é" * 3000), (6, "u", "WARC/1.1")]
    folder = job_folder(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment=1000)
    rows = {r["record_id"]: r for r in warc.read_archive(spark, folder).collect()}
    assert len(rows) == len(pages) and all(r["intact"] for r in rows.values())
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {4: 2, 5: 1}
    for page_id, _, html in pages:
        assert rows[page_id]["payload_bytes"] == len((html or "").encode())
        assert rows[page_id]["payload_digest"] == warc.digest((html or "").encode())
        assert rows[page_id]["record_type"] == "revisit" or rows[page_id]["payload"] == (html or "").encode()


def test_a_missing_segment_is_reported():
    parts = warc.records(1, "u", b"x" * 5000, 1, 1000, "2026-01-02T03:04:05Z")
    assert warc._reassembled(parts[::-1], True)[6:] == (True, b"x" * 5000)
    assert not warc._reassembled(parts[:-1], True)[6]


PAGE = """<html><head><title>t</title></head><body><div class="cookie-notice">We use cookies</div><div id="wrap"><div class="menu"><a href=x>Home</a></div>
<div class="post-body"><h2>Title {0}</h2><p>Hello <b>wor</b>ld &amp; {1}<p>More</p><div class="share">Share!</div></div><div class="comments"><p>nice</p></div></div></body></html>"""


def test_main_text(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(i, f"text {i} " * 20)) for i in range(5)] + [(8, None, None), (9, "http://h.example/9", "plain")]
    got = {r["page_id"]: r["text"] for r in main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].startswith("Title 3 Hello world & text 3 text 3") and got[3].endswith("text 3 More") or got[3].endswith("text 3")
    assert "cookies" not in got[3] and "nice" not in got[3] and "Home" not in got[3]
    assert got[8] == "" and got[9] == "plain"


@pytest.mark.parametrize(("page", "text"), [
    ("<article><h1>Title</h1><div class=lead>The lead.</div><div class=body>{}</div></article>", "Title The lead. {}"),
    ("<article><p>Before.</p><table><tr><td>{}</table><p>After.</p></article>", "Before. {} After."),
    ("<div id=a><h1><a href=x>Title</a></h1><section>{}</section><section>End.</section></div>", "Title {} End.")])
def test_main_text_keeps_all_parts_of_an_article(page, text):
    long = "much text " * 50 + "here"
    assert main_text.main_text(f"<body><nav>Menu</nav>{page.format(long)}<footer>Imprint</footer>") == text.format(long)


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "post comments-open"])
def test_main_text_keeps_wrappers_named_like_asides(name):
    body = "<p>" + "much text " * 50 + "here</p>"
    for inner in (body, f"<h1>Title</h1>{body}", f"<article>{body}</article>"):
        text = main_text.main_text(f'<body><div class="menu">Menu</div><div class="{name}">{inner}<div class="comments">Nice!</div></div>')
        assert text.endswith("much text here") and "Menu" not in text


def test_main_text_learns_each_layout_of_a_host(spark):
    """Two thirds of the pages have one layout, the others another one; each has a notice of its own."""
    layouts = ["<body><div class=x><p>Read our terms.</p></div><div class=y><p>{}</p></div>", "<body><section>Call us now.</section><div class=z><p>{}</p></div>"]
    rows = [(i, f"http://h.example/{i}", layouts[i % 3 == 0].format(f"article {i} " * 9)) for i in range(30)]
    got = main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: (f"article {i} " * 9).strip() for i in range(30)}


def test_license_notices():
    text = "x Released under the MIT License. Released under the MIT License. foo Licensed under the Apache license, version 2.0 y"
    assert [(n, s, text[a:b]) for n, s, a, b in licenses.scan(text, licenses.NOTICES)] == [
        ("MIT", 1.0, "Released under the MIT License"), ("MIT", 1.0, "Released under the MIT License"),
        ("Apache-2.0", 1.0, "Licensed under the Apache license, version 2.0")]
    assert licenses.scan("", licenses.NOTICES) == []
    assert licenses.aligned(list("xabcy"), list("abc")) == [(1, 0), (2, 1), (3, 2)]


def test_notices_are_found_with_each_allowed_number_of_missing_words():
    rng = random.Random(6)
    for size in range(5, 41):
        notice = [f"word{rng.randrange(10 ** 6)}" for _ in range(size)]
        for missing in range(size // 5 + 2):
            gone = set(range(1, missing + 1)) if size % 2 else set(rng.sample(range(size), missing))
            text = " ".join(w for i, w in enumerate(notice) if i not in gone)
            assert len(licenses.scan(f"before {text} after", {"x": " ".join(notice)})) == (5 * missing <= size)
    for text in ("Licensed under the MIT License", "Distributed under the MIT License"):
        assert [f[:2] for f in licenses.scan(text, licenses.NOTICES)] == [("MIT", 0.8)]
    assert licenses.scan("Released under the Example License", licenses.NOTICES) == []


def test_headers_and_full_texts_of_licenses_are_found():
    assert {"Apache-2.0-text", "GPL-2-text", "GPL-3-text", "LGPL-2.1-text", "MPL-2.0-text", "GPL-header", "ISC-text"} <= set(licenses.NOTICES)
    for name, notice in licenses.NOTICES.items():
        found = licenses.scan(f"Some words before. {notice} And some after.", licenses.NOTICES)
        assert [f[:2] for f in found] == [(name, 1.0)]


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101), (101, 100), (7, 7), (200, 300), (200, 301), (150, 301)]
    rows = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert rows == {**{i: 0 for i in range(1, 41)}, 101: 100, 103: 100, 200: 150, 300: 150, 301: 150}


def test_segments_are_grouped_by_their_origin(spark):
    """Archives of other writers name records as they like; here the ids say nothing about the pages."""
    payloads = {i: bytes([97 + i]) * (3000 + i) for i in range(4)}
    found = []
    for i, payload in payloads.items():
        for k, record in enumerate(warc.records(i, f"http://example.invalid/{i}", payload, i, 1000, "2026-01-02T03:04:05Z")):
            text = record.decode().replace(f"<urn:page:{i}>", f"<urn:uuid:origin-{i}>")
            found.append((text.replace(f"<urn:page:{i}:{k + 1}>", f"<urn:uuid:{9 - k}-{i}>"),))
    folder = job_folder(spark, "foreign-archive")
    spark.createDataFrame(found[::-1], "record string").repartition(3).write.option("lineSep", "\r\n\r\n").text(folder)
    rows = warc.read_archive(spark, folder).collect()
    assert {(r["url"], bytes(r["payload"]), r["intact"]) for r in rows} == {(f"http://example.invalid/{i}", p, True) for i, p in payloads.items()}
    assert all("WARC-Date: 2026-01-02T03:04:05Z" in text for text, in found)


def test_documents_of_the_smallest_groups_are_judged_each_by_itself(spark):
    """Made-up texts: a source with one sound and one odd document, whose ids are missing or given twice."""
    rng = random.Random(9)

    def text(symbols):
        return " ".join(("#$%&*" if symbols else "") + "".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(60))

    rows = [(i, text(False), "en", "large", 0, "", 0) for i in range(200)]
    rows += [(None, text(False), "fr", "tiny", 0, "", 0), (None, text(True), "fr", "tiny", 0, "", 0), (7, text(True), None, None, 0, "", 0), (7, "short", "en", "large", 0, "", 0)]
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert all((r["distance"] is None) == r["base_failed"] for r in found)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["kept"]) for r in found) == sorted([*((i, True) for i in range(200)), (-1, True), (-1, False), (7, False), (7, False)])


def test_outlier_estimates_go_to_the_rows_of_large_groups(spark, monkeypatch):
    """Made-up measures of one dominant group and a small one; no join may repeat rows or gather a group in one task."""
    rng = random.Random(4)
    rows = [(i, "en" if i % 10 else "fr", "web", rng.gauss(0, 1) + 50 * (i % 97 == 0), rng.gauss(0, 1)) for i in range(900)]  # medians of up to 1000 values are exact
    vectors = quality_rules.stored(spark.createDataFrame(rows, "doc_id long, lang string, source string, a double, b double"), "vectors")
    plans, store = [], quality_rules.stored
    monkeypatch.setattr(quality_rules, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, name))
    levels, threshold = [["lang", "source"], ["lang"], []], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = {r["doc_id"]: r["distance"] for r in quality_rules.robust_distances(vectors, {"a": 0.1, "b": 0.1}, levels).collect()}
        assert plans and not any("CartesianProduct" in p for p in plans)
        many = {r["doc_id"]: r["distance"] for r in quality_rules.robust_distances(vectors, {"a": 0.1, "b": 0.1}, levels, most_groups=0).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {i for i, d in few.items() if d > 100} == set(range(0, 900, 97))
    assert few.keys() == many.keys() and all(abs(few[i] - many[i]) < 1e-6 * (1 + few[i]) for i in few)


def test_training_on_many_words_needs_little_memory():
    """Made-up words: the training may hold its features once, not several copies of them."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(20_000)]
    tracemalloc.start()
    try:
        toxicity.fit_words([(w, 50) for w in words[:200]], [(w, 3) for w in words[200:]])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80e6
