"""The stages of the corpus pipeline on rows with missing and repeated ids; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_row_gets_its_own_verdict(spark):
    rng = random.Random(4)
    first, second, third, fourth = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(1, first), (1, first), (2, first.upper()), (None, second), (None, second), (None, "too short"), (None, third),
            (5, fourth), (5, "short too"), (9, f"{fourth} more"), (None, f"{fourth} again")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    def texts(df):
        assert df.columns == docs.columns
        return sorted(((r["doc_id"] or 0, r["text"]) for r in df.collect()))

    sound = corpus_pipeline.quality(spark, docs, "")
    assert texts(sound) == sorted((i or 0, t) for i, t in rows if "short" not in t)
    single = corpus_pipeline.exact_copies(spark, sound, "")
    assert texts(single) == sorted([(2, first.upper()), (0, second), (0, third), (5, fourth), (9, f"{fourth} more"), (0, f"{fourth} again")])
    assert texts(corpus_pipeline.near_copies(spark, single, "")) == sorted([(2, first.upper()), (0, second), (0, third), (5, fourth)])
