"""Batch search: what a logged search asks and which documents answer it."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoledger.plans import search as SE


def test_a_filter_word_of_many_facets_is_kept_as_the_word(spark):
    facets = spark.createDataFrame([(f"plan{i}", "Plans", False) for i in range(50)] + [("maps", None, True)],
                                   "name string, filter_word string, is_default boolean")
    log = spark.createDataFrame([(1, "search", "plans forest"), (2, "search", "forest"), (3, "search", "PLANS")], "req_id long, action string, payload string")
    index = spark.createDataFrame([("plan7", "forest", "a"), ("maps", "forest", "b"), ("plan8", "lake", "c")], "facet string, token string, doc_key string")
    questions = SE.search_questions(log, facets)
    longest = questions.select(F.greatest(*(F.size(c) for c, kind in questions.dtypes if kind.startswith("array"))).alias("n"))
    assert longest.agg(F.max("n")).first()[0] == 1
    hits = questions.join(SE.question_hits(questions, index, facets), "question").select("req_id", "facet", "doc_key")
    assert sorted(map(tuple, hits.collect())) == [(1, "plan7", "a"), (2, "maps", "b")]
