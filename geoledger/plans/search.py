"""Search: a postings table over products, parcels and addresses, and batch faceted search.

Tokens are lower-cased (Unicode) and split at every character that is not a
letter or digit.  The index is a plain (facet, token, doc_key) table, so a
query is a join on token followed by a count per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.plans import cadastre as C
from geoledger.plans import catalog as K
from geoledger.plans import viewer as V
from geoledger.session import stored
from geoledger.sources.sinks import write_partitioned

PARCEL_FACET = "parcel"
ADDRESS_FACET = "address"
RESULT_LIMIT = 25


def tokens(text: Column) -> Column:
    """Lower-case tokens of a text: maximal runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"),
                    lambda t: t != "")


def search_index(products: DataFrame, parcels: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct (facet, token, doc_key) postings of searchable views, parcels and addresses."""
    views = (products.filter(K.is_live(F.col("pub_scope")) & (F.col("dtype") == K.DATASETVIEW)
                             & F.col("search_type").isin(K.SEARCH_IF_LOADED, K.SEARCH_ALWAYS))
             .select(F.coalesce("search_facet", "identifier").alias("facet"),
                     F.col("dp_id").alias("doc_key"),
                     F.concat(tokens(F.col("title")), tokens(F.col("description"))).alias("t")))
    par = C.latest_parcel_versions(parcels).select(
        F.lit(PARCEL_FACET).alias("facet"), F.col("egrid").alias("doc_key"),
        F.concat(tokens(F.col("egrid")), tokens(F.col("nummer"))).alias("t"))
    adr = addresses.select(
        F.lit(ADDRESS_FACET).alias("facet"), F.col("addr_id").cast("string").alias("doc_key"),
        F.concat(tokens(F.col("strassenname")), tokens(F.col("hausnummer")),
                 tokens(F.col("plz").cast("string")), tokens(F.col("ortschaft"))).alias("t"))
    docs = views.unionByName(par).unionByName(adr)
    return docs.select("facet", F.explode(F.array_distinct("t")).alias("token"), "doc_key").distinct()


def write_search_index(index: DataFrame, path: str) -> None:
    """Replace the postings table at ``path`` as a whole, partitioned by facet."""
    write_partitioned(index, path, "facet", "token")


def search_questions(request_log: DataFrame, facets: DataFrame) -> DataFrame:
    """What each logged search asks: ``req_id``, its ``terms``, the filter ``words`` in it (none: the default facets) and a key of both.

    A token equal (case-insensitively) to a facet's filter word chooses the facets of that word and is no term.
    The facets themselves are not listed: one word may stand for a large part of the catalog.
    ``facets`` is :func:`~geoledger.plans.viewer.search_facets`.
    """
    known = facets.filter(F.col("filter_word").isNotNull()).select(F.lower("filter_word").alias("token")).distinct()
    asked = (request_log.filter(F.col("action") == "search").select("req_id", "payload").dropDuplicates(["req_id"])
             .select("req_id", F.array_distinct(tokens(F.col("payload"))).alias("tokens")))
    filters = (asked.select("req_id", F.explode("tokens").alias("token")).join(known, "token")
               .groupBy("req_id").agg(F.sort_array(F.collect_set("token")).alias("words")))
    words = F.coalesce("words", F.array().cast("array<string>"))
    questions = asked.join(filters, "req_id", "left").select(
        "req_id", F.array_sort(F.array_except("tokens", words)).alias("terms"), words.alias("words"))
    return questions.filter(F.size("terms") > 0).withColumn("question", F.sha2(F.to_json(F.struct("terms", "words")), 256))


def question_hits(questions: DataFrame, index: DataFrame, facets: DataFrame) -> DataFrame:
    """(question, facet, doc_key) of every document that has all terms of a question, in the facets that it asks for."""
    need = (questions.dropDuplicates(["question"])
            .select("question", "words", F.size("terms").alias("need"), F.explode("terms").alias("token")))
    known = facets.groupBy(F.col("name").alias("facet")).agg(
        F.collect_set(F.lower("filter_word")).alias("facet_words"), F.max("is_default").alias("by_default"))
    postings = index.join(need.select("token").distinct(), "token", "left_semi").join(known, "facet", "left")
    wanted = F.when(F.size("words") > 0, F.arrays_overlap("words", "facet_words")).otherwise(
        F.col("by_default") | F.col("facet").isin(PARCEL_FACET, ADDRESS_FACET))
    return (need.join(postings, "token").filter(wanted).groupBy("question", "need", "facet", "doc_key").agg(F.count(F.lit(1)).alias("have"))
            .filter(F.col("have") == F.col("need")).select("question", "facet", "doc_key"))


def faceted_search(request_log: DataFrame, products: DataFrame, parcels: DataFrame,
                   addresses: DataFrame, limit: int = RESULT_LIMIT) -> DataFrame:
    """Answer every logged search at once: all-terms match, facet by filter word or defaults.

    Searches that ask the same are answered once.  The first ``limit`` hits per search (by facet, then key) are
    returned with the number of hits of their facet.
    """
    facets = V.search_facets(products)
    questions = stored(search_questions(request_log, facets), "search-questions")
    hits = stored(question_hits(questions, search_index(products, parcels, addresses), facets), "search-hits")
    # The rank filter sits right on row_number, so Spark limits each question's hits before sorting them in one task.
    counts = hits.groupBy("question", "facet").agg(F.count(F.lit(1)).alias("hit_count"))
    order = Window.partitionBy("question").orderBy("facet", "doc_key")
    top = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return (questions.select("req_id", "question").join(top.join(counts, ["question", "facet"]), "question")
            .select("req_id", "rank", "facet", "doc_key", "hit_count"))
