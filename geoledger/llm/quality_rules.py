"""Quality rules: plain limits per document, and outliers among the documents of one language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.llm.text import SPACE_RUN, let, split_words
from geoledger.session import stored

WINDOW = 8

#: The statistics compared within a language and source, each with the least spread assumed for it.  Most sound texts
#: have no symbols and no repeats at all, so their measured spread can be zero.
MEASURES = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.04),
    "capital_share": ("sqrt(n_capitals / word_chars)", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.2),
}
#: The median of the chi-squared distribution with as many degrees of freedom as there are measures.
MEDIAN_SQUARE = 4.351


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window of eight words that the text holds twice or more.

    Windows are compared by a 64-bit hash.  Only texts with a repeated hash are
    sorted to find out where the repeats are.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.filter(
            F.transform(s, lambda w, k: F.when((w["h"] == F.get(s, k - 1)["h"]) | (w["h"] == F.get(s, k + 1)["h"]), w["i"])),
            lambda i: i.isNotNull()))
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(starts), zero,
                           lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
                           lambda a: a["n"])

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text; null texts have none.

    Keeps ``doc_id``, ``lang`` and ``source`` and adds ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_capitals``, ``n_lines`` and ``n_dup_lines`` (lines with
    a word; those equal to an earlier one) and ``n_repeat_words``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counted = documents.select(
        "doc_id", "lang", "source",
        let(split_words(text), lambda w: F.struct(F.size(w).alias("n_words"), _words_in_repeated_windows(w).alias("n_repeat_words"))).alias("w"),
        F.char_length(F.regexp_replace(text, SPACE_RUN, "")).alias("word_chars"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.char_length(F.regexp_replace(text, "\\P{Lu}+", "")).alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"))
    names = {"n_words": "w.n_words", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_capitals": "n_capitals",
             "n_lines": "l.n",
             "n_dup_lines": "l.dup", "n_repeat_words": "w.n_repeat_words"}
    return counted.select("doc_id", "lang", "source", *(F.col(c).cast("long").alias(name) for name, c in names.items()))


def _distance(measures: list[str]) -> Column:
    """Squared Mahalanobis distance of a row to the ``centre`` of its group, by the ``whiten`` rows of its estimate."""
    off = [F.col(m) - F.col("centre")[i] for i, m in enumerate(measures)]
    parts = [sum((F.col("whiten")[i * (i + 1) // 2 + j] * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(measures))]
    return sum((part * part for part in parts), F.lit(0.0))


def _whitened(covariances: DataFrame, measures: list[str], floors: list[float]) -> DataFrame:
    """Add ``whiten``: the inverse of each covariance's Cholesky factor, row by row.

    ``covariances`` has a column ``c_i_j`` for each pair of measures.  The least
    spread of each measure is added, so every matrix can be inverted.
    """
    df, n = covariances, len(measures)
    for i in range(n):
        for j in range(i + 1):
            rest = F.coalesce(f"c_{i}_{j}", F.lit(0.0)) - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            df = df.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(n):
        for j in range(i, -1, -1):
            above = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            df = df.withColumn(f"w_{i}_{j}", (1.0 if i == j else -above) / F.col(f"l_{i}_{i}"))
    return df.withColumn("whiten", F.array(*(f"w_{i}_{j}" for i in range(n) for j in range(i + 1))))


def _of_group(rows: DataFrame, groups: DataFrame, keys: list[str], few: bool) -> DataFrame:
    """Add to each row what ``groups`` says of its group.

    Rows of a large group stay where they are, as the few groups go to them.  If there are too many groups
    for that, it still holds for the wide ones (``level`` over 0), which have most rows and are few in any corpus.
    """
    if few:
        return rows.join(F.broadcast(groups), keys)
    wide = F.col("level") > 0
    return rows.filter(wide).join(F.broadcast(groups.filter(wide)), keys).unionByName(rows.filter(~wide).join(groups.filter(~wide), keys))


def robust_estimates(vectors: DataFrame, measures: dict[str, float], keys: list[str], few: bool = True, steps: int = 3) -> DataFrame:
    """Centre and covariance of the bulk of every group of ``keys``, as minimum-covariance-determinant estimates.

    The first ones come from medians and absolute deviations.  Then, ``steps`` times,
    the half of the group nearest to the centre gives new ones, which never
    enlarges the determinant.  Groups are summed up by partial aggregates, so
    their size does not matter.  Covariances are scaled so that a group's median distance is
    that of normally distributed data.

    ``measures`` maps column names to the least spread assumed for each.  For ``few`` see :func:`_of_group`.
    Returns the keys, ``n``, ``centre`` and ``c_i_j`` for each pair of measures.
    """
    names, floors = list(measures), list(measures.values())
    n, median = len(names), lambda c: F.percentile_approx(c, F.lit(0.5), F.lit(1000))
    centres = vectors.groupBy(*keys).agg(F.array(*(median(m) for m in names)).alias("centre"))
    spread = _of_group(vectors, centres, keys, few).groupBy(*keys).agg(
        F.first("centre").alias("centre"), *((1.4826 * median(F.abs(F.col(m) - F.col("centre")[i]))).alias(f"mad_{i}") for i, m in enumerate(names)))
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    moments = spread.select(*keys, "centre", *((F.col(f"mad_{i}") ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs))
    columns = [*keys, "centre", *(f"c_{i}_{j}" for i, j in pairs), "whiten"]
    estimate = stored(_whitened(moments, names, floors).select(*columns), "outlier-estimate")

    def placed() -> DataFrame:
        return _of_group(vectors, estimate.select(*keys, "centre", "whiten"), keys, few).select(*keys, *names, _distance(names).alias("distance"))

    for _ in range(steps):
        near = placed().groupBy(*keys).agg(median("distance").alias("half"))
        moments = _of_group(placed(), near, keys, few).filter("distance <= half").groupBy(*keys).agg(
            F.array(*(F.avg(m) for m in names)).alias("centre"), *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs))
        estimate = stored(_whitened(moments, names, floors).select(*columns), "outlier-estimate")
    scale = placed().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.greatest(median("distance") / MEDIAN_SQUARE, F.lit(1.0)).alias("scale"))
    return estimate.join(scale, keys).select(*keys, "n", "centre", *(((F.col(f"c_{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)) * F.col("scale")).alias(f"c_{i}_{j}") for i, j in pairs))


def shrunk(own: DataFrame, wider: DataFrame, keys: list[str], weight: float) -> DataFrame:
    """Draw each group's estimate towards that of the wider group of ``keys``, which counts as ``weight`` documents."""
    values = [c for c in own.columns if c.startswith("c_")]
    share = F.col("n") / (F.col("n") + weight)
    both = own.join(F.broadcast(wider.select(*keys, F.col("centre").alias("wider_centre"), *(F.col(c).alias(f"wider_{c}") for c in values))), keys or F.lit(True))
    return both.select(*(c for c in own.columns if c not in ("centre", *values)),
                       F.zip_with("centre", "wider_centre", lambda a, b: share * a + (1 - share) * b).alias("centre"),
                       *((share * F.col(c) + (1 - share) * F.col(f"wider_{c}")).alias(c) for c in values))


def doubted(own: DataFrame, weight: float = 2.0) -> DataFrame:
    """Widen estimates from very few documents, as if ``weight`` more had been seen whose measures differ by 1, which is about their whole range."""
    share = F.col("n") / (F.col("n") + weight)
    return own.withColumns({c: share * F.col(c) + (1 - share if c.split("_")[1] == c.split("_")[2] else 0.0) for c in own.columns if c.startswith("c_")})


def robust_distances(vectors: DataFrame, measures: dict[str, float], levels: list[list[str]], weight: float = 100.0, most_groups: int = 100_000) -> DataFrame:
    """Add ``distance``: how far a row lies from the bulk of its group, as a squared Mahalanobis distance.

    ``levels`` lists the keys of ever wider groups, each without some of those before; the last may have none, for all rows.
    Their values are texts and not null.  Every group of the first level has an estimate of its own (see
    :func:`robust_estimates`), shrunk towards the next level's by :func:`shrunk`.  So a small group is judged mostly by its wider one, and a large one by itself.
    In a corpus of a handful of documents hardly any is far from the others (see :func:`doubted`).
    Estimates of up to ``most_groups`` groups are sent to all rows.
    """
    keys = levels[0]
    few = vectors.select(*keys).distinct().count() <= most_groups
    groups = [F.struct(F.lit(i).alias("level"), *((F.col(c) if c in level else F.lit("")).alias(c) for c in keys)) for i, level in enumerate(levels)]
    members = vectors.select(*measures, F.explode(F.array(*groups)).alias("of")).select("of.*", *measures)
    own = stored(robust_estimates(members, measures, ["level", *keys], few), "outlier-estimate")
    estimate = None
    for i, level in reversed([*enumerate(levels)]):
        at = own.filter(F.col("level") == i).drop("level", *(c for c in keys if c not in level))
        estimate = doubted(at) if estimate is None else shrunk(at, estimate, levels[i + 1], weight)
    # The least spreads are part of the estimates already.
    whiten = stored(_whitened(estimate, list(measures), [0.0] * len(measures)).select(*keys, "centre", "whiten"), "outlier-estimate")
    return vectors.join(F.broadcast(whiten) if few else whiten, keys).withColumn("distance", _distance(list(measures))).drop("centre", "whiten")


def quality_verdicts(documents: DataFrame, cutoff: float = 31.0) -> DataFrame:
    """Judge every document by plain limits and by its distance from its language and source.

    A document fails the limits (``base_failed``) with fewer than 20 words, or if
    over 30 % of its words lie in repeated eight-word windows.  Of the others, it is
    rejected if its ``distance`` (see :func:`robust_distances`) is over ``cutoff``, which
    one normally distributed document in 100,000 exceeds.
    Those that pass the limits form the groups: a language's sources, drawn towards the language, and that towards the corpus.

    Returns one row per input row: ``doc_id``, the statistics, ``base_failed``,
    ``distance`` (null if the limits failed) and ``kept``.  Null texts have no words and fail.  A null language or
    source is a group value of its own.  Each row has its own verdict, also where ids are null or repeated.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = stored(text_statistics(documents).select(
        "*", failed.alias("base_failed"), F.coalesce("lang", F.lit("")).alias("group_lang"), F.coalesce("source", F.lit("")).alias("group_source")), "text-statistics")
    vectors = judged.filter(~F.col("base_failed")).select("*", *(F.expr(sql).alias(name) for name, (sql, _) in MEASURES.items()))
    far = robust_distances(vectors, {name: floor for name, (_, floor) in MEASURES.items()}, [["group_lang", "group_source"], ["group_lang"], []])
    return (far.unionByName(judged.filter("base_failed"), allowMissingColumns=True)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(False))).alias("kept"), "distance", "n_capitals", "n_lines"))
