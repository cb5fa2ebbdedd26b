"""Document sinks: service sections, environment placeholders and rollout folders.

A service configuration is a set of named sections, each a list of JSON
documents.  Sections are written as JSON-lines text partitioned by
``service`` and ``section`` so that each service's files can be picked up on
their own; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoledger.sources.sinks import write_partitioned

# Placeholder values per environment.  These are example values of this
# library's own; a deployment passes its own mapping.
DEFAULT_ENVIRONMENTS = {
    "test": {"WMS_SERVICE_URL": "https://geo-t.example.invalid/wms",
             "CCC_BASE_URL": "https://geo-t.example.invalid",
             "WMTS_URL": "https://geo-t.example.invalid"},
    "integration": {"WMS_SERVICE_URL": "https://geo-i.example.invalid/wms",
                    "CCC_BASE_URL": "https://geo-i.example.invalid",
                    "WMTS_URL": "https://geo-i.example.invalid"},
    "production": {"WMS_SERVICE_URL": "https://geo.example.invalid/wms",
                   "CCC_BASE_URL": "https://geo.example.invalid",
                   "WMTS_URL": "https://geo.example.invalid"},
}

PLACEHOLDER = r"\$\$([A-Za-z0-9_]+)\$\$"
OPEN_PLACEHOLDER = r"\$\$([A-Za-z0-9_]+)(?!\$\$|[A-Za-z0-9_])"


def section(df: DataFrame, service: str, name: str, key: Column, doc: Column) -> DataFrame:
    """Rows of one section: (service, section, key, json)."""
    return df.select(F.lit(service).alias("service"), F.lit(name).alias("section"),
                     key.cast("string").alias("key"), doc.alias("json"))


def struct_docs(df: DataFrame) -> Column:
    """JSON of all columns of ``df`` as one object per row (NULLs omitted)."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "true"})


def document_sections(sections: list[DataFrame]) -> DataFrame:
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def write_sections(docs: DataFrame, path: str, extra_partitions=()) -> None:
    """Write sections as JSON lines below ``path/<partitions>/service=/section=``."""
    write_partitioned(docs, path, [*extra_partitions, "service", "section"], "key", form="json")


def read_sections(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Sections as :func:`write_sections` wrote them; ``schema`` is that of the documents."""
    return spark.read.schema(schema).json(path)


def _json_string_body(v: Column) -> Column:
    """A value escaped for use inside a JSON string (quotes and backslashes escaped)."""
    s = F.to_json(F.array(v))
    return s.substr(F.lit(3), F.length(s) - 4)


def environment_variants(docs: DataFrame, environments: dict | None = None) -> DataFrame:
    """Fill ``$$NAME$$`` placeholders in every document for every environment.

    Returns (env, service, section, key, json, unresolved): ``unresolved``
    lists placeholder names left in the text, including an opening ``$$NAME``
    whose closing marker is missing.  The environments are a small fixed
    mapping, expanded per row from literals rather than joined.
    """
    environments = environments or DEFAULT_ENVIRONMENTS
    envs = F.array(*[
        F.struct(F.lit(env).alias("env"),
                 F.map_from_arrays(F.array(*[F.lit(k) for k in vals]),
                                   F.array(*[F.lit(v) for v in vals.values()])).alias("vals"))
        for env, vals in environments.items()])
    e = docs.select("*", F.explode(envs).alias("e"))
    filled = F.aggregate(
        F.map_entries(F.col("e.vals")), F.col("json"),
        lambda acc, kv: F.replace(acc, F.concat(F.lit("$$"), kv["key"], F.lit("$$")), _json_string_body(kv["value"])))
    e = e.withColumn("filled", filled)
    closed = F.regexp_extract_all("filled", F.lit(PLACEHOLDER), 1)
    opened = F.regexp_extract_all(F.regexp_replace("filled", PLACEHOLDER, ""), F.lit(OPEN_PLACEHOLDER), 1)
    return e.select(F.col("e.env").alias("env"), "service", "section", "key", F.col("filled").alias("json"),
                    F.array_distinct(F.concat(closed, opened)).alias("unresolved"))
