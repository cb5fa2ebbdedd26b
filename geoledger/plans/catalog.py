"""Derived catalog relations and per-view transforms.

The catalog arrives as one wide ``products`` row per publishable product (all
subtypes), an edge table for containment, dependencies and principals.  The
relations here are the building blocks that the publishing jobs share:
liveness, publication through parents, descriptions, attribute lists,
datasources, field types and style assets.

Per-view lists (fields, style assets) are nested arrays on the product row, so
they are sorted and filtered with higher-order functions on that row; no
explode and no shuffle is needed for them.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.text import mime_base64, sorted_values
from geoledger.operators.closure import reachable
from geoledger.session import stored

DATASETVIEW = "datasetview"
RASTERVIEW = "rasterview"
EXTWMS = "extwms"
FACADE = "facadelayer"
LAYERGROUP = "layergroup"
MAP = "map"
_PUBLISHED: WeakKeyDictionary[DataFrame, WeakKeyDictionary[DataFrame, DataFrame]] = WeakKeyDictionary()

PRODUCT_DTYPES = (DATASETVIEW, RASTERVIEW, EXTWMS, FACADE, LAYERGROUP, MAP)

SEARCH_IF_LOADED = "2_if_loaded"
SEARCH_ALWAYS = "3_always"

# Source attribute type -> published type and constraints (as JSON text).
# Types not listed (and NULL) publish as text without constraints.
FIELD_TYPE_MAP = [
    ("bool", "boolean", None),
    ("yes_or_no", "boolean", None),
    ("int2", "smallint", '{"min": -32768, "max": 32767}'),
    ("int4", "integer", '{"min": -2147483648, "max": 2147483647}'),
    ("cardinal_number", "integer", '{"min": -2147483648, "max": 2147483647}'),
    ("int8", "bigint", None),
    ("oid", "bigint", '{"min": -9007199254740991, "max": 9007199254740991}'),
    ("float4", "real", '{"pattern": "[0-9]+([\\\\.,][0-9]+)?"}'),
    ("float8", "double precision", '{"pattern": "[0-9]+([\\\\.,][0-9]+)?"}'),
    ("numeric", "numeric", '{"numeric_precision": 40, "numeric_scale": 20}'),
    ("char", "character", None),
    ("text", "text", None),
    ("character_data", "text", None),
    ("varchar", "character varying", "maxlength"),
    ("date", "date", None),
    ("time", "time", None),
    ("timestamp", "timestamp without time zone", None),
    ("timestamptz", "timestamp with time zone", None),
    ("uuid", "uuid", None),
    ("json", "json", None),
    ("jsonb", "jsonb", None),
]
DEFAULT_FIELD_TYPE = "text"


def is_live(pub_scope: Column) -> Column:
    """Not deleted: a scope is set and it is not the delete marker."""
    return F.coalesce(pub_scope != "deleted", F.lit(False))


def _geo_complete(p=None) -> Column:
    c = (lambda n: F.col(n)) if p is None else (lambda n: p[n])
    return c("geo_field_name").isNotNull() & c("geo_type").isNotNull() & c("geo_epsg_code").isNotNull()


def field_type(f: Column) -> Column:
    """Published data type of a field struct by the source type map."""
    expr = None
    for src, dst, _ in FIELD_TYPE_MAP:
        expr = (F.when(f["type_name"] == src, F.lit(dst)) if expr is None
                else expr.when(f["type_name"] == src, F.lit(dst)))
    return expr.otherwise(F.lit(DEFAULT_FIELD_TYPE))


def field_constraints(f: Column) -> Column:
    """Constraints of a field as JSON text, NULL when the type has none."""
    expr = None
    for src, _, cons in FIELD_TYPE_MAP:
        if cons is None:
            continue
        if cons == "maxlength":
            val = F.when(f["str_length"].isNotNull(),
                         F.to_json(F.struct(f["str_length"].alias("maxlength"))))
        else:
            val = F.lit(cons)
        expr = (F.when(f["type_name"] == src, val) if expr is None
                else expr.when(f["type_name"] == src, val))
    return expr


def field_defaulted(f: Column) -> Column:
    known = [src for src, _, _ in FIELD_TYPE_MAP]
    return F.coalesce(~f["type_name"].isin(known), F.lit(True))


def exposed_fields_sorted(fields: Column) -> Column:
    """Exposed field structs ordered by sort (NULL last), name, field_id."""
    exp = F.filter(fields, lambda f: F.coalesce(f["exposed"], F.lit(False)))
    return sorted_values(exp, [(lambda f: f["sort"], True), (lambda f: f["name"], False),
                               (lambda f: f["field_id"], False)], lambda f: f)


# ------------------------------------------------------------------ relations


def live_products(products: DataFrame) -> DataFrame:
    """Products that are not deleted, with display title and load-time search term."""
    p = products.filter(is_live(F.col("pub_scope")))
    term = F.when((F.col("dtype") == DATASETVIEW) & (F.col("search_type") == SEARCH_IF_LOADED),
                  F.array(F.coalesce(F.col("search_facet"), F.col("identifier"))))
    return p.select("dp_id", "identifier", F.coalesce("title", "identifier").alias("title"),
                    "description", term.alias("searchterm"))


def published_products(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Products published at root scope, or live descendants of them, at any depth, through live parents.

    Written to the shared folder, and remembered while the caller holds both tables: one rollout asks for it many times.
    """
    known = _PUBLISHED.setdefault(products, WeakKeyDictionary())
    if edges not in known:
        known[edges] = stored(_published(products, edges), "published-products")
    return known[edges]


def _published(products: DataFrame, edges: DataFrame) -> DataFrame:
    live = products.filter(F.col("pub_scope").isin("root", "child")).select(
        "dp_id", "identifier", F.coalesce("title", "identifier").alias("title_ident"),
        (F.col("pub_scope") == "root").alias("root_published"))
    live_links = (edges.select(F.col("parent_id").alias("node"), F.col("child_id").alias("next_node"))
                  .join(live.select(F.col("dp_id").alias("next_node")), "next_node", "left_semi").distinct())
    found = reachable(live.filter("root_published").select(F.col("dp_id").alias("node")), live_links)
    return live.join(found.withColumnRenamed("node", "dp_id"), "dp_id", "left_semi")


def product_descriptions(products: DataFrame) -> DataFrame:
    return products.select("dp_id", F.col("description").alias("descr"))


def view_attributes(products: DataFrame) -> DataFrame:
    """Exposed attribute names and name-alias pairs per dataset view, in display order."""
    v = products.filter(F.col("dtype") == DATASETVIEW)
    exp = exposed_fields_sorted(F.coalesce(F.col("fields"), F.array()))
    names = F.transform(exp, lambda f: f["name"])
    return v.select(
        "dp_id",
        F.when(_geo_complete(), F.concat(names, F.array(F.lit("geometry")))).otherwise(names)
        .alias("attr_names"),
        F.transform(exp, lambda f: F.struct(f["name"].alias("name"), f["alias"].alias("alias")))
        .alias("attr_props"))


def geo_table_views(products: DataFrame) -> DataFrame:
    return products.filter((F.col("dtype") == DATASETVIEW) & _geo_complete()).select("dp_id")


def table_datasources(products: DataFrame) -> DataFrame:
    """Database source of every dataset view with complete database and geometry settings."""
    complete = (F.col("db_service_url").isNotNull() & F.col("schema_name").isNotNull()
                & F.col("table_name").isNotNull() & _geo_complete())
    v = products.filter((F.col("dtype") == DATASETVIEW) & complete)
    return v.select(
        "dp_id", F.col("db_service_url").alias("dbconnection"),
        F.concat(F.col("schema_name"), F.lit("."),
                 F.coalesce("row_filter_view_name", "table_name")).alias("data_set_name"),
        F.col("id_field_name").alias("primary_key"), F.col("geo_field_name").alias("geometry_field"),
        F.col("geo_type").alias("geometry_type"), F.col("geo_epsg_code").alias("srid"))


def raster_datasources(products: DataFrame, base_dir: str = "/geodata") -> DataFrame:
    """File path (base folder + '/' + stored path) and reference system of each raster view."""
    r = products.filter((F.col("dtype") == RASTERVIEW) & F.col("raster_path").isNotNull())
    return r.select("dp_id", F.concat(F.lit(base_dir + "/"), F.col("raster_path")).alias("datasource"),
                    F.lit(2056).alias("srid"))


def field_types(products: DataFrame) -> DataFrame:
    """Published type, constraints and type flags of every dataset-view field."""
    f = (products.filter(F.col("dtype") == DATASETVIEW)
         .select("dp_id", F.explode("fields").alias("f")))
    return f.select("dp_id", F.col("f.field_id").alias("field_id"), F.col("f.name").alias("name"),
                    field_type(F.col("f")).alias("data_type"),
                    field_constraints(F.col("f")).alias("constraints"),
                    F.col("f.type_name").isNull().alias("missing"),
                    field_defaulted(F.col("f")).alias("defaulted"))


def published_fields(fields: Column) -> Column:
    """Exposed fields in order as ``struct<name, data_type, constraints>``."""
    return F.transform(
        exposed_fields_sorted(F.coalesce(fields, F.array())),
        lambda f: F.struct(f["name"].alias("name"), field_type(f).alias("data_type"),
                           field_constraints(f).alias("constraints")))


def view_field_rollup(products: DataFrame) -> DataFrame:
    """Published field list over exposed fields, with missing and unrecognised type counts."""
    v = products.filter(F.col("dtype") == DATASETVIEW)
    exp = F.filter(F.coalesce(F.col("fields"), F.array()),
                   lambda f: F.coalesce(f["exposed"], F.lit(False)))
    return v.select(
        "dp_id", published_fields(F.col("fields")).alias("fields"),
        F.size(F.filter(exp, lambda f: f["type_name"].isNull())).cast("long").alias("missing_count"),
        F.size(F.filter(exp, field_defaulted)).cast("long").alias("defaulted_count"))


def search_term_rollup(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Terms each single actor offers: a load-time searchable view gives its facet to itself
    and to every facade containing it (once per facade edge row)."""
    src = products.filter((F.col("dtype") == DATASETVIEW) & (F.col("search_type") == SEARCH_IF_LOADED)) \
        .select(F.col("dp_id").alias("src_id"), F.coalesce("search_facet", "identifier").alias("term"))
    own = src.select(F.col("src_id").alias("sa_id"), "term")
    via = (edges.filter(F.col("edge_kind") == "facade")
           .join(src, F.col("child_id") == F.col("src_id"))
           .select(F.col("parent_id").alias("sa_id"), "term"))
    return own.unionByName(via).groupBy("sa_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))


def chosen_style_assets(p=None) -> Column:
    """Style assets for the style a view uses: server assets without a desktop style, else desktop ones."""
    col = (lambda n: F.col(n)) if p is None else (lambda n: p[n])
    chosen = F.filter(F.coalesce(col("style_assets"), F.array()),
                      lambda a: a["is_for_server"] == col("style_desktop").isNull())
    return F.sort_array(F.transform(
        chosen, lambda a: F.struct(a["file_name"].alias("path"),
                                   mime_base64(a["file_content"]).alias("base64"))))


def style_assets(products: DataFrame) -> DataFrame:
    v = products.filter(F.col("dtype") == DATASETVIEW).select("dp_id", chosen_style_assets().alias("assets"))
    return v.filter(F.size("assets") > 0)
