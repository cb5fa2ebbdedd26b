"""Web viewer configuration: themes, sublayers, edit forms, search facets, reports, client integrations."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from geoledger.functions.text import opacity_255, strict_json
from geoledger.plans import access as A
from geoledger.plans import catalog as K
from geoledger.session import ship_with_tasks

# The two map facets every search offers: (name, filter word, active by default).
FIXED_FACETS = [("foreground", "Karte", True), ("background", "Hintergrundkarte", False)]

DEFAULT_CCC_SERVER = "$$CCC_BASE_URL$$/ccc-service"

# The whole Swiss national grid: the bounding box of layers and themes unless the caller names another.
DEFAULT_BBOX = (2480000.0, 1070000.0, 2840000.0, 1300000.0)

# Source type -> edit-form input type; everything else is text.
EDIT_FORM_TYPES = [("date", "date"), ("bool", "boolean"), ("int2", "number"), ("int4", "number"),
                   ("int8", "number")]


def _live(products: DataFrame) -> DataFrame:
    return products.filter(K.is_live(F.col("pub_scope")))


def search_facets(products: DataFrame) -> DataFrame:
    """The two map facets plus one per live searchable dataset view."""
    spark = products.sparkSession
    fixed = spark.createDataFrame(FIXED_FACETS, "name string, filter_word string, is_default boolean")
    views = (_live(products).filter((F.col("dtype") == K.DATASETVIEW)
                                    & F.col("search_type").isin(K.SEARCH_IF_LOADED, K.SEARCH_ALWAYS))
             .select(F.coalesce("search_facet", "identifier").alias("name"),
                     F.col("search_filter_word").alias("filter_word"),
                     (F.col("search_type") == K.SEARCH_ALWAYS).alias("is_default")))
    return fixed.unionByName(views)


def report_templates(dependencies: DataFrame) -> DataFrame:
    """Report template stem (name up to the first dot) and its master file path."""
    r = dependencies.filter(F.col("dtype") == "report")
    stem = F.split_part(F.col("name"), F.lit("."), F.lit(1))
    return r.select("dep_id", stem.alias("template"),
                    F.concat(F.coalesce(stem, F.lit("")), F.lit("/master")).alias("report_filename"))


def edit_form_type(type_name):
    expr = None
    for src, dst in EDIT_FORM_TYPES:
        expr = F.when(type_name == src, F.lit(dst)) if expr is None else expr.when(type_name == src, F.lit(dst))
    return expr.otherwise(F.lit("text"))


def edit_form_fields(products: DataFrame) -> DataFrame:
    """Exposed fields of each dataset view as edit-form entries (id, label, input type)."""
    v = products.filter(F.col("dtype") == K.DATASETVIEW)
    exp = K.exposed_fields_sorted(F.coalesce(F.col("fields"), F.array()))
    out = v.select("dp_id", F.transform(exp, lambda f: F.struct(
        f["name"].alias("id"), F.coalesce(f["alias"], f["name"]).alias("name"),
        edit_form_type(f["type_name"]).alias("type"))).alias("fields"))
    return out.filter(F.size("fields") > 0)


def edit_config(products: DataFrame, principals: DataFrame, form_root: str = ":/forms/autogen") -> DataFrame:
    """Edit configuration of live, writable dataset views with an exposed field, by layer identifier.

    Fields come from the stored form definition when it has a ``fields`` list,
    otherwise from the exposed fields.  The geometry type is title-cased and
    the form path is built from the identifier.
    """
    w = A.writable_datasets(principals, products)
    form = edit_form_fields(products)
    v = (_live(products).filter(F.col("dtype") == K.DATASETVIEW)
         .select("dp_id", "identifier", "title", "geo_type", "form_json")
         .join(w, "dp_id").join(form, "dp_id"))
    stored = F.when(_has_fields_array("form_json"), F.get_json_object("form_json", "$.fields"))
    cfg = F.struct(
        F.col("identifier").alias("editDataset"), F.coalesce("title", "identifier").alias("layerName"),
        F.coalesce(stored, F.to_json("fields")).alias("fields_json"),
        F.initcap(F.lower("geo_type")).alias("geomType"),
        F.concat(F.lit(form_root + "/"), F.col("identifier"), F.lit(".ui")).alias("form"),
        F.struct(F.col("creatable"), F.col("updatable"), F.col("deletable")).alias("permissions"))
    return v.select("dp_id", "identifier", _edit_json(cfg).alias("config"))


def _has_fields_array(col: str):
    """True when the stored form definition parses and has a ``fields`` array."""
    v = strict_json(F.col(col))
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$.fields", "variant")).startswith("ARRAY"),
                      F.lit(False))


def _edit_json(c):
    """Serialise an edit config keeping NULL values, with the fields list embedded as stored JSON."""
    def val(x):
        # to_json of {"v": x} is '{"v":<x>}'; strip the wrapper to get <x> alone.
        s = F.to_json(F.struct(x.alias("v")))
        return F.when(x.isNull(), F.lit("null")).otherwise(s.substr(F.lit(6), F.length(s) - 6))

    return F.concat(
        F.lit('{"editDataset":'), val(c["editDataset"]),
        F.lit(',"layerName":'), val(c["layerName"]),
        F.lit(',"fields":'), F.coalesce(c["fields_json"], F.lit("null")),
        F.lit(',"geomType":'), val(c["geomType"]),
        F.lit(',"form":'), val(c["form"]),
        F.lit(',"permissions":'), F.to_json(c["permissions"]),
        F.lit("}"))


def map_sublayers(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Per layer group or map, its live members in order as viewer sublayers, and the drawing order.

    Members are ordered by edge sort (NULL last), then identifier.  Each
    carries name, title, abstract, visibility, queryable, opacity, bbox and
    search terms (``[]`` when none).
    """
    live = K.live_products(products).join(
        products.select("dp_id", "transparency"), "dp_id")
    members = (edges.filter(F.col("edge_kind") == "list")
               .join(live.withColumnRenamed("dp_id", "child_id"), "child_id"))
    layer = F.struct(
        F.col("identifier").alias("name"), F.col("title").alias("title"),
        F.col("description").alias("abstract"), F.coalesce("visible", F.lit(False)).alias("visibility"),
        F.lit(True).alias("queryable"),
        opacity_255(F.coalesce("transparency", F.lit(0))).alias("opacity"),
        F.array(*(F.lit(v) for v in DEFAULT_BBOX)).alias("bbox"),
        F.coalesce("searchterm", F.array().cast("array<string>")).alias("searchterms"))
    g = members.groupBy("parent_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("sort").isNull().alias("n"), "sort", "identifier", "child_id", layer.alias("layer")))).alias("s"))
    return g.select(F.col("parent_id").alias("list_id"),
                    F.transform("s", lambda x: x["layer"]).alias("sublayers"),
                    F.transform("s", lambda x: x["identifier"]).alias("drawing_order"))


def map_themes(products: DataFrame, edges: DataFrame, principals: DataFrame,
               settings: dict | None = None, startup_tasks: dict | None = None) -> DataFrame:
    """Viewer theme documents: an empty default theme plus each live foreground map with members.

    Every theme is merged with the shared ``settings`` (a JSON-able dict) and
    the edit configuration of the writable layers it contains.
    ``startup_tasks`` maps a map identifier to an extra ``config`` object.
    """
    settings = settings or {"mapCrs": "EPSG:2056", "searchProviders": ["coordinates", "solr"],
                            "backgroundLayers": [], "defaultScales": [], "bbox": {
                                "crs": "EPSG:2056", "bounds": list(DEFAULT_BBOX)}}
    shared = json.dumps(settings, sort_keys=True)[1:-1]
    spark = products.sparkSession
    subs = map_sublayers(products, edges)
    maps = (K.live_products(products).join(
        products.filter((F.col("dtype") == K.MAP) & ~F.coalesce("background", F.lit(False)))
        .select("dp_id"), "dp_id").join(subs, F.col("dp_id") == F.col("list_id")))
    edits = edit_config(products, principals)
    member_edits = (maps.select("dp_id", F.explode("drawing_order").alias("identifier")).distinct()
                    .join(edits.select("identifier", "config"), "identifier")
                    .groupBy("dp_id").agg(F.sort_array(F.collect_list(F.struct("identifier", "config"))).alias("e")))
    m = maps.join(member_edits, "dp_id", "left")
    edit_obj = F.concat(F.lit("{"), F.coalesce(F.array_join(F.transform(
        F.coalesce("e", F.array()), lambda x: F.concat(F.to_json(F.array(x["identifier"])).substr(F.lit(2), F.length(F.to_json(F.array(x["identifier"]))) - 2),
                                                       F.lit(":"), x["config"])), ","), F.lit("")), F.lit("}"))
    tasks = spark.createDataFrame(list((startup_tasks or {}).items()) or [("", "")],
                                  "identifier string, config string").filter(F.col("identifier") != "")
    m = m.join(F.broadcast(tasks), "identifier", "left")
    body = F.to_json(F.struct(F.col("identifier").alias("id"), F.col("identifier").alias("name"),
                              F.col("title").alias("title"), F.col("sublayers").alias("sublayers"),
                              F.col("drawing_order").alias("drawingOrder")))
    doc = F.concat(body.substr(F.lit(1), F.length(body) - 1),
                   F.when(F.col("config").isNotNull(), F.concat(F.lit(',"config":'), F.col("config")))
                   .otherwise(F.lit("")),
                   F.lit("," + shared + ',"editConfig":'), edit_obj, F.lit("}"))
    themes = m.select("identifier", doc.alias("doc"))
    default = spark.createDataFrame(
        [("default", '{"id":"default","name":"default","title":"","sublayers":[],"drawingOrder":[],'
          + shared + ',"editConfig":{}}')], "identifier string, doc string")
    return default.unionByName(themes)


def _parsed(text: str | None):
    """The JSON value of ``text``, or None.  Of a repeated key the last value counts; ``NaN`` and the like are no JSON."""
    def refuse(name: str):
        raise ValueError(name)

    try:
        return None if text is None else json.loads(text, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None


def _written(value) -> str:
    """JSON text of ``value``; half of a surrogate pair, which UTF-8 cannot hold, is escaped."""
    text = json.dumps(value, ensure_ascii=False)
    return json.dumps(value) if any("\ud800" <= c <= "\udfff" for c in text) else text


@pandas_udf(T.StringType())
def _merge_json_object(text: pd.Series, ident: pd.Series, title: pd.Series, map_name: pd.Series,
                       server: pd.Series) -> pd.Series:
    """Overwrite fixed keys of stored JSON objects."""
    fixed = [{"id": i, "title": t, "map": m, "cccServer": s} for i, t, m, s in zip(ident, title, map_name, server)]
    return pd.Series([_written(own | new) if isinstance(own := _parsed(t), dict) else None for t, new in zip(text, fixed)], dtype=object)


@pandas_udf(T.ArrayType(T.StringType()))
def _json_elements(text: pd.Series) -> pd.Series:
    """The elements of stored JSON arrays as JSON texts, NULL for anything else."""
    return pd.Series([[_written(x) for x in own] if isinstance(own := _parsed(t), list) else None for t in text], dtype=object)


def _integrations_on_live_maps(dependencies: DataFrame, products: DataFrame) -> DataFrame:
    maps = _live(products).select(F.col("dp_id").alias("map_id"), F.col("identifier").alias("map_identifier"))
    return dependencies.filter(F.col("dtype") == "ccc").join(maps, "map_id")


def client_integration_rows(dependencies: DataFrame, products: DataFrame,
                            server_url: str = DEFAULT_CCC_SERVER) -> DataFrame:
    """All integrations on live maps with their merged config, NULL where the stored JSON is bad."""
    ship_with_tasks(sys.modules[__name__])
    d = _integrations_on_live_maps(dependencies, products)
    return d.select("dep_id", "notify_layers", _merge_json_object(
        F.col("notify_layers"), F.col("name"), F.col("name"), F.col("map_identifier"),
        F.lit(server_url)).alias("config"))


def client_integrations(dependencies: DataFrame, products: DataFrame,
                        server_url: str = DEFAULT_CCC_SERVER) -> DataFrame:
    """Configuration object of each client integration on a live map, with fixed keys overwritten."""
    return client_integration_rows(dependencies, products, server_url).filter(
        F.col("config").isNotNull()).select("dep_id", "config")


def client_integration_rejects(dependencies: DataFrame, products: DataFrame) -> DataFrame:
    """Integrations on live maps left out because their stored JSON is not an object."""
    return client_integration_rows(dependencies, products).filter(F.col("config").isNull()).select(
        "dep_id", F.col("notify_layers").alias("stored_text"))


def locator_filters(dependencies: DataFrame, products: DataFrame) -> DataFrame:
    """One row per element of each live integration's locator array, as JSON text."""
    ship_with_tasks(sys.modules[__name__])
    d = _integrations_on_live_maps(dependencies, products).withColumn("elements", _json_elements("locator_layers"))
    return d.select("dep_id", F.posexplode("elements").alias("pos", "filter")).withColumn("pos", F.col("pos").cast("int"))
