"""Declared schemas of the input tables and readers that enforce them.

Every job reads its inputs through :func:`read_table`, which applies the
declared schema at the Parquet scan.  Declaring the schema (instead of
inferring it) keeps column pruning and predicate pushdown intact and makes a
missing column or a changed type fail at read time instead of deep inside a
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_BIN = T.BinaryType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


FIELD = T.StructType([
    _f("field_id", _S), _f("name", _S), _f("alias", _S), _f("type_name", _S),
    _f("str_length", _I), _f("sort", _I), _f("exposed", _B),
])

STYLE_ASSET = T.StructType([
    _f("file_name", _S), _f("file_content", _BIN), _f("is_for_server", _B),
])

LINK = T.StructType([_f("dsv_id", _S), _f("relation_type", _S)])

GRANT = T.StructType([_f("product_id", _S), _f("level", _S)])

ATTRIBUTE = T.StructType([_f("name", _S), _f("value", _S)])

SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        _f("dp_id", _S, False), _f("dtype", _S), _f("identifier", _S), _f("title", _S),
        _f("description", _S), _f("pub_scope", _S), _f("transparency", _I),
        _f("custom_legend", _BIN), _f("db_service_url", _S), _f("schema_name", _S),
        _f("table_name", _S), _f("id_field_name", _S), _f("geo_field_name", _S),
        _f("geo_type", _S), _f("geo_epsg_code", _I), _f("row_filter_view_name", _S),
        _f("search_type", _S), _f("search_facet", _S), _f("search_filter_word", _S),
        _f("service_download", _B), _f("style_server", _S), _f("style_desktop", _S),
        _f("form_json", _S), _f("raster_path", _S), _f("ext_service_url", _S),
        _f("ext_identifier", _S), _f("feature_info_format", _S), _f("background", _B),
        _f("fields", T.ArrayType(FIELD)), _f("style_assets", T.ArrayType(STYLE_ASSET)),
        _f("updated_at", _TS),
    ]),
    "product_edges": T.StructType([
        _f("parent_id", _S, False), _f("child_id", _S), _f("edge_kind", _S),
        _f("sort", _I), _f("visible", _B),
    ]),
    "dependencies": T.StructType([
        _f("dep_id", _S, False), _f("dtype", _S), _f("name", _S), _f("map_id", _S),
        _f("notify_layers", _S), _f("locator_layers", _S), _f("sql_query", _S),
        _f("py_module_name", _S), _f("display_template", _S),
        _f("links", T.ArrayType(LINK)),
    ]),
    "dataset_features": T.StructType([
        _f("feature_id", _L, False), _f("db_service_url", _S), _f("schema_name", _S), _f("table_name", _S),
        _f("filter_views", T.ArrayType(_S)), _f("geometrie_wkt", _S), _f("attrs", T.ArrayType(ATTRIBUTE)),
    ]),
    "principals": T.StructType([
        _f("principal_id", _S, False), _f("kind", _S), _f("name", _S),
        _f("group_ids", T.ArrayType(_S)), _f("role_ids", T.ArrayType(_S)),
        _f("grants", T.ArrayType(GRANT)),
    ]),
    "parcels": T.StructType([
        _f("egrid", _S, False), _f("nummer", _S), _f("art_txt", _S),
        _f("flaechenmass", _L), _f("bfs_nr", _I), _f("nbident", _S),
        _f("geometrie_wkt", _S), _f("srid", _I), _f("imported_at", _TS),
    ]),
    "land_cover": T.StructType([
        _f("lc_id", _L, False), _f("art_txt", _S), _f("geometrie_wkt", _S),
    ]),
    "place_names": T.StructType([
        _f("pn_id", _L, False), _f("flurname", _S), _f("geometrie_wkt", _S),
    ]),
    "addresses": T.StructType([
        _f("addr_id", _L, False), _f("strassenname", _S), _f("hausnummer", _S),
        _f("plz", _I), _f("ortschaft", _S), _f("lage_x", _D), _f("lage_y", _D),
    ]),
    "terrain_cells": T.StructType([
        _f("cell_id", _L, False), _f("col", _I), _f("row", _I), _f("height", _D),
    ]),
    "municipalities": T.StructType([
        _f("bfs_nr", _I, False), _f("gemeindename", _S), _f("geometrie_wkt", _S),
        _f("firma", _S), _f("firma_zusatz", _S), _f("strasse", _S),
        _f("hausnummer", _S), _f("plz", _I), _f("ortschaft", _S),
    ]),
    "registry_districts": T.StructType([
        _f("nbident", _S, False), _f("aname", _S), _f("amtschreiberei", _S),
        _f("amt", _S), _f("strasse", _S), _f("hausnummer", _S), _f("plz", _I),
        _f("ortschaft", _S),
    ]),
    "request_log": T.StructType([
        _f("req_id", _L, False), _f("ts", _TS), _f("received_at", _TS),
        _f("user_name", _S), _f("client", _S), _f("action", _S),
        _f("layers", T.ArrayType(_S)), _f("opacities", T.ArrayType(_I)),
        _f("x", _D), _f("y", _D), _f("resolution", _D), _f("payload", _S),
        _f("status", _I),
    ]),
}

CATALOG_TABLES = ("products", "product_edges", "dependencies", "principals")


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or has another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    """Fail when ``df`` lacks a declared column of ``name`` or stores it with another type."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        sa = {f.name: f.dataType for f in a.fields}
        return all(f.name in sa and _same_type(sa[f.name], f.dataType) for f in b.fields)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(b, T.TimestampType):
        return True
    return a == b


def read_table(spark: SparkSession, base: str, name: str, verify: bool = False) -> DataFrame:
    """Read table ``name`` below ``base`` with its declared schema.

    With ``verify`` the stored footer schema is compared with the declared one
    first (a metadata-only read).  The declared schema is always applied to the
    scan, so only declared columns are ever read.
    """
    path = table_path(base, name)
    if verify:
        check_schema(spark.read.parquet(path), name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessor for the tables below one folder: ``Tables(spark, base).parcels``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
