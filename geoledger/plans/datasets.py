"""Feature rows of the catalog's dataset views: typed scans and validation against the published fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.text import strict_json
from geoledger.plans import catalog as K

CONSTRAINTS = "min double, max double, maxlength int, pattern string, numeric_precision int, numeric_scale int"
TIME = r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?$"
UUID = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"


def has_type(value: Column, data_type: Column) -> Column:
    """True when the text ``value`` reads as a value of the published ``data_type``.

    Whole numbers of any size have an integer type; their range is a constraint of its own.
    """
    whole, number = value.try_cast("decimal(38,0)").isNotNull() & ~value.contains("."), value.try_cast("double").isNotNull()
    return (F.when(data_type.isin("smallint", "integer", "bigint"), whole)
            .when(data_type.isin("real", "double precision", "numeric"), number)
            .when(data_type == "boolean", value.try_cast("boolean").isNotNull())
            .when(data_type == "date", value.try_cast("date").isNotNull())
            .when(data_type == "time", value.rlike(TIME))
            .when(data_type == "timestamp without time zone", value.try_cast("timestamp_ntz").isNotNull())
            .when(data_type == "timestamp with time zone", value.try_cast("timestamp").isNotNull())
            .when(data_type == "uuid", value.rlike(UUID))
            .when(data_type.isin("json", "jsonb"), strict_json(value).isNotNull())
            .otherwise(True))


def view_rows(products: DataFrame, features: DataFrame) -> DataFrame:
    """Every feature row of every dataset view, with the view's published ``fields``.

    A view with a row filter shows the rows that list this filter; the others show
    their whole table.  Views are catalog rows, so the join's large side is the feature
    table alone, and Spark may split a table that holds many of its rows.
    """
    views = (products.filter(F.col("dtype") == K.DATASETVIEW)
             .select("dp_id", "db_service_url", "schema_name", "table_name", "row_filter_view_name",
                     F.col("geo_field_name").isNotNull().alias("has_geometry"),
                     F.transform(K.published_fields(F.col("fields")), lambda f: F.struct(
                         f["name"].alias("name"), f["data_type"].alias("data_type"),
                         F.from_json(f["constraints"], CONSTRAINTS).alias("limits"))).alias("fields")).distinct())
    shown = F.col("row_filter_view_name").isNull() | F.coalesce(F.expr("array_contains(filter_views, row_filter_view_name)"), F.lit(False))
    return features.join(views, ["db_service_url", "schema_name", "table_name"]).filter(shown)


def dataset_scan(products: DataFrame, features: DataFrame) -> DataFrame:
    """Read the rows of every dataset view: key, geometry and the exposed fields in order.

    Each of ``attributes`` has its published type, and a value that is NULL when
    the row lacks it or it does not read as that type.  Of an attribute that a row
    repeats, the first value counts.  ``geometry`` is NULL for views without a geometry column.
    """
    def attribute(f: Column) -> Column:
        value = F.get(F.filter("attrs", lambda a: a["name"] == f["name"]), F.lit(0))["value"]
        return F.struct(f["name"].alias("name"), f["data_type"].alias("data_type"),
                        F.when(has_type(value, f["data_type"]), value).alias("value"))

    return view_rows(products, features).select(
        "dp_id", "feature_id", F.when(F.col("has_geometry"), F.col("geometrie_wkt")).alias("geometry"),
        F.transform("fields", attribute).alias("attributes"))


def validate_features(products: DataFrame, features: DataFrame) -> DataFrame:
    """Check every row of every dataset view against the type, range, length and pattern of its published fields.

    Returns a row per failed check: ``dp_id``, ``feature_id``, ``field``, ``rule`` and the offending ``value``.
    NULL and missing values pass.  If a row repeats an attribute, each different value is checked.
    A number with more digits than its field holds breaks the ``range`` rule.
    """
    values = (view_rows(products, features).select("dp_id", "feature_id", "attrs", F.explode("fields").alias("f"))
              .select("dp_id", "feature_id", "f", F.explode(F.array_distinct(F.filter(
                  "attrs", lambda a: (a["name"] == F.col("f.name")) & a["value"].isNotNull()))).alias("a"))
              .select("dp_id", "feature_id", F.col("f.name").alias("field"), "f.data_type", "f.limits.*", F.col("a.value").alias("value")))
    value, number = F.col("value"), F.col("value").try_cast("double")
    digits = F.length(F.regexp_extract(value, r"^\s*[-+]?0*(\d*)", 1))
    decimals = F.length(F.regexp_extract(value, r"\.(\d*)", 1))
    rules = {
        "type": ~has_type(value, F.col("data_type")),
        "range": (number < F.col("min")) | (number > F.col("max"))
                 | (number.isNotNull() & ((digits > F.col("numeric_precision") - F.col("numeric_scale")) | (decimals > F.col("numeric_scale")))),
        "length": F.length(value) > F.col("maxlength"),
        "pattern": ~F.rlike(value, F.concat(F.lit("^("), F.col("pattern"), F.lit(")$"))),
    }
    broken = F.array_compact(F.array(*(F.when(failed, F.lit(rule)) for rule, failed in rules.items())))
    return values.select("dp_id", "feature_id", "field", F.explode(broken).alias("rule"), "value")
