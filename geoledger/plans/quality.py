"""Catalog quality: load-time validation and defect audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import json_text_valid
from geoledger.plans import catalog as K
from geoledger.plans import features as FI
from geoledger.sources.tables import CATALOG_TABLES, SCHEMAS, check_schema, table_path

DEPENDENCY_DTYPES = ("featureinfo", "report", "ccc")


def _row(table, object_id, rule, detail):
    return F.struct(F.lit(table).alias("table_name"), object_id.cast("string").alias("object_id"),
                    F.lit(rule).alias("rule"), detail.cast("string").alias("detail"))


def catalog_violations(products: DataFrame, edges: DataFrame, dependencies: DataFrame,
                       principals: DataFrame) -> DataFrame:
    """Every row that breaks a catalog rule, as (table_name, object_id, rule, detail)."""
    out = []
    for name, df, key in (("products", products, "dp_id"), ("dependencies", dependencies, "dep_id"),
                          ("principals", principals, "principal_id")):
        dup = df.groupBy(key).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
        out.append(dup.select(_row(name, F.col(key), "duplicate_id",
                                   F.concat(F.col("n").cast("string"), F.lit(" rows"))).alias("v")))
    out.append(products.filter(~F.coalesce(F.col("dtype").isin(*K.PRODUCT_DTYPES), F.lit(False)))
               .select(_row("products", F.col("dp_id"), "unknown_dtype", F.col("dtype")).alias("v")))
    out.append(dependencies.filter(~F.coalesce(F.col("dtype").isin(*DEPENDENCY_DTYPES), F.lit(False)))
               .select(_row("dependencies", F.col("dep_id"), "unknown_dtype", F.col("dtype")).alias("v")))
    ids = products.select(F.col("dp_id").alias("id")).distinct()
    e = (edges.join(ids.withColumnRenamed("id", "child_id").withColumn("c_ok", F.lit(True)), "child_id", "left")
         .join(ids.withColumnRenamed("id", "parent_id").withColumn("p_ok", F.lit(True)), "parent_id", "left"))
    out.append(e.filter(F.col("c_ok").isNull() | F.col("p_ok").isNull()).select(_row(
        "product_edges", F.concat(F.col("parent_id"), F.lit(">"), F.coalesce("child_id", F.lit(""))),
        "dangling_child", F.col("edge_kind")).alias("v")))
    for name, df, key, col, kind in (("products", products, "dp_id", "form_json", "object"),
                                     ("dependencies", dependencies, "dep_id", "notify_layers", "object"),
                                     ("dependencies", dependencies, "dep_id", "locator_layers", "array")):
        bad = df.filter(F.col(col).isNotNull() & ~json_text_valid(F.col(col), kind))
        out.append(bad.select(_row(name, F.col(key), "bad_json", F.col(col)).alias("v")))
    grants = principals.select("principal_id", F.explode("grants.product_id").alias("pid"))
    out.append(grants.join(ids, grants.pid == ids.id, "left_anti")
               .select(_row("principals", F.col("principal_id"), "dangling_grant", F.col("pid")).alias("v")))
    for list_col, kind in (("group_ids", "group"), ("role_ids", "role")):
        members = principals.select("principal_id", F.explode(list_col).alias("mid"))
        targets = principals.filter(F.col("kind") == kind).select(F.col("principal_id").alias("mid"))
        out.append(members.join(targets, "mid", "left_anti").select(
            _row("principals", F.col("principal_id"), "dangling_member", F.col("mid")).alias("v")))
    allv = out[0]
    for o in out[1:]:
        allv = allv.unionByName(o)
    return allv.select("v.*").dropDuplicates(["table_name", "object_id", "rule"])


def catalog_load_validate(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalog tables against their declared schemas and report rule violations.

    Each table's stored schema is checked first (a missing column or a
    different type fails the load).  With ``out_dir`` the violation table is
    written there, together with copies of the catalog tables keeping one row
    per id, for later jobs to read.
    """
    frames = {}
    for name in CATALOG_TABLES:
        raw = spark.read.parquet(table_path(base, name))
        check_schema(raw, name)
        frames[name] = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    v = catalog_violations(frames["products"], frames["product_edges"], frames["dependencies"],
                           frames["principals"])
    if out_dir is not None:
        v.write.mode("overwrite").parquet(f"{out_dir}/violations")
        for name, key in (("products", "dp_id"), ("dependencies", "dep_id"), ("principals", "principal_id")):
            frames[name].dropDuplicates([key]).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        frames["product_edges"].write.mode("overwrite").parquet(f"{out_dir}/product_edges")
    return v


def catalog_audit(products: DataFrame, edges: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Defects the publishing jobs hide silently, as (rule, object, detail)."""
    dsv = products.filter(F.col("dtype") == K.DATASETVIEW)
    parts = []
    geo_missing = (F.col("geo_field_name").isNull() | F.col("geo_type").isNull()
                   | F.col("geo_epsg_code").isNull())
    parts.append(dsv.filter(geo_missing).select(
        F.lit("incomplete_geometry").alias("rule"), F.col("dp_id").alias("object"),
        F.concat_ws(",", F.when(F.col("geo_field_name").isNull(), F.lit("geo_field_name")),
                    F.when(F.col("geo_type").isNull(), F.lit("geo_type")),
                    F.when(F.col("geo_epsg_code").isNull(), F.lit("geo_epsg_code"))).alias("detail")))
    exp_null = F.filter(F.coalesce(F.col("fields"), F.array()),
                        lambda f: F.coalesce(f["exposed"], F.lit(False)) & f["type_name"].isNull())
    parts.append(dsv.filter(F.size(exp_null) > 0).select(
        F.lit("missing_type").alias("rule"), F.col("dp_id").alias("object"),
        F.array_join(F.transform(exp_null, lambda f: F.coalesce(f["name"], F.lit("?"))), ",").alias("detail")))
    disp = FI.dependency_links(dependencies, "1_display").filter(F.col("dsv_id").isNotNull())
    comp = disp.groupBy("dsv_id", "dtype").agg(F.countDistinct("dep_id").alias("n")).filter(F.col("n") > 1)
    parts.append(comp.select(
        F.lit("competing_dependencies").alias("rule"),
        F.concat(F.col("dsv_id"), F.lit("|"), F.coalesce(F.col("dtype"), F.lit(""))).alias("object"),
        F.concat(F.col("n").cast("string"), F.lit(" dependencies")).alias("detail")))
    data = FI.dependency_links(dependencies.filter(F.col("dtype") == "featureinfo"), "2_data")
    urls = data.join(dsv.select(F.col("dp_id").alias("dsv_id"), "db_service_url"), "dsv_id").filter(
        F.col("db_service_url").isNotNull())
    amb = urls.groupBy("dep_id").agg(F.countDistinct("db_service_url").alias("n")).filter(F.col("n") > 1)
    parts.append(amb.select(F.lit("ambiguous_database").alias("rule"), F.col("dep_id").alias("object"),
                            F.concat(F.col("n").cast("string"), F.lit(" databases")).alias("detail")))
    tds = K.table_datasources(products).select(F.col("dp_id").alias("child_id"), F.lit(True).alias("has_src"))
    kinds = products.select(F.col("dp_id").alias("child_id"), F.col("dtype").alias("child_dtype"))
    # An edge without a child names no product either.
    e = edges.join(kinds, "child_id", "left").join(tds, "child_id", "left")
    bad = e.filter(F.col("child_dtype").isNull()
                   | ((F.col("child_dtype") == K.DATASETVIEW) & F.col("has_src").isNull()))
    parts.append(bad.select(
        F.lit("dangling_child").alias("rule"),
        F.concat(F.col("parent_id"), F.lit(">"), F.coalesce("child_id", F.lit(""))).alias("object"),
        F.when(F.col("child_dtype").isNull(), F.lit("no such product"))
        .otherwise(F.lit("dataset view without table source")).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["rule", "object"])
