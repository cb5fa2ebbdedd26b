"""Feature-info settings: display dependencies, info templates, reports and the info layer tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.functions.text import mime_base64
from geoledger.plans import catalog as K
from geoledger.plans.trees import nested_groups, ordered_children, splice_layers

NO_DB_URL = "err-no-db-url"


def dependency_links(dependencies: DataFrame, relation_type: str | None = None) -> DataFrame:
    """One row per links element: (dep_id, dtype, dsv_id, relation_type)."""
    d = dependencies.select("dep_id", "dtype", F.explode("links").alias("l")).select(
        "dep_id", "dtype", F.col("l.dsv_id").alias("dsv_id"), F.col("l.relation_type").alias("relation_type"))
    return d if relation_type is None else d.filter(F.col("relation_type") == relation_type)


def display_dependencies(dependencies: DataFrame) -> DataFrame:
    """One display dependency per dataset view and dependency type: the greatest id in text order."""
    d = dependency_links(dependencies, "1_display").filter(F.col("dsv_id").isNotNull())
    return d.groupBy("dsv_id", "dtype").agg(F.max("dep_id").alias("dependency_id"))


def unique_datasources(dependencies: DataFrame, products: DataFrame) -> DataFrame:
    """Feature-info dependencies whose data links reach exactly one distinct database URL."""
    d = dependency_links(dependencies.filter(F.col("dtype") == "featureinfo"), "2_data")
    v = products.filter(F.col("dtype") == K.DATASETVIEW).select(
        F.col("dp_id").alias("dsv_id"), "db_service_url")
    urls = d.join(v, "dsv_id").filter(F.col("db_service_url").isNotNull()).select(
        "dep_id", "db_service_url").distinct()
    g = urls.groupBy("dep_id").agg(F.count("*").alias("n"), F.min("db_service_url").alias("db_service_url"))
    return g.filter(F.col("n") == 1).select(F.col("dep_id").alias("dependency_id"), "db_service_url")


def info_templates(dependencies: DataFrame, products: DataFrame) -> DataFrame:
    """Feature-info kind (sql, module or wms) and its settings per dataset view."""
    dd = display_dependencies(dependencies).filter(F.col("dtype") == "featureinfo")
    deps = dependencies.select(F.col("dep_id").alias("dependency_id"), "sql_query", "py_module_name",
                               "display_template")
    urls = unique_datasources(dependencies, products)
    j = dd.join(deps, "dependency_id").join(urls, "dependency_id", "left")
    kind = (F.when(F.col("sql_query").isNotNull(), F.lit("sql"))
            .when(F.col("py_module_name").isNotNull(), F.lit("module")).otherwise(F.lit("wms")))
    j = j.withColumn("type", kind)
    is_sql = F.col("type") == "sql"
    return j.select(
        "dsv_id", "type",
        F.when(is_sql, F.coalesce("db_service_url", F.lit(NO_DB_URL))).alias("db_url"),
        F.when(is_sql, mime_base64(F.encode("sql_query", "UTF-8"))).alias("sql_base64"),
        F.when(F.col("type") == "module", F.col("py_module_name")).alias("module"),
        F.when(F.col("display_template").isNotNull(), mime_base64(F.encode("display_template", "UTF-8")))
        .alias("template_base64"))


def feature_reports(dependencies: DataFrame) -> DataFrame:
    """Name (suffix kept) of the report a dataset view's display dependency picks."""
    dd = display_dependencies(dependencies).filter(F.col("dtype") == "report")
    names = dependencies.select(F.col("dep_id").alias("dependency_id"), F.col("name").alias("report_name"))
    return dd.join(names, "dependency_id").select("dsv_id", "report_name")


def feature_info_tree(products: DataFrame, edges: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Root-published feature-info trees: groups of any depth > facade > dataset leaf.

    One row per root-published group, facade or dataset view (maps and
    external layers are not part of feature info) with the tree as JSON.
    Leaves carry attributes, info template and report; children are ordered
    by edge sort (NULL last), then identifier.
    """
    pub = K.published_products(products, edges)
    attrs = K.view_attributes(products).select("dp_id", "attr_names")
    info = info_templates(dependencies, products).withColumnRenamed("dsv_id", "dp_id")
    rep = feature_reports(dependencies).withColumnRenamed("dsv_id", "dp_id")
    leaves = (products.filter(F.col("dtype") == K.DATASETVIEW).select("dp_id")
              .join(pub, "dp_id").join(attrs, "dp_id", "left").join(info, "dp_id", "left")
              .join(rep, "dp_id", "left"))
    leaf_doc = F.to_json(F.struct(
        F.col("identifier").alias("name"), F.col("title_ident").alias("title"),
        F.col("attr_names").alias("attributes"),
        F.when(F.col("type").isNotNull(),
               F.struct("type", "db_url", "sql_base64", "module", "template_base64")).alias("info_template"),
        F.col("report_name").alias("feature_report")), {"ignoreNullFields": "true"})
    leaf_nodes = leaves.select("dp_id", "identifier", "root_published", leaf_doc.alias("doc"))
    head = F.to_json(F.struct(F.col("identifier").alias("name"), F.col("title_ident").alias("title")))
    facades = (products.filter(F.col("dtype") == K.FACADE).select("dp_id").join(pub, "dp_id")
               .join(ordered_children(edges, "facade", leaf_nodes, "doc").withColumnRenamed("parent_id", "dp_id"), "dp_id")
               .select("dp_id", "identifier", "root_published", splice_layers(head, F.col("docs"), ',"hide_sublayers":true').alias("doc")))
    lower = leaf_nodes.unionByName(facades)
    groups = (products.filter(F.col("dtype") == K.LAYERGROUP).select("dp_id").join(pub, "dp_id")
              .select("dp_id", "identifier", "root_published", head.alias("head")))
    return lower.unionByName(nested_groups(edges, groups, lower)).filter("root_published").select("identifier", "doc")
