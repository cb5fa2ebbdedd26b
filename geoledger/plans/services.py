"""Service configuration jobs: feature data service, feature download, map-server projects,
legend and map-image layer trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.functions.text import mime_base64
from geoledger.plans import access as A
from geoledger.plans import catalog as K
from geoledger.plans.trees import nested_groups, ordered_children, splice_layers


def data_api_datasets(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Dataset descriptors for the feature data service.

    Views that are published or downloadable, have complete database and
    geometry settings and no exposed field of unknown (NULL) source type.
    """
    pub = K.published_products(products, edges).select("dp_id")
    v = products.filter(F.col("dtype") == K.DATASETVIEW)
    eligible = v.join(pub, "dp_id", "left_semi").unionByName(
        v.filter(F.coalesce("service_download", F.lit(False)))).dropDuplicates(["dp_id"])
    tds = K.table_datasources(products).select("dp_id")
    no_null_type = ~F.exists(F.coalesce(F.col("fields"), F.array()),
                             lambda f: F.coalesce(f["exposed"], F.lit(False)) & f["type_name"].isNull())
    e = eligible.join(tds, "dp_id", "left_semi").filter(no_null_type)
    return e.select(
        "dp_id", F.col("identifier").alias("name"), F.col("db_service_url").alias("db_url"),
        F.concat(F.col("db_service_url"), F.lit("_write")).alias("db_write_url"),
        F.col("schema_name").alias("schema"),
        F.coalesce("row_filter_view_name", "table_name").alias("table_name"),
        F.col("id_field_name").alias("primary_key"), F.col("geo_field_name").alias("geometry_column"),
        F.col("geo_type").alias("geometry_type"), F.col("geo_epsg_code").alias("srid"),
        K.published_fields(F.col("fields")).alias("fields"))


def _downloadable(products: DataFrame) -> DataFrame:
    return products.filter((F.col("dtype") == K.DATASETVIEW) & F.coalesce("service_download", F.lit(False)))


def wfs_layers(products: DataFrame) -> DataFrame:
    """Downloadable views with complete geometry and their attribute names (no liveness filter)."""
    attrs = K.view_attributes(products).select("dp_id", "attr_names")
    v = _downloadable(products).join(K.geo_table_views(products), "dp_id", "left_semi")
    return v.join(attrs, "dp_id").select("dp_id", F.col("identifier").alias("name"),
                                         F.col("attr_names").alias("attributes"))


def wfs_project_layers(products: DataFrame) -> DataFrame:
    """Downloadable views with a database source and an exposed field, for the feature-service project."""
    attrs = K.view_attributes(products).select("dp_id", "attr_props")
    has_exposed = F.exists(F.coalesce(F.col("fields"), F.array()),
                           lambda f: F.coalesce(f["exposed"], F.lit(False)))
    v = (_downloadable(products).filter(has_exposed)
         .join(K.table_datasources(products).select("dp_id"), "dp_id", "left_semi")
         .join(attrs, "dp_id"))
    return v.select(
        "dp_id", F.col("identifier").alias("name"), F.coalesce("title", "identifier").alias("title"),
        F.col("attr_props").alias("attributes"),
        F.concat(F.lit("service="), F.col("db_service_url")).alias("dbconnection"),
        F.col("schema_name").alias("schema"), F.coalesce("row_filter_view_name", "table_name").alias("table_name"),
        F.col("id_field_name").alias("unique_key"), F.col("geo_field_name").alias("geometry_field"),
        F.col("geo_type").alias("geometry_type"), F.col("geo_epsg_code").alias("srid"))


def render_layers(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Map-server layer definitions of published products.

    Leaves (dataset and raster views, external layers) carry name, title and
    datasource; groups, maps and facades are product sets listing their
    sublayer names in order.  ``print_or_ext`` marks maps and external layers,
    which only the print project shows.
    """
    pub = K.published_products(products, edges)
    p = products.select("dp_id", "dtype", "ext_service_url", "ext_identifier").join(pub, "dp_id")
    tds = K.table_datasources(products)
    rds = K.raster_datasources(products)
    leaves = (p.filter(F.col("dtype").isin(K.DATASETVIEW, K.RASTERVIEW, K.EXTWMS))
              .join(tds, "dp_id", "left").join(rds.withColumnRenamed("srid", "raster_srid"), "dp_id", "left"))
    src = (F.when(F.col("dtype") == K.DATASETVIEW, F.to_json(F.struct(
        "dbconnection", "data_set_name", "primary_key", "geometry_field", "geometry_type", "srid")))
        .when(F.col("dtype") == K.RASTERVIEW, F.to_json(F.struct(F.col("datasource"),
                                                                 F.col("raster_srid").alias("srid"))))
        .otherwise(F.to_json(F.struct(F.col("ext_service_url").alias("url"),
                                      F.col("ext_identifier").alias("layers")))))
    leaf_doc = F.to_json(F.struct(F.col("identifier").alias("name"), F.lit("layer").alias("type"),
                                  F.col("title_ident").alias("title"),
                                  F.from_json(src, "map<string,string>").alias("datasource")))
    leaf_rows = leaves.select("dp_id", "identifier", "dtype", "root_published", leaf_doc.alias("layer"))
    names = pub.select(F.col("dp_id").alias("child_id"), F.col("identifier").alias("cid"))
    kids = (edges.filter(F.col("child_id").isNotNull()).join(names, "child_id")
            .groupBy("parent_id", "child_id", "cid").agg(F.min("sort").alias("sort"))
            .groupBy("parent_id").agg(F.sort_array(F.collect_list(F.struct(
                F.col("sort").isNull().alias("n"), "sort", "cid"))).alias("s")))
    sets = (p.filter(F.col("dtype").isin(K.FACADE, K.LAYERGROUP, K.MAP))
            .join(kids.withColumnRenamed("parent_id", "dp_id"), "dp_id")
            .select("dp_id", "identifier", "dtype", "root_published", F.to_json(F.struct(
                F.col("identifier").alias("name"), F.lit("productset").alias("type"),
                F.col("title_ident").alias("title"),
                F.transform("s", lambda x: x["cid"]).alias("sublayers"))).alias("layer")))
    out = leaf_rows.unionByName(sets)
    return out.select("dp_id", "identifier", "layer", "root_published",
                      F.col("dtype").isin(K.MAP, K.EXTWMS).alias("print_or_ext"))


def print_only_layers(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Identifiers of layers only the print project shows (maps and external layers)."""
    return render_layers(products, edges).filter("print_or_ext").select("identifier")


def project_layers(products: DataFrame, edges: DataFrame, principals: DataFrame) -> DataFrame:
    """Layer definitions per map-server profile.

    ``wms``: all layers but print-only ones; ``print``: all; ``edit``: writable
    dataset views only.
    """
    rl = render_layers(products, edges)
    w = A.writable_datasets(principals, products).select("dp_id")
    wms = rl.filter(~F.col("print_or_ext")).withColumn("profile", F.lit("wms"))
    prt = rl.withColumn("profile", F.lit("print"))
    edit = rl.filter(~F.col("print_or_ext")).join(w, "dp_id", "left_semi").withColumn("profile", F.lit("edit"))
    return wms.unionByName(prt).unionByName(edit).select("profile", "identifier", "layer")


def project_roots(products: DataFrame, edges: DataFrame, principals: DataFrame) -> DataFrame:
    """Top-level layer names per profile; in the edit profile every layer is a root."""
    rl = render_layers(products, edges)
    w = A.writable_datasets(principals, products).select("dp_id")
    roots = rl.filter("root_published")
    wms = roots.filter(~F.col("print_or_ext")).withColumn("profile", F.lit("wms"))
    prt = roots.withColumn("profile", F.lit("print"))
    edit = rl.filter(~F.col("print_or_ext")).join(w, "dp_id", "left_semi").withColumn("profile", F.lit("edit"))
    return wms.unionByName(prt).unionByName(edit).select("profile", "identifier")


def legend_tree(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Root-published legend trees with custom legend images; external layers included, maps excluded.

    One row per root-published product other than a map, with its tree as JSON.
    Every single actor that is not a facade is a leaf.
    """
    pub = K.published_products(products, edges)
    p = products.select("dp_id", "dtype", "custom_legend").join(pub, "dp_id")
    legend = F.when(F.col("custom_legend").isNotNull(), mime_base64(F.col("custom_legend")))
    leaves = p.filter(F.col("dtype").isin(K.DATASETVIEW, K.RASTERVIEW, K.EXTWMS)).select(
        "dp_id", "identifier", "root_published",
        F.to_json(F.struct(F.col("identifier").alias("name"), F.lit("layer").alias("type"),
                           legend.alias("legend_image_base64")), {"ignoreNullFields": "true"}).alias("doc"))
    fk = ordered_children(edges, "facade", leaves, "doc")
    facades = (p.filter(F.col("dtype") == K.FACADE).join(fk.withColumnRenamed("parent_id", "dp_id"), "dp_id")
               .select("dp_id", "identifier", "root_published", splice_layers(
                   F.to_json(F.struct(F.col("identifier").alias("name"), F.lit("layergroup").alias("type"),
                                      F.lit(True).alias("hide_sublayers"), legend.alias("legend_image_base64")),
                             {"ignoreNullFields": "true"}), F.col("docs")).alias("doc")))
    lower = leaves.unionByName(facades)
    groups = p.filter(F.col("dtype") == K.LAYERGROUP).select(
        "dp_id", "identifier", "root_published",
        F.to_json(F.struct(F.col("identifier").alias("name"), F.lit("layergroup").alias("type"))).alias("head"))
    return lower.unionByName(nested_groups(edges, groups, lower)).filter("root_published").select("identifier", "doc")


def wms_layer_tree(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Root-published trees for the map image service, sorted by identifier.

    Leaves are dataset and raster views with attributes; only children of
    facades carry ``opacity = 100 - transparency``.  Groups and maps are
    included (maps are not filtered out), external layers are not.
    """
    pub = K.published_products(products, edges)
    attrs = K.view_attributes(products).select("dp_id", "attr_names")
    p = products.select("dp_id", "dtype", "transparency").join(pub, "dp_id")
    leaf = (p.filter(F.col("dtype").isin(K.DATASETVIEW, K.RASTERVIEW)).join(attrs, "dp_id", "left"))

    def leaf_doc(with_opacity):
        fields = [F.col("identifier").alias("name"), F.lit("layer").alias("type"),
                  F.col("title_ident").alias("title"), F.col("attr_names").alias("attributes"),
                  F.lit(True).alias("queryable")]
        if with_opacity:
            fields.append((F.lit(100) - F.col("transparency")).alias("opacity"))
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})

    leaves = leaf.select("dp_id", "identifier", "root_published", leaf_doc(False).alias("doc"),
                         leaf_doc(True).alias("fdoc"))
    fk = ordered_children(edges, "facade", leaves, "fdoc")
    head = F.to_json(F.struct(F.col("identifier").alias("name"), F.col("title_ident").alias("title"),
                              F.lit("layergroup").alias("type")))
    facades = (p.filter(F.col("dtype") == K.FACADE).join(fk.withColumnRenamed("parent_id", "dp_id"), "dp_id")
               .select("dp_id", "identifier", "root_published",
                       splice_layers(head, F.col("docs"), ',"hide_sublayers":true').alias("doc")))
    lower = leaves.drop("fdoc").unionByName(facades)
    lists = p.filter(F.col("dtype").isin(K.LAYERGROUP, K.MAP)).select("dp_id", "identifier", "root_published", head.alias("head"))
    out = lower.unionByName(nested_groups(edges, lists, lower)).filter("root_published").select("identifier", "doc")
    return out.orderBy("identifier")

