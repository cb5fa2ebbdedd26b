"""The configuration documents of the permission and data services, in the shape that those services load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.plans import access as A
from geoledger.plans import catalog as K
from geoledger.plans import services as S


def _entries(rows: DataFrame, service: str, section: str, *fields: Column | str, nulls: bool = True) -> DataFrame:
    """One JSON object per row; ``nulls`` says whether NULL is written or leaves its key out."""
    entry = F.to_json(F.struct(*fields), {"ignoreNullFields": str(not nulls).lower()})
    return rows.select(F.lit(service).alias("service"), F.lit(section).alias("section"), entry.alias("entry"))


def role_documents(permissions: DataFrame) -> DataFrame:
    """Per role, its resources as an object with one key each; writable ones are marked.

    ``permissions`` has ``role``, ``resource`` and ``writable``, once per pair.  A document holds what one role may use, which the catalog bounds.
    """
    marks = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<boolean>")), F.create_map(F.lit("writable"), F.lit(True))
    resources = F.map_from_entries(F.sort_array(F.collect_list(F.struct("resource", "writable"))))
    documents = F.transform_values("resources", lambda _, writable: F.when(writable, marks[1]).otherwise(marks[0]))
    return (permissions.groupBy("role").agg(resources.alias("resources"))
            .select("role", F.struct(documents.alias("all_services")).alias("permissions")))


def product_documents(products: DataFrame, edges: DataFrame, dependencies: DataFrame) -> DataFrame:
    """The resources that permissions can name below a product: attributes of views, sublayers of facades and groups.

    Raster views with a display template have no attributes, and one entry per distinct template.  Deleted products are included.
    """
    views = products.select("dp_id", "identifier").join(K.view_attributes(products), "dp_id")
    shown = (dependencies.filter((F.col("dtype") == "featureinfo") & F.col("display_template").isNotNull())
             .select("display_template", F.explode("links").alias("link")).filter(F.col("link.relation_type") == "1_display")
             .select(F.col("link.dsv_id").alias("dp_id"), "display_template").distinct())
    rasters = products.filter(F.col("dtype") == K.RASTERVIEW).select("dp_id", "identifier").join(shown, "dp_id")
    kinds = F.create_map(F.lit("facade"), F.lit(K.FACADE), F.lit("list"), F.lit(K.LAYERGROUP))
    children = products.select(F.col("dp_id").alias("child_id"), F.col("identifier").alias("sublayer"))
    groups = (edges.withColumn("dtype", F.try_element_at(kinds, F.col("edge_kind"))).join(children, "child_id")
              .groupBy(F.col("parent_id").alias("dp_id"), "dtype").agg(F.sort_array(F.collect_list("sublayer")).alias("sublayers"))
              .join(products.select("dp_id", "dtype", "identifier"), ["dp_id", "dtype"]))
    name = F.col("identifier").alias("name")
    parts = [_entries(views, "permission", "dataproducts", name, F.col("attr_names").alias("attributes")),
             _entries(rasters, "permission", "dataproducts", name, F.array().cast("array<string>").alias("attributes")),
             _entries(groups, "permission", "dataproducts", name, "sublayers")]
    return parts[0].union(parts[1]).union(parts[2])


def service_configs(principals: DataFrame, products: DataFrame, edges: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Every entry of both services' configuration documents, as (service, section, entry)."""
    datasets = S.data_api_datasets(products, edges)
    geometry = F.struct("geometry_column", "geometry_type", "srid", F.lit(True).alias("allow_null"))
    fields = F.transform("fields", lambda f: F.struct(f["name"].alias("name"), f["data_type"].alias("data_type"), F.parse_json(f["constraints"]).alias("constraints")))
    parts = [
        _entries(A.user_memberships(principals), "permission", "users", "name", "groups", "roles"),
        _entries(A.group_roles(principals), "permission", "groups", "name", "roles"),
        _entries(role_documents(A.role_permissions(principals, products, edges, dependencies)), "permission", "roles", "role", "permissions"),
        product_documents(products, edges, dependencies),
        _entries(datasets, "data", "datasets", "name", "db_url", "db_write_url", "schema", "table_name", "primary_key",
                 geometry.alias("geometry"), fields.alias("fields"), nulls=False),
    ]
    entries = parts[0]
    for part in parts[1:]:
        entries = entries.union(part)
    return entries
