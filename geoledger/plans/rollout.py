"""Rollouts: generate service configuration documents from the catalog and write them.

Each service's documents come from the publishing jobs as sections; the
rollout fills environment placeholders and writes one folder per environment,
service and section.  The jobs stay lazy until the single write at the end,
so Spark plans the whole rollout at once and shares the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.plans import access as A
from geoledger.plans import features as FI
from geoledger.plans import products as P
from geoledger.plans import services as S
from geoledger.plans import viewer as V
from geoledger.sources import export as X


def catalog_section(products: DataFrame, edges: DataFrame) -> DataFrame:
    """The flat product catalog as the ``dataproduct / layers`` section."""
    pc = P.product_catalog(products, edges)
    return X.section(pc, "dataproduct", "layers", F.coalesce("identifier", "kind"), F.col("doc"))


def service_sections(products: DataFrame, edges: DataFrame, dependencies: DataFrame,
                     principals: DataFrame) -> DataFrame:
    """Every service's documents as (service, section, key, json)."""
    def docs(df, service, name, key):
        return X.section(df, service, name, F.col(key), X.struct_docs(df))

    parts = [
        catalog_section(products, edges),
        docs(S.data_api_datasets(products, edges), "data", "datasets", "name"),
        docs(A.user_memberships(principals), "permission", "users", "name"),
        docs(A.group_roles(principals), "permission", "groups", "name"),
        docs(A.role_permissions(principals, products, edges, dependencies), "permission", "role_permissions",
             "role"),
        docs(A.permission_resources(products, edges, dependencies), "permission", "resources", "name"),
        X.section(FI.feature_info_tree(products, edges, dependencies), "featureinfo", "layers",
                  F.col("identifier"), F.col("doc")),
        X.section(S.legend_tree(products, edges), "legend", "layers", F.col("identifier"), F.col("doc")),
        X.section(S.wms_layer_tree(products, edges), "ogc", "wms_layers", F.col("identifier"), F.col("doc")),
        docs(S.wfs_layers(products), "ogc", "wfs_layers", "name"),
        docs(V.search_facets(products), "search", "facets", "name"),
        X.section(V.map_themes(products, edges, principals), "viewer", "themes", F.col("identifier"),
                  F.col("doc")),
        X.section(V.client_integrations(dependencies, products), "ccc", "clients", F.col("dep_id"),
                  F.col("config")),
        X.section(V.locator_filters(dependencies, products), "ccc", "filters",
                  F.concat_ws("#", "dep_id", F.col("pos").cast("string")), F.col("filter")),
        docs(V.report_templates(dependencies), "document", "reports", "template"),
    ]
    return X.document_sections(parts)


def project_sections(products: DataFrame, edges: DataFrame, principals: DataFrame) -> DataFrame:
    """Layer definitions and top-level names of the wms, print, edit and wfs map-server projects."""
    layers = S.project_layers(products, edges, principals)
    roots = S.project_roots(products, edges, principals)
    wfs = S.wfs_project_layers(products)
    parts = [
        layers.select(F.concat(F.lit("qgs-"), F.col("profile")).alias("service"),
                      F.lit("layers").alias("section"), F.col("identifier").alias("key"),
                      F.col("layer").alias("json")),
        roots.select(F.concat(F.lit("qgs-"), F.col("profile")).alias("service"),
                     F.lit("roots").alias("section"), F.col("identifier").alias("key"),
                     F.to_json(F.struct(F.col("identifier").alias("name"))).alias("json")),
        X.section(wfs, "qgs-wfs", "layers", F.col("name"), X.struct_docs(wfs)),
        X.section(wfs, "qgs-wfs", "roots", F.col("name"), F.to_json(F.struct(F.col("name")))),
    ]
    return X.document_sections(parts)
