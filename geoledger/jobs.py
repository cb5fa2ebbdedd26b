"""Runnable jobs: each reads its tables below a folder and returns the result DataFrame.

Every function here has the signature ``job(spark, base, **params)`` where
``base`` is the folder holding one Parquet file per table.  They are thin:
the work is in :mod:`geoledger.plans`, which takes DataFrames, so callers with
other sources (JDBC, tables in a metastore) can call the plans directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoledger.plans import access as A
from geoledger.plans import cadastre as C
from geoledger.plans import catalog as K
from geoledger.plans import datasets as DS
from geoledger.plans import downloads as DL
from geoledger.plans import features as FI
from geoledger.plans import history as H
from geoledger.plans import impact as IM
from geoledger.plans import land_use as LU
from geoledger.plans import parcel_answers as PA
from geoledger.plans import products as P
from geoledger.plans import services as S
from geoledger.plans import edits as ED
from geoledger.plans import quality as Q
from geoledger.plans import rollout as RO
from geoledger.plans import reviews as R
from geoledger.plans import search as SE
from geoledger.plans import service_configs as SC
from geoledger.plans import spatial as SPA
from geoledger.plans import usage as U
from geoledger.session import job_folder, stored
from geoledger.sources import export as X
from geoledger.sources.sinks import write_partitioned
from geoledger.sources.tables import table_path
from geoledger.streaming import request_log as ST
from geoledger.plans import viewer as V
from geoledger.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# ----------------------------------------------------------------- cadastre


def land_cover_fractions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.land_cover_fractions(t.land_cover, t.parcels)


def overlay_join(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.cover_parcel_overlay(t.land_cover, t.parcels)


def parcel_geometry_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed parcel table and its quarantine, and return both as written."""
    t = _t(spark, base)
    table = f"{job_folder(spark, 'parcel-geometry')}/table"
    C.write_parcel_geometry(C.parcel_geometry_table(t.parcels), table)
    return spark.read.parquet(table).select(
        "egrid", "imported_at", "nummer", "art_txt", "flaechenmass", "bfs_nr", "nbident", "geom_kind",
        "n_parts", "n_holes", "area", "xmin", "ymin", "xmax", "ymax", "error")


def geometry_measures(spark: SparkSession, base: str) -> DataFrame:
    return C.geometry_measures(_t(spark, base).land_cover)


def contains_join(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.address_parcel_pairs(t.addresses, t.parcels)


def distance_join(spark: SparkSession, base: str, radius: float = 1.0) -> DataFrame:
    t = _t(spark, base)
    return C.distance_join(t.request_log, t.parcels, radius)


def parcel_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.parcel_addresses(t.addresses, t.parcels)


def rights_on_parcels(spark: SparkSession, base: str) -> DataFrame:
    return C.rights_on_parcels(_t(spark, base).parcels)


def parcels_under_rights(spark: SparkSession, base: str) -> DataFrame:
    return C.parcels_under_rights(_t(spark, base).parcels)


def parcel_place_names(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.parcel_place_names(t.parcels, t.place_names)


def parcel_details(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.parcel_details(t.parcels, t.municipalities, t.registry_districts)


def parcels_at_points(spark: SparkSession, base: str, radius: float = 0.3) -> DataFrame:
    t = _t(spark, base)
    return C.parcels_at_points(t.request_log, t.parcels, t.municipalities, t.registry_districts, radius)


def parcels_by_id(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.parcels_by_id(t.request_log, t.parcels, t.municipalities, t.registry_districts)



# ----------------------------------------------------------------- catalog relations


def live_products(spark: SparkSession, base: str) -> DataFrame:
    return K.live_products(_t(spark, base).products)


def published_products(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return K.published_products(t.products, t.product_edges)


def product_descriptions(spark: SparkSession, base: str) -> DataFrame:
    return K.product_descriptions(_t(spark, base).products)


def view_attributes(spark: SparkSession, base: str) -> DataFrame:
    return K.view_attributes(_t(spark, base).products)


def geo_table_views(spark: SparkSession, base: str) -> DataFrame:
    return K.geo_table_views(_t(spark, base).products)


def table_datasources(spark: SparkSession, base: str) -> DataFrame:
    return K.table_datasources(_t(spark, base).products)


def raster_datasources(spark: SparkSession, base: str, base_dir: str = "/geodata") -> DataFrame:
    return K.raster_datasources(_t(spark, base).products, base_dir)


def field_types(spark: SparkSession, base: str) -> DataFrame:
    return K.field_types(_t(spark, base).products)


def view_field_rollup(spark: SparkSession, base: str) -> DataFrame:
    return K.view_field_rollup(_t(spark, base).products)


def search_term_rollup(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return K.search_term_rollup(t.products, t.product_edges)


def style_assets(spark: SparkSession, base: str) -> DataFrame:
    return K.style_assets(_t(spark, base).products)


# ----------------------------------------------------------------- product catalog


def external_layer_products(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return P.external_layer_products(t.products, t.product_edges)


def dataset_products(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return P.dataset_products(t.products, t.product_edges)


def facade_products(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return P.facade_products(t.products, t.product_edges)


def list_products(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return P.list_products(t.products, t.product_edges)


def root_product(spark: SparkSession, base: str, identifier: str = "root") -> DataFrame:
    t = _t(spark, base)
    return P.root_product(t.products, t.product_edges, identifier)


def product_catalog(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return P.product_catalog(t.products, t.product_edges)


# ----------------------------------------------------------------- feature info


def display_dependencies(spark: SparkSession, base: str) -> DataFrame:
    return FI.display_dependencies(_t(spark, base).dependencies)


def unique_datasources(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return FI.unique_datasources(t.dependencies, t.products)


def info_templates(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return FI.info_templates(t.dependencies, t.products)


def feature_reports(spark: SparkSession, base: str) -> DataFrame:
    return FI.feature_reports(_t(spark, base).dependencies)


def feature_info_tree(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return FI.feature_info_tree(t.products, t.product_edges, t.dependencies)


# ----------------------------------------------------------------- access


def user_memberships(spark: SparkSession, base: str) -> DataFrame:
    return A.user_memberships(_t(spark, base).principals)


def group_roles(spark: SparkSession, base: str) -> DataFrame:
    return A.group_roles(_t(spark, base).principals)


def resource_roles(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return A.resource_roles(t.principals, t.products, t.product_edges, t.dependencies)


def role_permissions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return A.role_permissions(t.principals, t.products, t.product_edges, t.dependencies)


def effective_permissions(spark: SparkSession, base: str, common_resources=()) -> DataFrame:
    t = _t(spark, base)
    return A.effective_permissions(t.principals, t.products, t.product_edges, t.dependencies,
                                   common_resources)


def authorize_requests(spark: SparkSession, base: str, common_resources=()) -> DataFrame:
    t = _t(spark, base)
    return A.authorize_requests(t.request_log, t.principals, t.products, t.product_edges,
                                t.dependencies, common_resources)


def writable_datasets(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return A.writable_datasets(t.principals, t.products)


def permission_resources(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return A.permission_resources(t.products, t.product_edges, t.dependencies)


# ----------------------------------------------------------------- viewer and services


def search_facets(spark: SparkSession, base: str) -> DataFrame:
    return V.search_facets(_t(spark, base).products)


def report_templates(spark: SparkSession, base: str) -> DataFrame:
    return V.report_templates(_t(spark, base).dependencies)


def edit_form_fields(spark: SparkSession, base: str) -> DataFrame:
    return V.edit_form_fields(_t(spark, base).products)


def edit_config(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return V.edit_config(t.products, t.principals)


def map_sublayers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return V.map_sublayers(t.products, t.product_edges)


def map_themes(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return V.map_themes(t.products, t.product_edges, t.principals)


def client_integrations(spark: SparkSession, base: str) -> DataFrame:
    """Integration configs; those left out for bad stored JSON are written to a rejects table."""
    t = _t(spark, base)
    rejects = f"{job_folder(spark, 'client-integrations')}/rejects"
    V.client_integration_rejects(t.dependencies, t.products).write.mode("overwrite").parquet(rejects)
    return V.client_integrations(t.dependencies, t.products)


def locator_filters(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return V.locator_filters(t.dependencies, t.products)


def data_api_datasets(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.data_api_datasets(t.products, t.product_edges)


def wfs_layers(spark: SparkSession, base: str) -> DataFrame:
    return S.wfs_layers(_t(spark, base).products)


def wfs_project_layers(spark: SparkSession, base: str) -> DataFrame:
    return S.wfs_project_layers(_t(spark, base).products)


def render_layers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.render_layers(t.products, t.product_edges)


def print_only_layers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.print_only_layers(t.products, t.product_edges)


def project_layers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.project_layers(t.products, t.product_edges, t.principals)


def project_roots(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.project_roots(t.products, t.product_edges, t.principals)


def legend_tree(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.legend_tree(t.products, t.product_edges)


def wms_layer_tree(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.wms_layer_tree(t.products, t.product_edges)


# ----------------------------------------------------------------- spatial services


def municipality_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SPA.municipality_lookup(t.addresses, t.municipalities)


def terrain_height_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SPA.terrain_height_quantiles(t.terrain_cells, t.municipalities)


def features_in_extents(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SPA.features_in_extents(t.request_log, t.land_cover)


def identify_features(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SPA.identify_features(t.request_log, t.parcels, t.addresses)


def tile_coverage(spark: SparkSession, base: str, levels=None) -> DataFrame:
    return SPA.tile_coverage(_t(spark, base).parcels, levels)


def reproject_features(spark: SparkSession, base: str) -> DataFrame:
    return SPA.reproject_features(_t(spark, base).parcels)


def simplified_export(spark: SparkSession, base: str, tolerance: float = 0.01) -> DataFrame:
    """Write the simplified WKT text of every current parcel and return it as written."""
    table = f"{job_folder(spark, 'simplified')}/table"
    SPA.simplified_export(_t(spark, base).parcels, tolerance).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).select("egrid", "wkt")


def elevation_at_points(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SPA.elevation_at_points(t.request_log, t.terrain_cells)


def height_profiles(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    t = _t(spark, base)
    return SPA.height_profiles(t.request_log, t.terrain_cells, n)


def parcel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Write the parcel fact table partitioned by municipality and return it as written."""
    t = _t(spark, base)
    table = f"{job_folder(spark, 'parcel-summary')}/table"
    SPA.write_parcel_summary(SPA.parcel_summary_facts(t.parcels, t.municipalities, t.registry_districts,
                                                      t.addresses, t.land_cover, t.place_names), table)
    return spark.read.parquet(table).select(
        "egrid", "gemeinde", "grundbuch", "area", "n_addresses", "n_rights", "cover_area", "n_place_names")


# ----------------------------------------------------------------- log analytics and search


def user_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    return U.user_activity_daily(_t(spark, base).request_log)


def top_layers_daily(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return U.top_layers_daily(_t(spark, base).request_log, k)


def distinct_users_per_layer_approx(spark: SparkSession, base: str) -> DataFrame:
    return U.distinct_users_per_layer(_t(spark, base).request_log)


def expand_layer_requests(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return U.expand_layer_requests(t.request_log, t.products, t.product_edges)


def search_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the postings table partitioned by facet, replacing any previous one, and return it."""
    t = _t(spark, base)
    table = f"{job_folder(spark, 'search-index')}/table"
    SE.write_search_index(SE.search_index(t.products, t.parcels, t.addresses), table)
    return spark.read.parquet(table).select("facet", "token", "doc_key")


def faceted_search(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SE.faceted_search(t.request_log, t.products, t.parcels, t.addresses)


def address_edits_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Load the address table, merge the log's edits into the buckets they touch, read it back."""
    t = _t(spark, base)
    table = f"{job_folder(spark, 'addresses')}/table"
    ED.write_address_table(t.addresses, table)
    ED.merge_address_edits(t.request_log, table)
    return ED.read_address_table(spark, table)


# ----------------------------------------------------------------- catalog quality


def catalog_audit(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return Q.catalog_audit(t.products, t.product_edges, t.dependencies)


def catalog_load_validate(spark: SparkSession, base: str) -> DataFrame:
    """Validate the catalog, write the violations and de-duplicated tables, return the violations."""
    out = job_folder(spark, "catalog-load")
    Q.catalog_load_validate(spark, base, out)
    return spark.read.parquet(f"{out}/violations")


def dataset_scan(spark: SparkSession, base: str) -> DataFrame:
    """The feature rows of every dataset view, with typed attributes."""
    t = _t(spark, base)
    return DS.dataset_scan(t.products, t.dataset_features)


def validate_features(spark: SparkSession, base: str) -> DataFrame:
    """Every check that a feature row of a dataset view fails."""
    t = _t(spark, base)
    return DS.validate_features(t.products, t.dataset_features)


# ----------------------------------------------------------------- streams


def request_log_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the log into a fresh clean table and return that table."""
    run = job_folder(spark, "request-ingest")
    ST.run_ingest(spark, table_path(base, "request_log"), f"{run}/table", f"{run}/checkpoint")
    return ST.read_clean_requests(spark, f"{run}/table")


def layer_usage_hourly_stream(spark: SparkSession, base: str) -> DataFrame:
    run = job_folder(spark, "layer-usage")
    ST.run_layer_usage(spark, table_path(base, "request_log"), f"{run}/table", f"{run}/checkpoint")
    return ST.read_layer_usage(spark, f"{run}/table")


def request_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    run = job_folder(spark, "request-sessions")
    ST.run_ingest(spark, table_path(base, "request_log"), f"{run}/table", f"{run}/checkpoint", ["req_id", "user_name", "ts", "action"])
    return ST.sessionize(ST.read_clean_requests(spark, f"{run}/table"))


# ----------------------------------------------------------------- exports and rollouts


def priority_locate(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SPA.priority_locate(t.request_log, t.dependencies, t.products, t.parcels)


def document_export(spark: SparkSession, base: str) -> DataFrame:
    """Write every service section to a fresh folder and return what was written."""
    t = _t(spark, base)
    out = job_folder(spark, "documents")
    docs = RO.service_sections(t.products, t.product_edges, t.dependencies, t.principals)
    X.write_sections(docs, out)
    return X.read_sections(spark, out, docs.schema)


def product_catalog_export(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out = job_folder(spark, "product-catalog")
    docs = RO.catalog_section(t.products, t.product_edges)
    X.write_sections(docs, out)
    return X.read_sections(spark, out, docs.schema)


def environment_variants(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return X.environment_variants(RO.service_sections(t.products, t.product_edges, t.dependencies,
                                                      t.principals))


def service_documents_rollout(spark: SparkSession, base: str) -> DataFrame:
    """Generate all service documents, fill placeholders per environment, write env/service folders."""
    t = _t(spark, base)
    out = job_folder(spark, "rollout")
    docs = X.environment_variants(RO.service_sections(t.products, t.product_edges, t.dependencies,
                                                      t.principals))
    X.write_sections(docs, out, extra_partitions=("env",))
    return X.read_sections(spark, out, docs.schema)


def map_server_project_export(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out = job_folder(spark, "map-projects")
    docs = RO.project_sections(t.products, t.product_edges, t.principals)
    X.write_sections(docs, out)
    return X.read_sections(spark, out, docs.schema)


def service_configs(spark: SparkSession, base: str) -> DataFrame:
    """Write the permission and data services' documents, one folder per service and section, and return their entries."""
    t = _t(spark, base)
    out = job_folder(spark, "service-configs")
    entries = SC.service_configs(t.principals, t.products, t.product_edges, t.dependencies)
    write_partitioned(entries, out, ["service", "section"], "entry", form="text")
    return spark.read.schema(entries.select("entry", "service", "section").schema).text(out).select("service", "section", "entry")


def dataset_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Write a package per downloadable dataset and the quarantine of faulty features, and list the packages."""
    t = _t(spark, base)
    written = DL.write_packages(DL.reviewed_features(t.products, t.dataset_features), job_folder(spark, "downloads"))
    return DL.package_list(t.products, written)


# ----------------------------------------------------------------- reviews


def layer_usage_review(spark: SparkSession, base: str) -> DataFrame:
    """How often each live product was requested, to decide which layers to retire."""
    t = _t(spark, base)
    return R.layer_usage_review(t.request_log, t.products, t.product_edges)


def access_review(spark: SparkSession, base: str) -> DataFrame:
    """Which permissions are used, to withdraw the others."""
    t = _t(spark, base)
    return R.access_review(t.request_log, t.principals, t.products, t.product_edges, t.dependencies)


def parcel_history(spark: SparkSession, base: str) -> DataFrame:
    """Write every parcel's states with their periods of validity, and return that table."""
    history = H.parcel_history(_t(spark, base).parcels)
    out = job_folder(spark, "parcel-history")
    H.write_parcel_history(history, out)
    return spark.read.schema(history.schema).parquet(out)


def contiguous_cover(spark: SparkSession, base: str) -> DataFrame:
    """Write the connected region of every land-cover area, and return the regions with their size and extent."""
    return LU.region_sizes(stored(LU.cover_regions(_t(spark, base).land_cover), "cover-regions"))


def address_building_check(spark: SparkSession, base: str) -> DataFrame:
    """Buildings without an address, and addresses off any building, without a position or given twice."""
    t = _t(spark, base)
    return LU.address_building_check(t.addresses, t.land_cover)


def table_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Everything that depends on each database table, and how many users that concerns."""
    t = _t(spark, base)
    return IM.table_change_impact(t.products, t.product_edges, t.dependencies, t.principals)


def parcel_info_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the parcel service's full answer for every parcel, and return the table."""
    t = _t(spark, base)
    answers = PA.parcel_answers(t.parcels, t.municipalities, t.registry_districts, t.land_cover, t.addresses, t.place_names)
    out = job_folder(spark, "parcel-answers")
    PA.write_parcel_answers(answers, out)
    return spark.read.schema(answers.schema).parquet(out)


def cadastre_audit(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping parcels, rights without land, differing areas and parcels that lookups lose."""
    t = _t(spark, base)
    return PA.cadastre_audit(t.parcels, t.municipalities, t.registry_districts)


def parcel_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Who lives next door: the neighbours of every land parcel and their common border."""
    return PA.parcel_neighbours(_t(spark, base).parcels)
