"""Land-cover areas as the ground has them: connected regions, and buildings with their addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.functions import geometry as G
from geoledger.operators import spatial_join as SJ
from geoledger.operators.components import components
from geoledger.plans import cadastre as C
from geoledger.session import stored

ENVELOPE = ("xmin", "ymin", "xmax", "ymax")
BUILDING = "building"
#: Surveyed coordinates have whole millimetres; as binary numbers they are off by less than this.
ROUNDING = 1e-6


def cover_regions(land_cover: DataFrame, gap: float = 0.001, cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """The connected region of every land-cover area: areas of one class that overlap, touch or lie within ``gap`` metres.

    Returns ``lc_id``, ``region_id`` (least ``lc_id`` of the region), ``art_txt``, ``area`` and the area's envelope.  Rows without class or
    usable polygon are left out.
    """
    areas = stored(C.layer_geometry(land_cover.filter(F.col("art_txt").isNotNull()).select("lc_id", "art_txt", "geometrie_wkt")), "cover-areas")
    left, right = (areas.select(F.col("lc_id").alias(key), F.col("art_txt").alias(f"{key}_class"), F.col("geom").alias(f"{key}_geom")) for key in ("a", "b"))
    envelopes = [areas.select(F.col("lc_id").alias(key), *(F.col(f"geom.{c}").alias(c) for c in ENVELOPE)) for key in ("a", "b")]
    links = (SJ.envelope_pairs(*envelopes, "a", "b", cell_size, margin=gap + ROUNDING).filter("a < b")
             .join(left, "a").join(right, "b").filter(F.col("a_class") == F.col("b_class"))
             .filter(G.polygons_within(F.col("a_geom"), F.col("b_geom"), gap + ROUNDING)).select("a", "b"))
    regions = components(links).withColumnRenamed("id", "lc_id")
    return areas.join(regions, "lc_id", "left").select(
        "lc_id", F.coalesce("component_id", "lc_id").alias("region_id"), "art_txt", "geom.area", *(f"geom.{c}" for c in ENVELOPE))


def region_sizes(regions: DataFrame) -> DataFrame:
    """One row per connected region with its number of areas, total area and envelope."""
    return regions.groupBy("region_id").agg(
        F.min("art_txt").alias("art_txt"), F.count(F.lit(1)).alias("n_areas"), F.sum("area").alias("area"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def address_building_check(addresses: DataFrame, land_cover: DataFrame, cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Findings of a comparison of building addresses with surveyed buildings, as (rule, object_id).

    ``building_without_address`` and ``address_off_building`` come from one spatial join, in which the edge of a building belongs to it and its courtyards do not.
    ``address_without_position`` lacks a coordinate.  ``repeated_address`` has the street, number, postcode and place of another one; case
    and outer blanks do not matter, and incomplete addresses never count.
    """
    known = addresses.dropDuplicates(["addr_id"])
    points = C.address_points(addresses).select("addr_id", "px", "py")
    buildings = C.layer_geometry(land_cover.filter(F.col("art_txt") == BUILDING).select("lc_id", "geometrie_wkt"))
    on = stored(SJ.contains_pairs(buildings, points, "lc_id", "addr_id", cell_size, boundary=True).select("lc_id", "addr_id"), "addresses-on-buildings")
    text = [F.lower(F.trim(c)).alias(c) for c in ("strassenname", "hausnummer", "ortschaft")]
    written = known.select("addr_id", *text, "plz").dropna()
    place = ["strassenname", "hausnummer", "ortschaft", "plz"]
    repeated = written.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    findings = {
        "building_without_address": buildings.join(on, "lc_id", "left_anti").select("lc_id"),
        "address_off_building": points.join(on, "addr_id", "left_anti").select("addr_id"),
        "address_without_position": known.filter(F.col("lage_x").isNull() | F.col("lage_y").isNull()).select("addr_id"),
        "repeated_address": written.join(repeated, place, "left_semi").select("addr_id"),
    }
    rows = [ids.select(F.lit(rule).alias("rule"), F.col(ids.columns[0]).alias("object_id")) for rule, ids in findings.items()]
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])
