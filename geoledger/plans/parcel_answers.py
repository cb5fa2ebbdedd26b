"""A parcel service's full answers, and the checks that find parcels for which it would have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions import geometry as G
from geoledger.operators import spatial_join as SJ
from geoledger.plans import cadastre as C
from geoledger.plans import spatial as SPA
from geoledger.session import stored

COVER = "array<struct<art_txt:string,area:double,area_percent:double>>"
ADDRESSES = "array<struct<strassenname:string,hausnummer:string,plz:int,ortschaft:string>>"
RELATED = "array<struct<egrid:string,nummer:string,art_txt:string,area:double>>"


def _listed(rows: DataFrame, key: str, name: str, item: Column) -> DataFrame:
    """The items of each parcel in the order of ``pos``; what lies on one parcel is one answer."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", item.alias("item"))))
    return rows.groupBy(F.col(key).alias("egrid")).agg(F.transform(ordered, lambda x: x["item"]).alias(name))


def parcel_answers(parcels: DataFrame, municipalities: DataFrame, registry_districts: DataFrame, land_cover: DataFrame,
                   addresses: DataFrame, place_names: DataFrame) -> DataFrame:
    """One document per current parcel with everything that the parcel service tells about it.

    ``related`` lists the rights on a land parcel, or the land parcels under a right.  Parcels of an unknown
    municipality or registry district are left out, as the service does not find them (see :func:`cadastre_audit`).
    """
    current = stored(C.current_parcels(parcels, columns=("nummer", "art_txt", "flaechenmass", "bfs_nr")), "current-parcels")
    cover = stored(C.layer_geometry(land_cover.select("lc_id", "art_txt", "geometrie_wkt")), "land-cover")
    names = municipalities.select("bfs_nr", F.concat("gemeindename", F.lit(" ("), F.col("bfs_nr").cast("string"), F.lit(")")).alias("gemeinde"))
    base = (current.join(names, "bfs_nr")
            .join(C.parcel_details(parcels, municipalities, registry_districts).select("egrid", "grundbuch", "grundbuchamt", "nfgeometer"), "egrid")
            .select("egrid", "nummer", "art_txt", "flaechenmass", "gemeinde", "grundbuch", "grundbuchamt", "nfgeometer",
                    *(F.col(f"geom.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax"))))
    other = [F.struct(F.col(e).alias("egrid"), "nummer", "art_txt", "area") for e in ("right_egrid", "egrid")]
    parts = [
        (SPA.simplified_export(parcels), None),
        (_listed(C.land_cover_fractions(cover, current), "egrid", "land_cover", F.struct("art_txt", "area", "area_percent")), COVER),
        (_listed(C.parcel_addresses(addresses, current), "egrid", "addresses", F.struct("strassenname", "hausnummer", "plz", "ortschaft")), ADDRESSES),
        (_listed(C.rights_on_parcels(current), "egrid", "related", other[0])
         .union(_listed(C.parcels_under_rights(current), "right_egrid", "related", other[1])), RELATED),
        (_listed(C.parcel_place_names(current, place_names), "egrid", "place_names", F.col("flurname")), "array<string>"),
    ]
    for part, kind in parts:
        base = base.join(part, "egrid", "left")
        if kind:
            base = base.withColumn(part.columns[1], F.coalesce(F.col(part.columns[1]).cast(kind), F.array().cast(kind)))
    return base


def write_parcel_answers(answers: DataFrame, path: str) -> None:
    """Write the answers sorted by ``egrid``: a reader of one parcel skips all other files and row groups by their statistics."""
    # Range partitioning reads its input twice, first to find the ranges.
    (stored(answers, "parcel-answers").repartitionByRange("egrid").sortWithinPartitions("egrid")
     .write.mode("overwrite").option("parquet.block.size", 8 << 20).parquet(path))


def cadastre_audit(parcels: DataFrame, municipalities: DataFrame, registry_districts: DataFrame, rounding: float = 0.5,
                   least: float = 0.01) -> DataFrame:
    """Findings on the current parcels, as (rule, egrid, amount in m²).

    ``land_overlap``, ``right_without_land`` and ``outside_municipality`` compare areas, of which up to ``least`` counts as none.
    ``area_differs`` tells registered from drawn area beyond ``rounding``.  ``missing_area``, ``unknown_municipality`` and ``unknown_district``
    have no amount.  A municipality without a usable polygon is not checked.
    """
    current = C.current_parcels(parcels, columns=("art_txt", "flaechenmass", "bfs_nr", "nbident"))
    land = current.filter(F.col("art_txt") == C.LAND_PARCEL).select("egrid", "geom")
    other = land.withColumnRenamed("egrid", "other")
    rights = current.filter(F.col("art_txt") != C.LAND_PARCEL).select("egrid", "geom")
    overlaps = (SJ.envelope_pairs(*(d.select(d.columns[0], *(F.col(f"geom.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax"))) for d in (land, other)), "egrid", "other")
                .filter("egrid < other").join(land, "egrid").join(other.withColumnRenamed("geom", "other_geom"), "other")
                .select("egrid", "other", G.overlay_area(F.col("geom"), F.col("other_geom")).alias("area")).filter(F.col("area") > least))
    overlap = (overlaps.select(F.explode(F.array("egrid", "other")).alias("egrid"), "area").groupBy("egrid").agg(F.sum("area").alias("amount")))
    grounded = SJ.overlay_pairs(rights, other, "egrid", "other", min_area=least).select("egrid")
    bounds = C.layer_geometry(municipalities.select("bfs_nr", "geometrie_wkt")).withColumnRenamed("geom", "bounds")
    # There are few municipalities and districts, each with very many parcels: they go to the parcels, which stay where they are.
    outside = (current.join(F.broadcast(bounds), "bfs_nr").select("egrid", (F.col("geom.area") - G.overlay_area(F.col("geom"), F.col("bounds"))).alias("amount"))
               .filter(F.col("amount") > least))
    registered = F.col("flaechenmass") - F.col("geom.area")
    none = F.lit(None).cast("double")
    findings = {
        "land_overlap": overlap,
        "right_without_land": rights.join(grounded, "egrid", "left_anti").select("egrid", "geom.area"),
        "outside_municipality": outside,
        "area_differs": current.filter(F.abs(registered) > rounding).select("egrid", registered),
        "missing_area": current.filter(F.col("flaechenmass").isNull()).select("egrid", none),
        "unknown_municipality": current.join(F.broadcast(municipalities.select("bfs_nr")), "bfs_nr", "left_anti").select("egrid", none),
        "unknown_district": current.join(F.broadcast(registry_districts.select("nbident")), "nbident", "left_anti").select("egrid", none),
    }
    rows = [found.toDF("egrid", "amount").select(F.lit(rule).alias("rule"), "egrid", "amount") for rule, found in findings.items()]
    result = rows[0]
    for more in rows[1:]:
        result = result.union(more)
    return result


def parcel_neighbours(parcels: DataFrame, distance: float = 0.01, least: float = 0.1, cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """The neighbours of every land parcel with the length of their common border in metres.

    A stretch is common if the other boundary lies within ``distance``.  Parcels that share ``least`` metres or less, such as a corner,
    are no neighbours.  Each pair appears in both directions, measured along the first parcel's boundary.
    """
    land = C.current_parcels(parcels, columns=("nummer", "art_txt")).filter(F.col("art_txt") == C.LAND_PARCEL)
    own = land.select("egrid", "geom")
    other = land.select(F.col("egrid").alias("neighbour"), F.col("nummer").alias("neighbour_nummer"), F.col("geom").alias("neighbour_geom"))
    envelopes = [land.select(F.col("egrid").alias(key), *(F.col(f"geom.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax"))) for key in ("egrid", "neighbour")]
    pairs = (SJ.envelope_pairs(*envelopes, "egrid", "neighbour", cell_size, margin=distance).filter("egrid <> neighbour")
             .join(own, "egrid").join(other, "neighbour"))
    border = F.filter(F.array(G.common_border(F.col("geom"), F.col("neighbour_geom"), distance)), lambda x: x > least)
    return pairs.select("egrid", "neighbour", "neighbour_nummer", F.explode(border).alias("border"))
