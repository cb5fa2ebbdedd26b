"""Cadastre jobs: parcel geometry, land cover, rights, addresses and place names.

Each job answers for whole tables at once.  Where a parcel information
service would look up one parcel, these jobs produce the answer for every
parcel (or every requested key) in one distributed plan:
keys -> latest parcel version -> grid-cell candidate join -> exact predicate
-> aggregate by parcel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoledger.functions.text import strict_json
from geoledger.functions import geometry as G
from geoledger.operators import spatial_join as SJ

LAND_PARCEL = "Liegenschaft"

PARCEL_COLUMNS = ("egrid", "imported_at", "nummer", "art_txt", "flaechenmass", "bfs_nr",
                  "nbident", "geometrie_wkt", "srid")


GEOMETRY_COLUMNS = ("geometrie_wkt", "srid")


def latest_parcel_versions(parcels: DataFrame, columns=None) -> DataFrame:
    """One row per egrid: the version with the greatest ``imported_at``.

    Written as a grouped ``max_by`` so that Spark combines map-side before the
    shuffle; a parcel re-delivered many times never lands whole in one task.
    Rows equal in (egrid, imported_at) are copies, so the choice is exact.
    ``columns`` names the attributes to keep (default all).  The optimizer
    cannot prune fields out of the ``max_by`` struct, so naming only the
    needed ones is what keeps the Parquet scan narrow.
    """
    wanted = PARCEL_COLUMNS if columns is None else ("egrid", "imported_at", *columns)
    cols = [c for c in PARCEL_COLUMNS if c in wanted and c != "egrid"]
    latest = parcels.groupBy("egrid").agg(
        F.max_by(F.struct(*cols), F.col("imported_at")).alias("r"))
    return latest.select("egrid", *(F.col(f"r.{c}").alias(c) for c in cols))


def parcel_geometry(parcels: DataFrame, keep_raw: bool = False, columns=None) -> DataFrame:
    """Latest parcel versions with typed geometry (frame-shifted) and an error code."""
    cols = None if columns is None else (*GEOMETRY_COLUMNS, *columns)
    return G.with_geometry(latest_parcel_versions(parcels, cols), srid="srid", keep_raw=keep_raw)


def current_parcels(parcels: DataFrame, keep_raw: bool = False, columns=None) -> DataFrame:
    """Latest parcel versions whose geometry is usable, with ``columns`` (default all) kept.

    ``parcels`` can also be a stored result of this function, whose texts are not parsed again.
    """
    if "geom" in parcels.columns:
        return parcels
    return G.usable_rows(parcel_geometry(parcels, keep_raw, columns))


def parcel_geometry_table(parcels: DataFrame) -> DataFrame:
    """Typed parcel geometry: one row per egrid with envelope, area and error.

    Error rows keep their attributes but have NULL geometry measures.
    """
    g = parcel_geometry(parcels)
    ok = F.col("geom_error").isNull()

    def m(name, cast=None):
        c = F.col(f"geom.{name}")
        return F.when(ok, c.cast(cast) if cast else c).alias(name)

    return g.select(
        "egrid", "imported_at", "nummer", "art_txt", "flaechenmass", "bfs_nr", "nbident",
        F.when(ok, F.when(F.col("geom.n_parts") > 1, F.lit("MULTIPOLYGON"))
               .otherwise(F.lit("POLYGON"))).alias("geom_kind"),
        m("n_parts", "int"), m("n_holes", "int"), m("area"),
        m("xmin"), m("ymin"), m("xmax"), m("ymax"),
        F.col("geom_error").alias("error"),
        F.when(ok, F.col("geom")).alias("geom"))


def write_parcel_geometry(table: DataFrame, path: str, cell_size: float = 1000.0) -> None:
    """Write :func:`parcel_geometry_table` as the typed parcel table and its quarantine.

    Both come from one computation written once, partitioned by ``status``:
    ``status=usable`` holds the usable rows with their oriented geometry,
    ``status=quarantine`` the error rows.  Rows are range
    partitioned by grid cell of the envelope's lower-left corner (then egrid,
    so that no cell and no run of error rows lands whole in one task) and
    sorted by cell in each file, so readers of an area skip most files by
    their min/max statistics.
    """
    status = F.when(F.col("error").isNull(), F.lit("usable")).otherwise(F.lit("quarantine"))
    out = table.select("*", status.alias("status"),
                       F.floor(F.col("xmin") / cell_size).alias("cell_x"),
                       F.floor(F.col("ymin") / cell_size).alias("cell_y"))
    (out.repartitionByRange("status", "cell_x", "cell_y", "egrid")
     .sortWithinPartitions("cell_x", "cell_y", "egrid")
     .write.mode("overwrite").partitionBy("status").parquet(path))


def layer_geometry(df: DataFrame, wkt: str = "geometrie_wkt") -> DataFrame:
    """Rows of a polygon layer with usable (parseable, positive-area) geometry; a stored result of this function stays as it is."""
    if "geom" in df.columns:
        return df
    return G.usable_rows(G.with_geometry(df, wkt=wkt)).drop(wkt)


def geometry_measures(layer: DataFrame, key: str = "lc_id") -> DataFrame:
    """Area (net of holes) and envelope of every parseable polygon of a layer; zero area allowed."""
    g = G.with_geometry(layer)
    g = g.select(key, "art_txt", F.explode(F.filter(F.array("geom"), lambda x: x.isNotNull())).alias("geom"))
    return g.select(key, "art_txt", F.col("geom.area").alias("area"),
                    *(F.col(f"geom.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")))


def cover_parcel_overlay(land_cover: DataFrame, parcels: DataFrame,
                         cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Pairs of land-cover polygon and current parcel sharing more than touching, with area."""
    lc = layer_geometry(land_cover.select("lc_id", "geometrie_wkt"))
    pc = current_parcels(parcels, columns=()).select("egrid", "geom")
    return SJ.overlay_pairs(lc, pc, "lc_id", "egrid", cell_size).select("lc_id", "egrid", "area")


def land_cover_fractions(land_cover: DataFrame, parcels: DataFrame,
                         cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Area and share of each land-cover class on every parcel, largest class first.

    ``area_percent`` divides by the drawn (geometric) parcel area, not the
    registered one.  ``art`` is 1 on every row: the code marks a cover class
    as differing from the parcel's kind, which a cover class always does.
    """
    lc = layer_geometry(land_cover.select("lc_id", "art_txt", "geom" if "geom" in land_cover.columns else "geometrie_wkt"))
    pc = current_parcels(parcels, columns=()).select("egrid", "geom", F.col("geom.area").alias("parcel_area"))
    pairs = SJ.overlay_pairs(lc, pc, "lc_id", "egrid", cell_size)
    per_class = pairs.groupBy("egrid", "art_txt").agg(
        F.sum("area").alias("area"),
        (100 * F.sum(F.col("area") / F.col("parcel_area"))).alias("area_percent"))
    w = Window.partitionBy("egrid").orderBy(F.col("area").desc(), F.col("art_txt").asc_nulls_last())
    return per_class.select(
        "egrid", F.lit(1).alias("art"), "art_txt", "area", "area_percent",
        F.row_number().over(w).alias("pos"))


def _rights_pairs(parcels: DataFrame, cell_size: float) -> DataFrame:
    cur = current_parcels(parcels, columns=("nummer", "art_txt"))
    land = cur.filter(F.col("art_txt") == LAND_PARCEL).select(
        "egrid", "geom", F.col("nummer").alias("land_nummer"), F.col("art_txt").alias("land_art_txt"))
    rights = cur.filter(F.col("art_txt") != LAND_PARCEL).select(
        F.col("egrid").alias("right_egrid"), "geom",
        F.col("nummer").alias("right_nummer"), F.col("art_txt").alias("right_art_txt"))
    return SJ.overlay_pairs(land, rights, "egrid", "right_egrid", cell_size)


def rights_on_parcels(parcels: DataFrame, cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """For each land parcel, the independent rights overlapping it, largest shared area first."""
    p = _rights_pairs(parcels, cell_size)
    w = Window.partitionBy("egrid").orderBy(
        F.col("area").desc(), F.col("right_nummer").asc_nulls_last(), F.col("right_egrid"))
    return p.select("egrid", "right_egrid", F.col("right_nummer").alias("nummer"),
                    F.lit(1).alias("art"), F.col("right_art_txt").alias("art_txt"), "area",
                    F.row_number().over(w).alias("pos"))


def parcels_under_rights(parcels: DataFrame, cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """For each independent right, the land parcels beneath it, largest shared area first."""
    p = _rights_pairs(parcels, cell_size)
    w = Window.partitionBy("right_egrid").orderBy(
        F.col("area").desc(), F.col("land_nummer").asc_nulls_last(), F.col("egrid"))
    return p.select("right_egrid", "egrid", F.col("land_nummer").alias("nummer"),
                    F.lit(0).alias("art"), F.col("land_art_txt").alias("art_txt"), "area",
                    F.row_number().over(w).alias("pos"))


def parcel_place_names(parcels: DataFrame, place_names: DataFrame,
                       cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Place names overlapping each parcel, by name (NULL last) then id; duplicates kept."""
    pn = layer_geometry(place_names.select("pn_id", "flurname", "geometrie_wkt"))
    pc = current_parcels(parcels, columns=()).select("egrid", "geom")
    p = SJ.overlay_pairs(pc, pn, "egrid", "pn_id", cell_size)
    w = Window.partitionBy("egrid").orderBy(F.col("flurname").asc_nulls_last(), F.col("pn_id"))
    return p.select("egrid", "pn_id", "flurname", F.row_number().over(w).alias("pos"))


def address_points(addresses: DataFrame) -> DataFrame:
    """Distinct address rows with coordinates, as points ``px, py``."""
    return (addresses.dropDuplicates(["addr_id"])
            .filter(F.col("lage_x").isNotNull() & F.col("lage_y").isNotNull())
            .withColumn("px", F.col("lage_x")).withColumn("py", F.col("lage_y")))


def address_parcel_pairs(addresses: DataFrame, parcels: DataFrame,
                         cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Pairs of address and current parcel strictly containing it; boundary points excluded."""
    pts = address_points(addresses).select("addr_id", "px", "py")
    pc = current_parcels(parcels, columns=()).select("egrid", "geom")
    return SJ.contains_pairs(pc, pts, "egrid", "addr_id", cell_size).select("addr_id", "egrid")


def parcel_addresses(addresses: DataFrame, parcels: DataFrame,
                     cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Addresses strictly inside each parcel, ordered by street, then house number."""
    pts = address_points(addresses).select("addr_id", "px", "py", "strassenname", "hausnummer",
                                           "plz", "ortschaft")
    pc = current_parcels(parcels, columns=()).select("egrid", "geom")
    p = SJ.contains_pairs(pc, pts, "egrid", "addr_id", cell_size)
    w = Window.partitionBy("egrid").orderBy(
        F.col("strassenname").asc_nulls_last(), F.col("hausnummer").asc_nulls_last(), F.col("addr_id"))
    return p.select("egrid", "addr_id", "strassenname", "hausnummer", "plz", "ortschaft",
                    F.row_number().over(w).alias("pos"))


def _address_block(*parts):
    """Join address lines with CRLF; NULL when any part is NULL (as the text operator does)."""
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("\r\n"), p)
    return out


def parcel_details(parcels: DataFrame, municipalities: DataFrame,
                   registry_districts: DataFrame) -> DataFrame:
    """Registered area, kind code, registry district, and office and surveyor addresses per parcel."""
    p = latest_parcel_versions(parcels).select("egrid", "flaechenmass", "art_txt", "bfs_nr", "nbident")
    rd = registry_districts.select(
        "nbident", "aname",
        _address_block(F.col("amtschreiberei"), F.col("amt"),
                       F.concat(F.col("strasse"), F.lit(" "), F.coalesce(F.col("hausnummer"), F.lit(""))),
                       F.concat(F.col("plz").cast("string"), F.lit(" "), F.col("ortschaft")))
        .alias("grundbuchamt"))
    mu = municipalities.select(
        "bfs_nr",
        _address_block(F.col("firma"), F.coalesce(F.col("firma_zusatz"), F.lit("")),
                       F.concat(F.col("strasse"), F.lit(" "), F.col("hausnummer")),
                       F.concat(F.col("plz").cast("string"), F.lit(" "), F.col("ortschaft")))
        .alias("nfgeometer"))
    j = p.join(rd, "nbident").join(mu, "bfs_nr")
    return j.select("egrid", "flaechenmass",
                    F.when(F.col("art_txt") == LAND_PARCEL, 0).otherwise(1).alias("art"),
                    F.col("aname").alias("grundbuch"), "grundbuchamt", "nfgeometer")


def _describe(pairs: DataFrame, parcels_cur: DataFrame, municipalities: DataFrame,
              registry_districts: DataFrame) -> DataFrame:
    mu = municipalities.select(
        "bfs_nr", F.concat(F.col("gemeindename"), F.lit(" ("), F.col("bfs_nr").cast("string"),
                           F.lit(")")).alias("gemeinde"))
    rd = registry_districts.select("nbident", F.col("aname").alias("grundbuch"))
    pc = parcels_cur.select("egrid", "nummer", "art_txt", "flaechenmass", "bfs_nr", "nbident",
                            *(F.col(f"geom.{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")))
    j = pairs.join(pc, "egrid").join(mu, "bfs_nr").join(rd, "nbident")
    return j.select("req_id", "egrid", "nummer", "art_txt", "flaechenmass", "gemeinde", "grundbuch",
                    "xmin", "ymin", "xmax", "ymax")


def identify_clicks(request_log: DataFrame) -> DataFrame:
    """Distinct identify requests with a click point ``px, py``."""
    return (request_log.filter((F.col("action") == "identify") & F.col("x").isNotNull()
                               & F.col("y").isNotNull())
            .select("req_id", "client", "resolution", F.col("x").alias("px"), F.col("y").alias("py"))
            .dropDuplicates(["req_id"]))


def distance_join(request_log: DataFrame, parcels: DataFrame, radius: float = 1.0,
                  cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Identify clicks and current parcels within ``radius`` metres, with the distance."""
    pts = identify_clicks(request_log).select("req_id", "px", "py")
    pc = current_parcels(parcels, columns=()).select("egrid", "geom")
    return SJ.distance_pairs(pts, pc, "req_id", "egrid", radius, cell_size).select(
        "req_id", "egrid", "distance")


def parcels_at_points(request_log: DataFrame, parcels: DataFrame, municipalities: DataFrame,
                      registry_districts: DataFrame, radius: float = 0.3,
                      cell_size: float = SJ.DEFAULT_CELL) -> DataFrame:
    """Parcels within ``radius`` of each identify click, with their descriptive columns."""
    pts = identify_clicks(request_log).select("req_id", "px", "py")
    cur = current_parcels(parcels)
    pairs = SJ.distance_pairs(pts, cur.select("egrid", "geom"), "req_id", "egrid", radius,
                              cell_size).select("req_id", "egrid")
    return _describe(pairs, cur, municipalities, registry_districts)


def parcels_by_id(request_log: DataFrame, parcels: DataFrame, municipalities: DataFrame,
                  registry_districts: DataFrame) -> DataFrame:
    """The parcel named by each locate request's egrid, with the same columns as the click lookup."""
    keys = (request_log.filter(F.col("action") == "locate")
            .select("req_id", F.try_variant_get(strict_json(F.col("payload")), "$.egrid", "variant").alias("named"))
            .filter(F.schema_of_variant("named") == "STRING")
            .select("req_id", F.try_variant_get("named", "$", "string").alias("egrid"))
            .select("req_id", "egrid").dropDuplicates(["req_id"]))
    # Only the versions of requested parcels are parsed.
    cur = current_parcels(parcels.join(keys.select("egrid").distinct(), "egrid", "left_semi"))
    return _describe(keys, cur, municipalities, registry_districts)


def simplify_input(parcels: DataFrame) -> DataFrame:
    """Latest usable parcel versions with their stored vertex order, flattened for simplification."""
    cur = current_parcels(parcels, keep_raw=True, columns=())
    return cur.select("egrid", G.flat_coordinates(F.col("geom_raw")).alias("coords"))
