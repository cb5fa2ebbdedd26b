"""Services whose result is approximate or free in format, checked against brute-force versions."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.operators import reproject as RP
from geoledger.sources.tables import read_table
from tests.conftest import duckdb_over

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def test_projection_centre_maps_to_the_old_bern_observatory(spark):
    df = spark.createDataFrame([(2600000.0, 1200000.0)], "x double, y double")
    got = df.select(RP.lv95_to_wgs84(F.array(F.struct("x", "y")))[0].alias("v")).first()["v"]
    # The grid's projection centre lies at about 7.43864 E, 46.95108 N in WGS84.
    assert got["lon"] == pytest.approx(7.43864, abs=2e-5)
    assert got["lat"] == pytest.approx(46.95108, abs=2e-5)


def _rings(wkt):
    """Parts > rings > [(x, y)] of POLYGON / MULTIPOLYGON text, or None."""
    if wkt is None:
        return None
    text = re.sub(r"\s+", " ", wkt.strip().upper())
    text = re.sub(r" ?([(),]) ?", r"\1", text)
    m = re.fullmatch(r"POLYGON\((\(.*\))\)", text) or re.fullmatch(r"MULTIPOLYGON\((\(\(.*\)\))\)", text)
    if not m:
        return None
    body = m.group(1)
    parts_txt = [body] if text.startswith("POLYGON") else body[1:-1].split(")),((")
    parts = []
    for p in parts_txt:
        p = p.strip("()") if text.startswith("MULTIPOLYGON") else p[1:-1]
        rings = []
        for r in p.split("),("):
            pts = []
            for t in r.strip("()").split(","):
                if not re.fullmatch(f"{_NUM} {_NUM}", t):
                    return None
                x, y = t.split(" ")
                pts.append((float(x), float(y)))
            if len(pts) < 4 or pts[0] != pts[-1]:
                return None
            rings.append(pts)
        parts.append(rings)
    return parts


def _area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def _dp(pts, tol):
    """Recursive Douglas-Peucker: indices kept between the two ends."""
    def dist(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        ll = dx * dx + dy * dy
        t = 0.0 if ll == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / ll))
        return math.hypot(p[0] - (a[0] + t * dx), p[1] - (a[1] + t * dy))

    def rec(i, j):
        if j <= i + 1:
            return []
        k = max(range(i + 1, j), key=lambda m: dist(pts[m], pts[i], pts[j]))
        if dist(pts[k], pts[i], pts[j]) > tol:
            return rec(i, k) + [k] + rec(k, j)
        return []
    return [0] + rec(0, len(pts) - 1) + [len(pts) - 1]


def test_simplified_export_matches_a_recursive_douglas_peucker(spark, sf_mid):
    tol = 0.01
    rows = read_table(spark, sf_mid, "parcels").collect()
    latest = {}
    for r in rows:
        if r["egrid"] not in latest or r["imported_at"] > latest[r["egrid"]]["imported_at"]:
            latest[r["egrid"]] = r
    want = {}
    for egrid, r in latest.items():
        parts = _rings(r["geometrie_wkt"])
        if parts is None:
            continue
        dx, dy = (2000000.0, 1000000.0) if r["srid"] == 21781 else (0.0, 0.0)
        parts = [[[(x + dx, y + dy) for x, y in ring] for ring in p] for p in parts]
        if not sum(abs(_area(p[0])) - sum(abs(_area(h)) for h in p[1:]) for p in parts) > 0:
            continue
        out = []
        for p in parts:
            kept = []
            for i, ring in enumerate(p):
                idx = _dp(ring, tol)
                if len(idx) < 4:
                    if i == 0:
                        break
                    continue
                kept.append([ring[k] for k in idx])
            if kept:
                out.append(kept)
        want[egrid] = out or None
    got = {r["egrid"]: _rings(r["wkt"]) if r["wkt"] else None
           for r in jobs.simplified_export(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    for egrid, parts in want.items():
        g = got[egrid]
        assert (g is None) == (parts is None), egrid
        if parts is None:
            continue
        assert [[len(r) for r in p] for p in g] == [[len(r) for r in p] for p in parts], egrid
        for gp, wp in zip(g, parts):
            for gr, wr in zip(gp, wp):
                for a, b in zip(gr, wr):
                    assert a[0] == pytest.approx(b[0], abs=1e-6) and a[1] == pytest.approx(b[1], abs=1e-6)


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_distinct_users_per_layer_within_its_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = dict(((r[0]), (r[1], r[2])) for r in duckdb_over(base).execute("""
        SELECT x.layer, count(DISTINCT r.user_name), count(DISTINCT r.req_id)
        FROM request_log r, unnest(r.layers) AS x(layer)
        WHERE r.action = 'getmap' AND r.user_name IS NOT NULL AND x.layer IS NOT NULL
        GROUP BY x.layer""").fetchall())
    got = {r["layer"]: (r["users_est"], r["requests"])
           for r in jobs.distinct_users_per_layer_approx(spark, base).collect()}
    assert got.keys() == exact.keys()
    for layer, (users, reqs) in exact.items():
        est, got_reqs = got[layer]
        assert got_reqs == reqs
        assert abs(est - users) <= (1 if users < 20 else 0.05 * users)


def test_days_are_utc_whatever_the_session_time_zone(spark, sf_mid):
    def rows():
        df = jobs.user_activity_daily(spark, sf_mid).select("day", "user_name", "requests")
        return sorted(map(tuple, df.collect()), key=str)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == rows()


def test_address_merge_empties_a_bucket_whose_addresses_are_all_deleted(spark, tmp_path):
    from geoledger.plans import edits as ED

    # Made-up addresses and edit requests: both addresses are deleted, a third is created.
    addresses = spark.createDataFrame(
        [(1, "Weg", "1", 4500, "Ort", 1.0, 2.0), (2, "Weg", "2", 4500, "Ort", 3.0, 4.0)],
        "addr_id long, strassenname string, hausnummer string, plz int, ortschaft string, "
        "lage_x double, lage_y double")
    log = spark.createDataFrame(
        [(10, "2026-01-01 10:00:00", "edit", '{"op": "delete", "id": 1}', 200),
         (11, "2026-01-01 10:01:00", "edit", '{"op": "delete", "id": 2}', 200),
         (12, "2026-01-01 10:02:00", "edit", '{"op": "create", "id": 3, "attrs": {"strassenname": "Neu"}}', 200),
         (13, "2026-01-01 10:03:00", "edit", '{"op": "update", "id": 3', 200)],
        "req_id long, ts string, action string, payload string, status int").selectExpr(
        "req_id", "cast(ts as timestamp) as ts", "action", "payload", "status")
    table = str(tmp_path / "addresses")
    ED.write_address_table(addresses, table)
    ED.merge_address_edits(log, table)
    got = [(r["addr_id"], r["strassenname"]) for r in ED.read_address_table(spark, table).collect()]
    assert got == [(3, "Neu")]
    ED.merge_address_edits(log, table)
    assert [(r["addr_id"], r["strassenname"]) for r in ED.read_address_table(spark, table).collect()] == got
    assert [r["req_id"] for r in spark.read.parquet(table + "_rejects").collect()] == [13]
