"""Plan checks: spatial jobs join on grid cells, never on a Cartesian product or nested loop,
and no job evaluates a row-at-a-time Python UDF."""

from __future__ import annotations

import pytest

from geoledger import jobs

SPATIAL = ["overlay_join", "land_cover_fractions", "contains_join", "distance_join", "rights_on_parcels",
           "parcel_place_names", "municipality_lookup", "features_in_extents", "identify_features",
           "parcels_at_points"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SPATIAL)
def test_spatial_jobs_use_equi_joins(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["parcel_geometry_ingest", "overlay_join", "contains_join"])
def test_scans_read_only_needed_columns(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "parcels.parquet" in line:
            assert "imported_at" in line and "geometrie_wkt" in line
            assert "flaechenmass" not in line or name == "parcel_geometry_ingest"
