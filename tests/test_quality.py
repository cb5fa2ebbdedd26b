"""Catalog checks: the set of (rule, object) findings equals an independent DuckDB reading.

The detail text of a finding is free, so only the identifying columns are compared.
"""

from __future__ import annotations

import pytest

from geoledger import jobs
from tests.conftest import duckdb_over

AUDIT = r"""
WITH ds AS (SELECT * FROM products WHERE dtype = 'datasetview'),
complete AS (
    SELECT dp_id FROM ds
    WHERE db_service_url IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
      AND geo_field_name IS NOT NULL AND geo_type IS NOT NULL AND geo_epsg_code IS NOT NULL
)
SELECT 'incomplete_geometry' AS rule, dp_id AS object FROM ds
WHERE geo_field_name IS NULL OR geo_type IS NULL OR geo_epsg_code IS NULL
UNION
SELECT 'missing_type', dp_id FROM ds, unnest(ds.fields) AS u(f) WHERE u.f.exposed AND u.f.type_name IS NULL
UNION
SELECT 'competing_dependencies', u.l.dsv_id || '|' || d.dtype
FROM dependencies d, unnest(d.links) AS u(l) WHERE u.l.relation_type = '1_display'
GROUP BY u.l.dsv_id, d.dtype HAVING count(DISTINCT d.dep_id) > 1
UNION
SELECT 'ambiguous_database', d.dep_id
FROM dependencies d, unnest(d.links) AS u(l)
JOIN products p ON p.dp_id = u.l.dsv_id AND p.dtype = 'datasetview'
WHERE d.dtype = 'featureinfo' AND u.l.relation_type = '2_data' AND p.db_service_url IS NOT NULL
GROUP BY d.dep_id HAVING count(DISTINCT p.db_service_url) > 1
UNION
SELECT 'dangling_child', e.parent_id || '>' || coalesce(e.child_id, '')
FROM product_edges e LEFT JOIN products p ON p.dp_id = e.child_id
WHERE p.dp_id IS NULL OR (p.dtype = 'datasetview' AND p.dp_id NOT IN (SELECT dp_id FROM complete))
"""

LOAD = r"""
SELECT 'products' AS table_name, dp_id AS object_id, 'duplicate_id' AS rule FROM products GROUP BY dp_id HAVING count(*) > 1
UNION SELECT 'dependencies', dep_id, 'duplicate_id' FROM dependencies GROUP BY dep_id HAVING count(*) > 1
UNION SELECT 'principals', principal_id, 'duplicate_id' FROM principals GROUP BY principal_id HAVING count(*) > 1
UNION SELECT 'products', dp_id, 'unknown_dtype' FROM products
      WHERE dtype IS NULL OR dtype NOT IN ('datasetview', 'rasterview', 'extwms', 'facadelayer', 'layergroup', 'map')
UNION SELECT 'dependencies', dep_id, 'unknown_dtype' FROM dependencies
      WHERE dtype IS NULL OR dtype NOT IN ('featureinfo', 'report', 'ccc')
UNION SELECT 'product_edges', e.parent_id || '>' || coalesce(e.child_id, ''), 'dangling_child' FROM product_edges e
      WHERE e.child_id IS NULL OR e.child_id NOT IN (SELECT dp_id FROM products)
         OR e.parent_id NOT IN (SELECT dp_id FROM products)
UNION SELECT 'principals', r.principal_id, 'dangling_grant' FROM principals r, unnest(r.grants) AS u(g)
      WHERE u.g.product_id IS NULL OR u.g.product_id NOT IN (SELECT dp_id FROM products)
UNION SELECT 'principals', p.principal_id, 'dangling_member' FROM principals p, unnest(p.group_ids) AS u(g)
      WHERE u.g IS NULL OR u.g NOT IN (SELECT principal_id FROM principals WHERE kind = 'group')
UNION SELECT 'principals', p.principal_id, 'dangling_member' FROM principals p, unnest(p.role_ids) AS u(r)
      WHERE u.r IS NULL OR u.r NOT IN (SELECT principal_id FROM principals WHERE kind = 'role')
"""


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_catalog_audit_findings(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r["rule"], r["object"]) for r in jobs.catalog_audit(spark, base).collect()}
    want = set(duckdb_over(base).execute(AUDIT).fetchall())
    assert got == want


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_catalog_load_findings_except_json(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = jobs.catalog_load_validate(spark, base).collect()
    got = {(r["table_name"], r["object_id"], r["rule"]) for r in rows if r["rule"] != "bad_json"}
    want = set(duckdb_over(base).execute(LOAD).fetchall())
    assert got == want
