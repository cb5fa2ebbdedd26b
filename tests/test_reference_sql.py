"""Every query that has a reference statement returns what the statement returns.

The statements are plain DuckDB SQL over the input tables; they share no code
with the Spark plans, so agreement checks the plans against an independent
reading of each query's definition.  Both the mid-size tables and the small
tables full of nulls, copies and repeated keys are used.
"""

from __future__ import annotations

import pytest

from geoledger import jobs
from geoledger.plans import reference_sql, reference_sql_names
from tests.compare import diff_rows
from tests.conftest import duckdb_over

NAMES = reference_sql_names()


def _check(spark, folder, name):
    got_df = getattr(jobs, name)(spark, folder)
    con = duckdb_over(folder)
    res = con.execute(reference_sql(name))
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert got_df.columns == want_cols
    problems = diff_rows(got_df.collect(), want)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_mid_tables(spark, sf_mid, name):
    _check(spark, sf_mid, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_tables(spark, odd, name):
    _check(spark, odd, name)
