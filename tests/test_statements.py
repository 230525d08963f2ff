"""Every job that a DuckDB statement describes returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from snapmart import jobs
from snapmart.plans import sql
from tests.helpers import bag, duckdb_over, run_sql, spark_bag

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_statement(spark, request, which, name):
    tables = request.getfixturevalue(which)
    cols, rows = run_sql(duckdb_over(tables), sql.statement(name))
    got = getattr(jobs, name)(spark, tables)
    assert got.columns == cols
    assert spark_bag(got) == bag(rows)
