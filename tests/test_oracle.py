"""Each job with a DuckDB statement of its result returns exactly those rows."""

import pytest

from ledgerloom import jobs
from ledgerloom.plans.oracle import oracle_queries

from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_duckdb(spark, sf01, name):
    got = rows_of(getattr(jobs, name)(spark, sf01))
    want = duck_rows(sf01, oracle_queries()[name])
    assert len(got) == len(want)
    assert got == want
