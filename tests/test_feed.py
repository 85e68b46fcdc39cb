"""The change feed, the totals kept from it, and loads into a standing warehouse."""

import pytest

from ledgerloom import jobs
from ledgerloom.plans.model import StarModel


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    return jobs._run_increments(spark, sf001, keep_feed=True)


def test_a_second_load_of_a_standing_warehouse_changes_nothing(spark, sf001):
    rows = {(r.run, r.table_name): (r.rows, r.changed_rows) for r in jobs.warehouse_load(spark, sf001).collect()}
    m = StarModel(spark, sf001)
    assert rows[2, "fact_orders"][0] == m.gold_fact.count()
    assert rows[1, "dim_customers"][0] == m.dim_customers.count()
    for table in ("dim_customers", "dim_products", "dim_prices", "fact_orders"):
        assert rows[3, table] == (rows[2, table][0], 0)
