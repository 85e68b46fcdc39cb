"""Copies of a customer whose names differ only in their white space."""

import os

import pytest

from ledgerloom import jobs

CODE = 39000001

# Each job with the number of its rows that name the customer.
JOBS = {
    "build_dim_customers": 1,
    "customer_city_review": 0,
    "channel_revenue_rollup": 0,
    "customer_revenue_rank": 0,
    "customer_orders": 0,
    "customer_upsert_changes": 1,
    "customer_revenue_rank_dense": 0,
    "customers_sorted_preview": 1,
    "customers_without_orders": 1,
    "sales_view": 0,
    "unknown_customer_facts": 0,
    "warehouse_load": 0,
}


@pytest.fixture(scope="module")
def source(spark, sf001, tmp_path_factory):
    """The smallest extract, with two copies of one customer that are made up for the
    test; the second has a non-breaking space in its name."""
    folder = tmp_path_factory.mktemp("extract")
    for name in os.listdir(sf001):
        if name != "child_customers.parquet":
            os.symlink(f"{sf001}/{name}", folder / name)
    rows = [(str(CODE), "  hARBOR cORNER sHOP  ", "Vallon"), (str(CODE), "Harbor\u00a0 Corner Shop", "Vallon")]
    spark.createDataFrame(rows, "customer_id string, customer_name string, city string").write.parquet(
        str(folder / "child_customers.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_copies_that_differ_in_white_space_are_one_customer(spark, source, name):
    rows = getattr(jobs, name)(spark, source).collect()
    assert sum(CODE in tuple(r) for r in rows) == JOBS[name]
