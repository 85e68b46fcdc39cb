"""Order lines are moved and stored no more often than their tables need."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import orders as ords
from ledgerloom.plans import pipeline as pipe
from ledgerloom.plans.model import StarModel
from ledgerloom.sources.warehouse import Warehouse

from tests.conftest import rows_of


@pytest.fixture(scope="module")
def model(spark, sf001):
    return StarModel(spark, sf001)


def test_the_stored_monthly_fact_moves_lines_once(spark, model, scratch):
    silver = Warehouse(spark, scratch).overwrite(model.silver_orders, "silver", "orders")
    fact = ords.monthly_fact_by_month(silver)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert rows_of(fact) == rows_of(ords.monthly_fact(silver))


def test_checked_lines_are_staged_without_a_second_copy_of_their_fields(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    pipe.write_checked(wh, model.order_lines_checked, pipe.BACKFILL_BATCH)
    assert not [c for c in wh.read("staging", "checked_orders").columns if c.startswith("_t_")]
    assert rows_of(pipe.silver_lines(wh).select(*ords.SILVER_COLUMNS)) == rows_of(model.silver_orders)


def test_stage_counts_read_the_raw_lines_once(spark, sf001, model):
    counts = jobs.stage_row_counts(spark, sf001)
    assert not [f for f in counts.inputFiles() if "order_lines" in f]
    raw = model.t.order_lines
    bronze = counts.filter(F.col("stage") == "bronze").first()
    assert (bronze.rows, bronze.distinct_rows) == (raw.count(), raw.distinct().count())


def test_silver_lines_are_stored_sorted(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    pipe.write_checked(wh, model.order_lines_checked, pipe.BACKFILL_BATCH)
    lines = pipe.silver_lines(wh).select(F.input_file_name(), "product_code", "customer_code")
    in_file = {}
    for file, *key in lines.collect():
        in_file.setdefault(file, []).append((key[0], key[1] is not None, key[1] or 0))
    assert in_file and all(keys == sorted(keys) for keys in in_file.values())


REPORTS = ["customer_cohorts", "division_revenue", "quarterly_division_pivot", "revenue_by_origin", "running_customer_revenue"]


@pytest.mark.parametrize("name", REPORTS)
def test_landed_lines_are_not_gathered_by_file(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(order_id#" in plan
    assert not re.search(r"Exchange hashpartitioning\(file_name#\d+, file_modified#", plan)


def test_tasks_grow_in_number_with_the_lines(spark, model, monkeypatch):
    lines = model.t.order_lines
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ords, "LINES_PER_TASK", lines.count() // (3 * cores))
    found = ords.without_copies(lines, lines)
    assert 3 * cores <= found.rdd.getNumPartitions() <= ords.MOST_TASKS
    assert rows_of(found) == rows_of(lines.distinct())


@pytest.mark.parametrize("name", REPORTS)
def test_lines_are_dealt_out_before_copies_are_looked_for(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(order_id#.*", plan)
    assert dealt and all("REPARTITION_BY" in exchange for exchange in dealt)


def test_staged_lines_of_a_product_lie_together(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    pipe.write_checked(wh, model.order_lines_checked, pipe.BACKFILL_BATCH)
    in_file = {}
    for file, code in wh.read("staging", "checked_orders").select(F.input_file_name(), "product_code").collect():
        in_file.setdefault(file, []).append(code or "")
    assert in_file and all(codes == sorted(codes) for codes in in_file.values())
