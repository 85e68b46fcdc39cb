"""Laws between the jobs: nothing lost, totals that agree, shares that add up."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans.model import StarModel

from tests.conftest import rows_of


@pytest.fixture(scope="module")
def model(spark, sf01):
    return StarModel(spark, sf01)


def test_every_deduplicated_line_is_valid_or_rejected(model):
    assert model.silver_orders.count() + model.order_quarantine.count() == model.order_lines_deduped.count()
    assert model.order_quarantine.filter(F.size("reasons") == 0).count() == 0


def test_reconciliation_and_stage_counts(spark, sf01):
    for r in jobs.load_reconciliation(spark, sf01).collect():
        assert r.raw_rows == r.duplicate_rows + r.rejected_rows + r.valid_rows
    st = {r.stage: (r.rows, r.distinct_rows) for r in jobs.stage_row_counts(spark, sf01).collect()}
    assert st["first_delivery"][0] <= st["bronze"][0]
    assert st["deduplicated"][0] == st["deduplicated"][1] == st["first_delivery"][1]
    assert st["valid"][0] + st["rejected"][0] == st["deduplicated"][0]


def test_revenue_totals_agree_across_reports(spark, sf01, model):
    view = model.sales_view
    assert view.count() == model.gold_fact.count()
    total = view.agg(F.sum("total_amount_inr")).first()[0]
    for job in (jobs.quarterly_sales, jobs.category_performance, jobs.customer_orders, jobs.division_revenue):
        assert job(spark, sf01).agg(F.sum("total_amount_inr")).first()[0] == total
    roll = {r.level: r.revenue for r in jobs.channel_revenue_rollup(spark, sf01).filter(F.col("level") == 0).collect()}
    assert roll[0] == total


def test_shares_and_ranks(spark, sf01):
    sums = jobs.product_revenue_share(spark, sf01).groupBy("division").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)
    top = jobs.top_products_per_division(spark, sf01).groupBy("division").agg(F.max("rank").alias("m")).collect()
    assert all(r.m <= 5 for r in top)
    hot = jobs.hot_customer_share(spark, sf01).agg(F.sum("line_share")).first()[0]
    assert math.isclose(hot, 1.0, rel_tol=1e-9)


def test_running_revenue_ends_at_customer_total(spark, sf01):
    run = jobs.running_customer_revenue(spark, sf01)
    last = run.groupBy("customer_code").agg(F.max_by("cumulative_revenue", "date").alias("c"), F.sum("revenue").alias("s"))
    assert last.filter(F.col("c") != F.col("s")).count() == 0


def test_approximations_within_their_bounds(spark, sf01, model):
    exact = {r.date: r.n for r in model.gold_fact.groupBy("date").agg(F.count_distinct("customer_code").alias("n")).collect()}
    for r in jobs.approx_monthly_customers(spark, sf01).collect():
        assert abs(r.approx_customers - exact[r.date]) <= 0.05 * exact[r.date]
    s = model.silver_orders
    total = s.count()
    shares = {r.customer_code: r.n / total for r in s.groupBy("customer_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    heavy = {r.customer_code: r.approx_share for r in jobs.approx_heavy_customers(spark, sf01).collect()}
    assert {c for c, v in shares.items() if v >= 0.01} <= set(heavy)
    assert all(shares[c] >= 0.005 and abs(v - shares[c]) <= 0.1 * shares[c] for c, v in heavy.items())
    qs = {r.product_code: r for r in jobs.approx_quantity_quantiles(spark, sf01).collect()}
    by_product = {}
    for r in s.select("product_code", "quantity").collect():
        by_product.setdefault(r.product_code, []).append(r.quantity)
    for code, vals in by_product.items():
        vals.sort()
        n = len(vals)
        assert qs[code].lines == n
        for q, got in ((0.5, qs[code].p50), (0.95, qs[code].p95)):
            want_rank = math.ceil(q * n)
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            slack = max(1, 0.01 * n)
            assert lo - slack <= want_rank <= hi + slack


def test_upsert_change_reports_cover_both_sides(spark, sf01, model):
    ch = jobs.customer_upsert_changes(spark, sf01)
    keys = model.t.parent_customers.select("customer_code").union(model.child_customers.select("customer_code")).distinct()
    assert ch.count() == keys.count()
    dims = rows_of(jobs.build_dim_customers(spark, sf01))
    assert len(dims) == ch.filter(F.col("action") != "x").count()
