"""Plan checks: the report and cleaning plans stay inside Spark's built-in operators,
never pair rows blindly, and push filters and column pruning into the scans."""

import pytest

from ledgerloom import jobs

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sales_view", "division_revenue", "customer_revenue_rank", "order_quarantine",
                                  "channel_revenue_rollup", "customer_cohorts"])
def test_no_blind_pairing_or_python(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert not [b for b in BANNED if b in plan]


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = executed_plan(jobs.division_revenue(spark, sf001))
    # Header and empty landing lines are filtered in the scan itself.
    assert "GreaterThan(line_no,1)" in plan
    # The parent's yearly prices are read with exactly the three columns the view joins on.
    assert "ReadSchema: struct<product_code:string,price_inr:bigint,year:int>" in plan
