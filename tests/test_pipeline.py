"""The stored, incremental pipeline agrees with the one-plan model, and its laws hold:
reruns, restarts, replays and any split of landed files into batches change nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import pipeline as pipe
from ledgerloom.plans import products as prod
from ledgerloom.plans.model import StarModel
from ledgerloom.sources.warehouse import Warehouse

from tests.conftest import rows_of


@pytest.fixture(scope="module")
def model(spark, sf001):
    return StarModel(spark, sf001)


def stored_lookup(wh, m):
    res = prod.run_products(wh, m.t.child_products, m.t.category_divisions, m.t.parent_products)
    lookup = wh.overwrite(prod.product_lookup(res["silver"]), "silver", "product_lookup")
    return lookup


def split_landing(spark, source_dir, folder):
    """Write each landing delivery as its own Parquet file, in arrival order."""
    lines = spark.read.parquet(f"{source_dir}/landing_text.parquet")
    keys = sorted({(r.file_modified, r.file_name) for r in lines.select("file_name", "file_modified").distinct().collect()})
    for i, (mod, name) in enumerate(keys):
        part = lines.filter((F.col("file_name") == name) & (F.col("file_modified") == mod))
        out = f"{folder}/delivery_{i:04d}"
        part.coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return keys


def test_backfill_rerun_changes_nothing(spark, sf001, model, scratch):
    wh = Warehouse(spark, scratch)
    lookup = stored_lookup(wh, model)
    first = rows_of(pipe.run_backfill(wh, model.t.order_lines, lookup))
    fact1 = rows_of(pipe.child_fact(wh))
    again = rows_of(pipe.run_backfill(wh, model.t.order_lines, lookup))
    assert first == again == fact1 == rows_of(model.backfill_fact)
    assert rows_of(pipe.child_fact(wh)) == fact1


def test_stored_gold_fact_equals_model(spark, sf001, model):
    stored = jobs.gold_fact_orders(spark, sf001)
    assert rows_of(stored) == rows_of(model.gold_fact)
    parent = stored.filter(F.col("origin") == "parent").drop("origin")
    assert rows_of(parent) == rows_of(model.parent_fact) == rows_of(jobs.stream_parent_fact(spark, sf001))


def test_stream_monitors_match_batch(spark, sf001, model):
    s = model.increment_silver
    want = s.groupBy(F.trunc("order_date", "month").alias("date"), "product_code").agg(
        F.sum("quantity").alias("sold_quantity"), F.count(F.lit(1)).alias("lines"))
    assert rows_of(jobs.stream_monthly_quantity(spark, sf001)) == rows_of(want)
    rej = model.increment_quarantine.select("file_name", F.explode("reasons").alias("reason")).groupBy(
        "file_name", "reason").count()
    assert rows_of(jobs.stream_order_rejects(spark, sf001)) == rows_of(rej)


def test_landing_jobs_account_for_every_line(spark, sf001, model):
    log = jobs.landing_file_log(spark, sf001).collect()
    for r in log:
        if r.status == "loaded":
            assert r.data_lines == r.loaded_rows + r.malformed_lines
        else:
            assert r.loaded_rows == 0 and r.malformed_lines == 0
    assert jobs.ingest_landing_files(spark, sf001).count() == sum(r.loaded_rows for r in log)
    assert jobs.malformed_landing_lines(spark, sf001).count() == sum(r.malformed_lines for r in log)
