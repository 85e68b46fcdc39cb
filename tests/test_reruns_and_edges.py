"""Inputs at the edge of the cleaning rules, and loads that come again."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import clean_amount, to_whole_number
from ledgerloom.operators.merge import upsert_dimension
from ledgerloom.plans import pipeline as pipe
from ledgerloom.plans.orders import monthly_fact
from ledgerloom.plans.customers import base_customers, child_dimension, key_conflicts
from ledgerloom.plans.order_reports import inconsistent_orders
from ledgerloom.plans.pipeline import ParentFactLoader, parent_fact
from ledgerloom.plans.rules import PRODUCT_ID_PATTERN
from ledgerloom.sources.landing import field_count
from ledgerloom.sources.warehouse import Warehouse


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    texts = ["162", "162\r", "162\n", "162\u2028"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(to_whole_number("t"), clean_amount("t"), F.col("t").rlike(PRODUCT_ID_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(162, 162, False), (None, 0, False), (None, 0, False), (None, 0, False)]
    assert spark.createDataFrame([("12345678\r",)], "t string").select(F.col("t").rlike(PRODUCT_ID_PATTERN)).first()[0] is False


def test_field_count_of_long_and_odd_quotes(spark):
    lines = ['"' + "a," * 50_000 + '",b', 'a,5" x,c" y,d,e', '"a ""b"", c",d', "", '"",""']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    assert [r[0] for r in df.orderBy("i").select(field_count("line")).collect()] == [2, 5, 2, 1, 2]


def test_two_ids_with_one_code_do_not_make_two_customers(spark):
    def codes(second_city):
        rows = [("30000001", "Corner Shop", "Vallon"), ("030000001", "Corner Shop", second_city)]
        df = spark.createDataFrame(rows, "customer_id string, customer_name string, city string")
        return child_dimension(df).select("customer_code").collect()

    assert len(codes("Vallon")) == 1
    with pytest.raises(Exception, match="child customers"):
        codes("Northwick")


def test_a_later_delivery_of_a_loaded_file_changes_nothing(spark, sf001, scratch):
    source = spark.read.parquet(f"{sf001}/parent_fact.parquet")
    wh = Warehouse(spark, scratch)
    ParentFactLoader(wh).load(source)
    before = sorted(map(str, parent_fact(wh).collect()))
    again = source.withColumn("file_modified", F.col("file_modified") + F.expr("interval 400 days")).limit(3)
    ParentFactLoader(wh).load(again)
    assert sorted(map(str, parent_fact(wh).collect())) == before


def order_lines(spark, rows):
    """Order lines made up for the test: (order_id, date, customer_id, product_id, qty, file_name)."""
    df = spark.createDataFrame(rows, "order_id string, order_placement_date string, customer_id string, "
                                     "product_id string, order_qty string, file_name string")
    return df.withColumns({"file_size": F.lit(1).cast("bigint"), "file_modified": F.lit("2025-08-01").cast("timestamp")})


LINES = [
    ("A00000000001", "2025-07-01", "1", "10000001", "5", "f1"),
    ("A00000000002", "2025-08-01", "1", "10000001", "7", "f2"),
    ("A00000000003", "2025-08-01", "1", "10000001", "2.0", "f1"),
    ("A000000000004", "2025-08-02", "1", "10000001", "4", "f1"),  # one character too long
    ("A000000000005", "2025-09-02", "2", "10000001", "3", "f2"),  # one character too long
    ("A000000000006", "2025-09-02", "2", "10000001", "x", "f2"),  # two faults
]


@pytest.fixture()
def loaded(spark, scratch):
    wh = Warehouse(spark, scratch)
    lookup = wh.overwrite(spark.createDataFrame([("10000001", "p")], "product_id string, product_code string"),
                          "silver", "product_lookup")
    pipe.run_backfill(wh, order_lines(spark, LINES), lookup)
    return wh, lookup


def quantities(wh):
    return {(str(r.date)[:7], r.customer_code): r.sold_quantity for r in pipe.child_fact(wh).collect()}


def test_a_backfill_on_corrected_input_equals_a_first_run(spark, loaded):
    wh, lookup = loaded
    assert quantities(wh) == {("2025-07", 1): 5, ("2025-08", 1): 9}
    pipe.run_backfill(wh, order_lines(spark, LINES[1:2]), lookup)
    assert quantities(wh) == {("2025-08", 1): 7}
    assert pipe.silver_lines(wh).count() == 1 and pipe.order_rejects(wh).count() == 0


def test_released_order_ids_join_the_fact_once(loaded):
    wh, lookup = loaded
    want = [("2025-08", 1, 1, 9, 13), ("2025-09", 2, 1, None, 3)]
    gained = pipe.release_order_ids(wh, lookup, r"^\S{13}\z").orderBy("date").collect()
    assert [(str(r.date)[:7], r.customer_code, r.released_lines, r.before_quantity, r.after_quantity) for r in gained] == want
    fact = quantities(wh)
    assert fact == {("2025-07", 1): 5, ("2025-08", 1): 13, ("2025-09", 2): 3}
    assert [r.order_qty for r in pipe.order_rejects(wh).collect()] == ["x"]
    pipe.release_order_ids(wh, lookup, r"^\S{13}\z")
    assert quantities(wh) == fact


def silver_quantities(wh):
    rows = monthly_fact(pipe.silver_lines(wh)).collect()
    return {(str(r.date)[:7], r.customer_code): r.sold_quantity for r in rows}


def test_customer_ids_beyond_a_bigint_are_left_out(spark):
    rows = [("1" * 20, "Big", "Vallon"), ("7", "small shop", "Vallon"), (None, None, None)]
    raw = spark.createDataFrame(rows, "customer_id string, customer_name string, city string")
    spellings = spark.createDataFrame([("Vallon", "Vallon")], "spelling string, city string")
    assert [tuple(r) for r in base_customers(raw, spellings).collect()] == [("7", "Small Shop", "Vallon")]


def test_withdrawn_files_leave_no_trace_in_the_fact(spark, loaded):
    wh, _ = loaded
    files = spark.createDataFrame([("f1",)], "file_name string")
    changes = {str(r.date)[:7]: (r.change_type, r.before_quantity, r.after_quantity)
               for r in pipe.withdraw_files(wh, files).collect()}
    assert changes == {"2025-07": ("delete", 5, None), "2025-08": ("update", 9, 7)}
    assert quantities(wh) == {("2025-08", 1): 7}
    assert pipe.withdraw_files(wh, files).count() == 0


def test_upsert_refuses_unclear_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    for rows in ([(1, "b"), (1, "c")], [(None, "b")]):
        with pytest.raises(Exception, match="upsert source"):
            upsert_dimension(target, spark.createDataFrame(rows, "k int, v string"), ["k"]).collect()


def test_order_dates_with_day_and_month_exchanged(spark):
    rows = [("a", 1, "2025-07-08"), ("a", 1, "2025-08-07"), ("b", 1, "2025-07-20"), ("b", 2, "2025-07-20"),
            ("c", 1, "2025-07-07"), ("c", None, "2025-07-07"), ("d", 1, "2025-07-08"), ("d", 1, "2025-07-09")]
    df = spark.createDataFrame(rows, "order_id string, customer_code bigint, d string").select(
        "order_id", "customer_code", F.to_date("d").alias("order_date"))
    got = {r.order_id: (r.lines, r.customers, r.dates, r.swapped) for r in inconsistent_orders(df).collect()}
    assert got == {"a": (2, 1, 2, True), "b": (2, 2, 1, False), "d": (2, 1, 2, False)}


def test_ids_with_two_cleaned_versions_are_listed(spark):
    rows = [("1", "Shop", "Vallon"), ("1", "Shop", None), ("2", "Shop", None), ("2", "Shop", None)]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, city string")
    got = key_conflicts(df, ["customer_id"]).collect()
    assert sorted((r.customer_id, r.city or "", r.versions) for r in got) == [("1", "", 2), ("1", "Vallon", 2)]
