import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.merge import replace_groups, row_changes, upsert_actions, upsert_dimension, upsert_fact
from ledgerloom.operators.modeling import (
    fill_by_subquery, fill_from_overrides, latest_per_period, latest_period_rows, refresh_rollup, rollup_monthly,
)
from ledgerloom.operators.quality import (
    assert_unique, dedupe_by_key, dedupe_rows, groups_with_gaps, one_row_per_key, replace_values, row_counts,
    sorted_preview,
    split_by_pattern, split_valid,
)
from ledgerloom.operators.ranking import rank_desc_within

from tests.conftest import rows_of


def test_split_valid_reasons_in_order_and_disjoint(spark):
    df = spark.createDataFrame([("a", 1), (None, -1), ("b", -2), (None, 3)], "k string, v int")
    checks = [("k", F.col("k").isNotNull()), ("v", F.col("v") > 0)]
    valid, rejected = split_valid(df, checks)
    assert rows_of(valid) == [("a", 1)]
    assert rows_of(rejected) == sorted([(None, -1, ("k", "v")), ("b", -2, ("v",)), (None, 3, ("k",))], key=repr)


def test_split_by_pattern_puts_nulls_on_one_side(spark):
    df = spark.createDataFrame([("12345678",), (" 1234567",), (None,)], "id string")
    good, bad = split_by_pattern(df, "id", r"^[0-9]{8}$")
    assert good.count() + bad.count() == 3 and good.count() == 1


def test_upsert_dimension_replaces_inserts_keeps_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (3, "ins")], "k int, v string")
    once = upsert_dimension(target, source, ["k"])
    twice = upsert_dimension(once, source, ["k"])
    assert rows_of(once) == [(1, "new"), (2, "keep"), (3, "ins")]
    assert rows_of(twice) == rows_of(once)


def test_upsert_actions_null_equals_null(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (4, "d", None)], "k int, c1 string, c2 string")
    after = spark.createDataFrame([(1, "a", None), (2, "b", "y"), (3, "c", None)], "k int, c1 string, c2 string")
    got = {r.k: r.action for r in upsert_actions(before, after, ["k"], ["c1", "c2"]).collect()}
    assert got == {1: "unchanged", 2: "update", 3: "insert", 4: "keep"}


def test_row_changes_and_group_replacement(spark):
    before = spark.createDataFrame([("m1", "p", 1), ("m1", "q", 2)], "m string, p string, n int")
    after = spark.createDataFrame([("m1", "p", 1), ("m1", "q", 5), ("m2", "p", 7)], "m string, p string, n int")
    ch = rows_of(row_changes(before, after, ["m", "p"], "n"))
    assert ch == [("m1", "q", "update", 2, 5), ("m2", "p", "insert", None, 7)]
    replaced = replace_groups(before, spark.createDataFrame([("m1", "q", 9)], "m string, p string, n int"), ["m"])
    assert rows_of(replaced) == [("m1", "q", 9)]


def test_latest_per_period_keeps_latest_month_then_largest(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("a", d(2024, 11, 1), 5), ("a", d(2024, 12, 1), 3), ("a", d(2024, 12, 1), 4), ("b", d(2024, 6, 1), 9),
         ("a", d(2025, 1, 1), 1)], "k string, m date, p int")
    got = rows_of(latest_per_period(df, ["k"], "m", "p").select("k", "year", "p"))
    assert got == [("a", 2024, 4), ("a", 2025, 1), ("b", 2024, 9)]
    # Across all keys only the year's latest month counts; ties and repeats stay.
    ref = rows_of(latest_period_rows(df, "m").select("k", "year", "p"))
    assert ref == [("a", 2024, 3), ("a", 2024, 4), ("a", 2025, 1)]


def test_dedupe_helpers(spark):
    df = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (1, "x", 2), (2, None, 1)], "a int, b string, c int")
    assert dedupe_rows(df).count() == 3
    assert dedupe_rows(df, ignore=["c"]).count() == 2
    assert rows_of(row_counts(df)) == [(4, 3)]
    one = dedupe_by_key(df, ["a"], [F.col("c").desc()])
    assert rows_of(one) == [(1, "x", 2), (2, None, 1)]
    with pytest.raises(ValueError):
        assert_unique(df, ["a"], "test rows")


def test_one_row_per_key_collapses_copies_and_fails_on_conflict(spark):
    same = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, None, 5), (None, "n", 1)],
                                 "k int, a string, b int")
    assert rows_of(one_row_per_key(same, ["k"], "test rows")) == sorted(
        [(1, "x", None), (2, None, 5), (None, "n", 1)], key=repr)
    clash = spark.createDataFrame([(1, "x", None), (1, "x", 2), (3, "y", 1)], "k int, a string, b int")
    with pytest.raises(Exception, match="has two different rows"):
        one_row_per_key(clash, ["k"], "test rows").collect()


def test_fills_agree_and_known_values_win(spark):
    df = spark.createDataFrame([("1", None), ("2", "Vallon"), ("3", None)], "id string, city string")
    ov = spark.createDataFrame([("1", "Northwick"), ("2", "Amberfield")], "id string, city string")
    a = rows_of(fill_from_overrides(df, ov, "id", "city"))
    b = rows_of(fill_by_subquery(spark, df, ov, "id", "city"))
    assert a == b == [("1", "Northwick"), ("2", "Vallon"), ("3", None)]


def test_replace_values_and_gaps(spark):
    df = spark.createDataFrame([("n1", "Vallonn", "1"), ("n1", "Amberfield", "2"), ("n1", None, "3"), ("n2", "X", "4")],
                               "name string, city string, id string")
    fixed = replace_values(df, "city", {"Vallonn": "Vallon"})
    assert {r.city for r in fixed.collect()} == {"Vallon", "Amberfield", None, "X"}
    gaps = rows_of(groups_with_gaps(fixed, "name", "city", 2, "id"))
    assert gaps == [("n1", 1)]


def test_sorted_preview_nulls_first(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "n string, k int")
    got = [tuple(r) for r in sorted_preview(df, ["n", "k"], 2).collect()]
    assert got == [(None, 1, 1), ("a", 3, 2)]


def test_row_changes_match_null_keys(spark):
    before = spark.createDataFrame([("m1", None, 1), ("m1", "p", 2)], "m string, p string, n int")
    after = spark.createDataFrame([("m1", None, 1), ("m1", "p", 3), ("m2", None, 4)], "m string, p string, n int")
    assert rows_of(row_changes(before, after, ["m", "p"], "n")) == sorted(
        [("m1", "p", "update", 2, 3), ("m2", None, "insert", None, 4)], key=repr)


def test_upsert_fact_touches_only_source_periods(spark):
    target = spark.createDataFrame([("m1", "a", 1), ("m1", "b", 2), ("m2", "a", 5)], "m string, k string, n int")
    source = spark.createDataFrame([("m1", "a", 7), ("m1", "c", 1)], "m string, k string, n int")
    assert rows_of(upsert_fact(target, source, ["m", "k"], period="m")) == [("m1", "a", 7), ("m1", "b", 2), ("m1", "c", 1)]
    assert rows_of(upsert_fact(target, source, ["m", "k"])) == sorted(
        [("m1", "a", 7), ("m1", "b", 2), ("m1", "c", 1), ("m2", "a", 5)], key=repr)


def test_refresh_rollup_equals_full_rollup_with_late_lines(spark):
    d = dt.date
    schema = "order_date date, product_code string, customer_code bigint, quantity bigint"
    old = spark.createDataFrame([(d(2025, 10, 3), "p", 1, 5), (d(2025, 11, 2), "p", 1, 2), (d(2025, 9, 9), "q", 2, 4)],
                                schema)
    # A batch with a late line for October and a new December line.
    batch = spark.createDataFrame([(d(2025, 10, 30), "p", 1, 3), (d(2025, 12, 1), "q", 2, 1)], schema)
    gold = rollup_monthly(old, "order_date", ["product_code", "customer_code"], "quantity")
    refreshed = refresh_rollup(gold, old.unionByName(batch), batch)
    full = rollup_monthly(old.unionByName(batch), "order_date", ["product_code", "customer_code"], "quantity")
    assert rows_of(refreshed) == rows_of(full)
    assert (d(2025, 10, 1), "p", 1, 8) in rows_of(refreshed)


def test_rank_within_groups_equals_window_rank(spark):
    import random

    from pyspark.sql import Window

    rnd = random.Random(7)
    # Made-up revenues: one hot group holding most rows, many ties, a null group and null values.
    rows = [("hot", i, rnd.choice([None, 5, 5, 10, 100, rnd.randint(0, 50)])) for i in range(3000)]
    rows += [("small", i, rnd.randint(0, 3)) for i in range(40)] + [(None, i, rnd.randint(0, 9)) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = rank_desc_within(df, ["g"], "v", buckets=16)
    want = df.withColumn("rank", F.when(F.col("v").isNotNull(), F.rank().over(Window.partitionBy("g").orderBy(F.desc("v")))))
    assert rows_of(got.select("g", "id", "v", "rank")) == rows_of(want.select("g", "id", "v", F.col("rank").cast("int")))


def test_conform_constants_rules_and_keys(spark):
    from ledgerloom.operators.modeling import conform, resolve_key, rule_table, with_constants
    from ledgerloom.operators.quality import distinct_count_having, distinct_values, mark_invalid, rows_missing

    raw = spark.createDataFrame([("30000001", "Nova", None), ("30000002", "Summit", "Vallon"), ("x", "Iron", "Vallon"),
                                 ("30000004", None, "Vallon")],
                                "id string, name string, city string")
    shaped = conform(with_constants(raw, {"market": "India"}), [("customer_code", F.col("id").try_cast("bigint"), "bigint"),
                                                                 ("customer", "name", "string"),
                                                                 ("market", "market", "string")])
    assert shaped.columns == ["customer_code", "customer", "market"]
    assert rows_of(shaped) == sorted([(30000001, "Nova", "India"), (30000002, "Summit", "India"), (None, "Iron", "India"),
                                      (30000004, None, "India")], key=repr)
    assert rows_of(rows_missing(raw, ["city"])) == [("30000001", "Nova", None)]
    assert rows_of(distinct_values(raw, "city")) == sorted([(None,), ("Vallon",)], key=repr)
    assert rows_of(distinct_count_having(raw, "city", "name", 2)) == [("Vallon", 2)]
    marked = mark_invalid(raw, {"id": F.col("id").rlike("^[0-9]+$")})
    assert sorted(r.id for r in marked.collect()) == ["30000001", "30000002", "30000004", "INVALID"]
    dim = rule_table(spark, [("Vallon", "West"), ("Amberfield", "East")], "city string, region string")
    matched, orphans = resolve_key(raw, dim, "city", how_orphans=True)
    assert rows_of(matched.select("id", "region")) == [("30000002", "West"), ("30000004", "West"), ("x", "West")]
    assert rows_of(orphans.select("id")) == [("30000001",)]


def test_star_join_keeps_every_fact_and_prices_by_year(spark):
    from ledgerloom.functions.dates import month_start
    from ledgerloom.functions.numbers import line_amount
    from ledgerloom.operators.modeling import join_period_price, star_join

    d = dt.date
    fact = spark.createDataFrame([(d(2024, 3, 1), "p1", 1, 2), (d(2025, 3, 1), "p1", 9, 3), (d(2025, 4, 1), "p2", 1, 4)],
                                 "date date, product_code string, customer_code bigint, sold_quantity bigint")
    customers = spark.createDataFrame([(1, "Nova")], "customer_code bigint, customer string")
    prices = spark.createDataFrame([("p1", 2024, 10), ("p1", 2025, 11)], "product_code string, year int, price_inr bigint")
    joined = join_period_price(star_join(fact, [(customers, "customer_code")]), prices)
    out = joined.select("date", "product_code", "customer", line_amount("sold_quantity", "price_inr").alias("amount"),
                        month_start(F.lit("2025-03-17").cast("date")).alias("m"))
    assert rows_of(out) == [(d(2024, 3, 1), "p1", "Nova", 20, d(2025, 3, 1)),
                            (d(2025, 3, 1), "p1", None, 33, d(2025, 3, 1)),
                            (d(2025, 4, 1), "p2", "Nova", None, d(2025, 3, 1))]


def test_describe_columns_is_typed(spark):
    from ledgerloom.operators.quality import describe_columns

    df = spark.createDataFrame([(1,), (3,), (None,)], "v bigint")
    assert rows_of(describe_columns(df, "v")) == [(2, 2.0, round(2 ** 0.5, 9), 1, 3)]
