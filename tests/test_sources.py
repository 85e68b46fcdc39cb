"""Readers and writers: CSV with lineage, malformed records, strict appends, staging,
quarantine tables and views."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerloom.sources.tables import (
    append_strict, overwrite_table, publish_view, read_csv, read_table, split_malformed, stage_batch,
    with_file_lineage, write_quarantine,
)

from tests.conftest import rows_of

ORDER_SCHEMA = StructType([StructField(c, StringType()) for c in
                           ("order_id", "order_placement_date", "customer_id", "product_id", "order_qty")])


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_round_trip_with_lineage(spark, scratch):
    # Made-up order lines: a quoted comma, a doubled quote, empty fields and padding.
    rows = [
        ("T00000000001", "Monday, December 01, 2025", "30000001", "26417201", "47"),
        ("T0000000000 2", 'said "hi"', None, " 26417201", "1,5"),
        ("T00000000003", "2025/12/01", "30000003", None, None),
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    out = f"{scratch}/orders_csv"
    df.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(out)
    back = with_file_lineage(read_csv(spark, out, ORDER_SCHEMA))
    assert rows_of(back.select(*ORDER_SCHEMA.fieldNames())) == rows_of(df)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    lineage = {(r.file_name, r.file_size) for r in back.select("file_name", "file_size").collect()}
    assert lineage == {(files[0], os.path.getsize(f"{out}/{files[0]}"))}
    assert back.filter(F.col("file_modified").isNull()).count() == 0


def test_inferred_csv_types(spark, scratch):
    path = f"{scratch}/inferred.csv"
    write_text(path, "customer_id,customer_name,city\n30000001,Nova Traders,Vallon\n30000002,Iron Sports,\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes)["customer_id"] == "int"
    assert rows_of(df) == [(30000001, "Nova Traders", "Vallon"), (30000002, "Iron Sports", None)]


def test_malformed_records_are_diverted(spark, scratch):
    path = f"{scratch}/prices.csv"
    # Made-up price lines: one with an extra field, one whose id is not a number.
    write_text(path, "product_id,month,gross_price\n25104017,2025-01-01,120\n25104017,2025-02-01,130,x\n"
                     "abc,2025-03-01,140\n")
    schema = StructType([StructField("product_id", IntegerType()), StructField("month", StringType()),
                         StructField("gross_price", StringType())])
    good, bad = split_malformed(spark, path, schema)
    assert rows_of(good) == [(25104017, "2025-01-01", "120")]
    assert sorted(r._corrupt_record for r in bad.collect()) == ["25104017,2025-02-01,130,x", "abc,2025-03-01,140"]


def test_append_strict_refuses_drift(spark, scratch):
    path = f"{scratch}/bronze"
    df = spark.createDataFrame([("a", "b", "c", "d", "e")], ORDER_SCHEMA)
    append_strict(df, path, ORDER_SCHEMA)
    append_strict(df, path, ORDER_SCHEMA)
    with pytest.raises(ValueError, match="extra column promo_code"):
        append_strict(df.withColumn("promo_code", F.lit("X")), path, ORDER_SCHEMA)
    with pytest.raises(ValueError, match="missing column order_qty"):
        append_strict(df.drop("order_qty"), path, ORDER_SCHEMA)
    assert read_table(spark, path).count() == 2


def test_stage_overwrite_quarantine_and_view(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    staged = stage_batch(df, f"{scratch}/staging")
    assert rows_of(staged) == [(1, "x"), (2, "y")]
    overwrite_table(df.filter("k = 1"), f"{scratch}/staging")
    assert rows_of(read_table(spark, f"{scratch}/staging")) == [(1, "x")]
    rejects = spark.createDataFrame([("a", ["order_id", "order_qty"], 7)], "line string, reasons array<string>, b int")
    write_quarantine(rejects, f"{scratch}/quarantine", ["b"])
    write_quarantine(rejects, f"{scratch}/quarantine", ["b"])
    assert rows_of(read_table(spark, f"{scratch}/quarantine")) == [("a", ("order_id", "order_qty"), 7)]
    publish_view(df, "test_pairs")
    assert spark.sql("SELECT sum(k) FROM test_pairs").first()[0] == 3
