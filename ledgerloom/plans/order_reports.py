"""Reports over the cleaned (silver) order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start


def inconsistent_orders(silver: DataFrame) -> DataFrame:
    """Orders whose lines disagree on the customer or on the order date.

    ``swapped`` tells that two dates of the order turn into each other by exchanging
    day and month, the mark of a date read in the wrong order. An order's dates are
    gathered as a set, so they take one value a day however many lines it has.
    """
    per_order = silver.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_code").alias("customers"),
        F.collect_set("order_date").alias("_dates"))

    def has_mirror(d):
        mirror = F.make_date(F.year(d), F.day(d), F.month(d))
        return F.when((F.day(d) <= 12) & (F.day(d) != F.month(d)), F.array_contains("_dates", mirror)).otherwise(False)

    return per_order.filter((F.col("customers") > 1) | (F.size("_dates") > 1)).select(
        "order_id", "lines", "customers", F.size("_dates").cast("bigint").alias("dates"),
        F.array_min("_dates").alias("first_date"), F.array_max("_dates").alias("last_date"),
        F.exists("_dates", has_mirror).alias("swapped"))


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance.

    An order's basket is its set of products. Equal baskets are counted first, so the
    pairs are spelt out once per distinct basket and not once per order; a basket is
    never larger than the catalogue.
    """
    baskets = (
        silver.groupBy("order_id").agg(F.array_sort(F.collect_set("product_code")).alias("basket"))
        .groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    )
    orders = baskets.agg(F.sum("n")).scalar()
    per_product = baskets.select(F.explode("basket").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    pairs = (
        baskets.select(F.explode("basket").alias("product_a"), "basket", "n")
        .select("product_a", F.explode("basket").alias("product_b"), "n")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together"))
    )
    a = per_product.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a"))
    b = per_product.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"))


def month_refresh_log(backfill: DataFrame, increments: DataFrame, log: DataFrame) -> DataFrame:
    """What each loaded delivery costs the monthly fact: per delivery and order month,
    its valid lines, the fact rows they touch, and all fact rows of that month, which
    are rewritten.

    Deliveries apply in order of arrival. A fact row exists from the first delivery
    that brings a line of it (or from the backfill), so the rows of a month after a
    delivery are a running total of first appearances: no delivery is replayed.
    """
    arrival = F.struct("file_modified", "file_name")
    row = ["month", "product_code", "customer_code"]
    loaded = log.filter(F.col("status") == "loaded").select("file_name", "file_modified")
    touched = (
        increments.join(loaded, "file_name")
        .groupBy("file_name", "file_modified", month_start("order_date").alias("month"), "product_code", "customer_code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    batches = touched.groupBy("month", arrival.alias("arrival")).agg(
        F.sum("lines").alias("batch_lines"), F.count(F.lit(1)).alias("touched_rows"))
    # Lines of one fact row may repeat here: what counts is whether it has any.
    old = backfill.select(month_start("order_date").alias("month"), "product_code", "customer_code")
    # A null arrival sorts first: rows of the backfill stand before every delivery.
    appearances = old.withColumn("arrival", F.lit(None).cast(batches.schema["arrival"].dataType)).unionByName(
        touched.select(*row, arrival.alias("arrival")))
    first = appearances.groupBy(*row).agg(
        F.when(F.count(F.lit(1)) == F.count("arrival"), F.min("arrival")).alias("arrival"))
    new_rows = first.groupBy("month", "arrival").agg(F.count(F.lit(1)).alias("new_rows"))
    # One row per month and delivery from here on.
    steps = batches.withColumn("new_rows", F.lit(0).cast("bigint")).unionByName(new_rows, allowMissingColumns=True)
    so_far = Window.partitionBy("month").orderBy(F.col("arrival").asc_nulls_first())
    return (
        steps.withColumn("rewritten_rows", F.sum("new_rows").over(so_far))
        .filter(F.col("batch_lines").isNotNull())
        .select("arrival.file_name", "arrival.file_modified", "month", "batch_lines", "touched_rows", "rewritten_rows")
    )
