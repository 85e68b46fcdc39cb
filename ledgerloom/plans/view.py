"""The wide reporting view: each gold fact row with calendar, customer, product and
yearly-price attributes and the line amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import line_amount
from ledgerloom.operators.modeling import join_period_price, star_join

VIEW_COLUMNS = [
    "date", "product_code", "customer_code", "date_key", "year", "month_name", "month_short_name", "quarter",
    "year_quarter", "customer", "market", "platform", "channel", "division", "category", "product", "variant",
    "sold_quantity", "price_inr", "total_amount_inr",
]


def sales_view(fact: DataFrame, calendar: DataFrame | None = None, customers: DataFrame | None = None,
               products: DataFrame | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Left-join the given dimensions to the fact; no fact row is lost or repeated
    (each dimension holds one row per key). The columns of a dimension that is not
    given are left out. Only the calendar, bounded by its parameters, is always
    broadcast."""
    joined = fact
    if calendar is not None:
        months = F.broadcast(calendar.withColumnRenamed("month_start_date", "_month"))
        joined = star_join(joined, [(months, F.col("date") == F.col("_month"))]).drop("_month")
    if customers is not None:
        attributes = customers.select("customer_code", "customer", "market", "platform", "channel")
        joined = star_join(joined, [(attributes, "customer_code")])
    if products is not None:
        attributes = products.select("product_code", "division", "category", "product", "variant")
        joined = star_join(joined, [(attributes, "product_code")])
    if prices is not None:
        joined = join_period_price(joined, prices)
        joined = joined.withColumn("total_amount_inr", line_amount("sold_quantity", "price_inr"))
    return joined.select(*[c for c in VIEW_COLUMNS if c in joined.columns])


def total_groups(fact: DataFrame, calendar: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """The quarter and division that each month and product of the fact counts under in the
    view, and the price that it is valued at."""
    rows = fact.select("date", "product_code").distinct().withColumns(
        {"customer_code": F.lit(None).cast("bigint"), "sold_quantity": F.lit(1).cast("bigint")})
    view = sales_view(rows, calendar=calendar, products=products, prices=prices)
    return view.select("date", "product_code", "year_quarter", "division", F.col("price_inr").alias("price"))
