"""Dashboard and analysis reports over the sales view and the gold fact.

Every report is a grouped aggregate with partial aggregation before its shuffle;
ranks and running totals are computed on already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import rank_desc_within
from ledgerloom.sources.warehouse import materialize


def _revenue(col: str = "total_amount_inr") -> F.Column:
    """Sum of the non-null amounts; null when all are null."""
    return F.sum(col).cast("bigint")


def quarterly_sales(view: DataFrame) -> DataFrame:
    """Quantity and revenue per calendar quarter (rows without a calendar month form
    one group with a null quarter)."""
    return view.groupBy("year_quarter").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"), _revenue().alias("total_amount_inr"))


def category_performance(view: DataFrame) -> DataFrame:
    """Quantity and revenue per category and product name (two codes sharing a name
    share a row)."""
    return view.groupBy("category", "product").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"), _revenue().alias("total_amount_inr"))


def customer_orders(view: DataFrame) -> DataFrame:
    """Quantity, revenue and active months per customer. The fact has no order id,
    so orders are not counted."""
    return view.groupBy("customer_code", "customer").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
        _revenue().alias("total_amount_inr"),
        F.count_distinct("date").alias("active_months"),
    )


def division_revenue(view: DataFrame) -> DataFrame:
    """Revenue and quantity per product division (a null division is one group)."""
    return view.groupBy("division").agg(
        _revenue().alias("total_amount_inr"), F.sum("sold_quantity").cast("bigint").alias("sold_quantity"))


def channel_revenue_rollup(view: DataFrame) -> DataFrame:
    """Revenue and quantity with subtotals per (market, platform), per market and a
    grand total; ``level`` is the number of grouped attributes."""
    agg = view.rollup("market", "platform", "channel").agg(
        F.grouping_id().alias("_gid"), _revenue().alias("revenue"),
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"))
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "market", "platform", "channel", "revenue", "sold_quantity")


def monthly_revenue_trend(view: DataFrame) -> DataFrame:
    """Revenue per month with the previous calendar month's revenue and the change.

    The previous month is found by a join on ``add_months(date, -1)``, so a month
    without rows gives a null rather than the revenue of an older month.
    """
    m = view.groupBy("date").agg(_revenue().alias("revenue"))
    prev = m.select(F.add_months("date", 1).alias("date"), F.col("revenue").alias("prev_revenue"))
    j = m.join(prev, "date", "left")
    growth = F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return j.select("date", "revenue", "prev_revenue", growth.cast("double").alias("growth"))


def product_revenue(view: DataFrame) -> DataFrame:
    """Revenue per (division, product code, product); codes with no amount left out."""
    return (
        view.groupBy("division", "product_code", "product")
        .agg(_revenue().alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )


def top_products_per_division(view: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each division (ties by code).

    The rank filter runs on one row per product; Spark plans it as a per-group
    limit before the window, so each division keeps only ``k`` rows per partition.
    """
    w = Window.partitionBy("division").orderBy(F.desc("revenue"), F.asc("product_code"))
    ranked = product_revenue(view).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("division", F.col("rank").cast("int"), "product_code", "product", "revenue")


def customer_revenue_rank(view: DataFrame, dense: bool = False) -> DataFrame:
    """Customers ranked by revenue within their market; ties share a rank. With
    ``dense`` the next lower revenue has the next number, without a gap.

    One market holds every acquired customer, so the rank is computed by
    :func:`ledgerloom.operators.ranking.rank_desc_within`, which never sorts a
    whole market in one task.
    """
    rev = (
        view.groupBy("customer_code", "market", "customer")
        .agg(_revenue().alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    # The ranking reads its input three times: store the per-customer revenue (one
    # row per customer) once in the checkpoint folder instead of re-deriving the view.
    ranked = rank_desc_within(materialize(rev), ["market"], "revenue", dense=dense)
    return ranked.select("customer_code", "market", "customer", "revenue", "rank")


def customer_revenue_rank_dense(view: DataFrame) -> DataFrame:
    """Customers ranked by revenue within their market, without gaps after ties."""
    return customer_revenue_rank(view, dense=True)


def product_revenue_share(view: DataFrame) -> DataFrame:
    """Each product's share of its division's revenue (division totals are one row
    per division)."""
    rev = product_revenue(view).select("division", "product_code", "revenue")
    totals = rev.groupBy("division").agg(F.sum("revenue").alias("_total"))
    j = rev.join(totals, rev["division"].eqNullSafe(totals["division"])).drop(totals["division"])
    share = F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total"))
    return j.select("division", "product_code", "revenue", share.cast("double").alias("share"))


def quarterly_division_pivot(view: DataFrame, quarters: list[str] | None = None) -> DataFrame:
    """Revenue per division with one column per listed quarter (``rev_2024_q1``...)."""
    quarters = quarters or [f"{y}-Q{q}" for y in (2024, 2025) for q in (1, 2, 3, 4)]
    p = view.groupBy("division").pivot("year_quarter", quarters).agg(_revenue())
    return p.select("division", *[F.col(q).cast("bigint").alias("rev_" + q.lower().replace("-", "_")) for q in quarters])


def running_customer_revenue(view: DataFrame) -> DataFrame:
    """Monthly revenue per customer (0 when no amount) and its running total.

    The window runs over one row per customer and month, so even the largest
    account contributes only as many rows as it has months.
    """
    m = (
        view.filter(F.col("customer_code").isNotNull())
        .groupBy("customer_code", "date")
        .agg(F.coalesce(_revenue(), F.lit(0)).cast("bigint").alias("revenue"))
    )
    # A month with no date has no place in the order: it counts only in its own
    # running total, and in no dated month's.
    w = Window.partitionBy("customer_code").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = F.sum(F.when(F.col("date").isNotNull(), F.col("revenue"))).over(w)
    running = F.when(F.col("date").isNull(), F.col("revenue")).otherwise(dated)
    return m.withColumn("cumulative_revenue", running.cast("bigint"))


def unpriced_facts(view: DataFrame) -> DataFrame:
    """View rows without a price for their product and year, counted and summed per
    product and year, so revenue gaps are known."""
    return (
        view.filter(F.col("price_inr").isNull())
        .groupBy("product_code", F.year("date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("sold_quantity").cast("bigint").alias("sold_quantity"))
    )


# Reports on the gold fact -----------------------------------------------------------

def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Distinct active customers per (first month, month) and the months between.

    The cohort of a customer is one row per customer, joined back on the key.
    """
    f = fact.filter(F.col("customer_code").isNotNull()).select("customer_code", "date").distinct()
    cohort = f.groupBy("customer_code").agg(F.min("date").alias("cohort"))
    j = f.join(cohort, "customer_code")
    return j.groupBy("cohort", "date").agg(F.count(F.lit(1)).alias("customers")).select(
        "cohort", "date", F.months_between("date", "cohort").cast("int").alias("months_since"), "customers")


def product_month_quantity(fact: DataFrame) -> DataFrame:
    """Monthly quantity and distinct buying customers per product, parent and child
    rows together."""
    return fact.groupBy("product_code", "date").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.count_distinct("customer_code").alias("customers"))


def revenue_by_origin(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Quantity and revenue per month and origin, each row priced by product and year."""
    p = prices.select(F.col("product_code").alias("_pc"), F.col("year").alias("_y"), "price_inr")
    j = fact.join(p, (F.col("product_code") == F.col("_pc")) & (F.year("date") == F.col("_y")), "left")
    return j.groupBy("date", "origin").agg(
        F.sum("sold_quantity").cast("bigint").alias("sold_quantity"),
        F.sum(F.col("sold_quantity") * F.col("price_inr")).cast("bigint").alias("revenue"))


def unknown_customer_facts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer has no dimension row (a null code never matches)."""
    dims = customers.select("customer_code")
    return fact.join(dims, "customer_code", "left_anti").groupBy("origin", "customer_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sold_quantity").cast("bigint").alias("sold_quantity"))


def customers_without_orders(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension customers with no row in the fact."""
    buyers = fact.select("customer_code").filter(F.col("customer_code").isNotNull()).distinct()
    return customers.join(buyers, "customer_code", "left_anti").select("customer_code", "customer", "channel")


def revenue_change_drivers(fact: DataFrame, prices: DataFrame, products: DataFrame, before: int = 2024,
                           after: int = 2025) -> DataFrame:
    """Each product's revenue change between two years, split into what more or fewer
    units brought at the old price and what the new price brought on the new units.

    Both effects are null when either year has no price; together they are the whole
    change of revenue.
    """
    def units(year: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.year("date") == year, F.col("sold_quantity"))), F.lit(0)).cast("bigint")

    def price(year: int) -> F.Column:
        return F.max(F.when(F.col("year") == year, F.col("price_inr")))

    sold = fact.filter(F.year("date").isin(before, after)).groupBy("product_code").agg(
        units(before).alias("_units_before"), units(after).alias("_units_after"))
    yearly = prices.groupBy("product_code").agg(price(before).alias("_price_before"), price(after).alias("_price_after"))
    j = sold.join(yearly, "product_code", "left").join(
        products.select("product_code", "division", "product"), "product_code", "left")
    priced = F.col("_price_before").isNotNull() & F.col("_price_after").isNotNull()
    volume = (F.col("_units_after") - F.col("_units_before")) * F.col("_price_before")
    rate = (F.col("_price_after") - F.col("_price_before")) * F.col("_units_after")
    return j.select(
        "product_code", "division", "product", F.col("_units_before").alias(f"quantity_{before}"),
        F.col("_units_after").alias(f"quantity_{after}"), F.when(priced, volume).cast("bigint").alias("volume_effect"),
        F.when(priced, rate).cast("bigint").alias("price_effect"))


def revenue_at_month_price(fact: DataFrame, monthly: DataFrame, yearly: DataFrame) -> DataFrame:
    """Sales of each month and product at the price in force that month and at the yearly
    price, and how far the two revenues differ.

    The price in force is that of the latest month, not after the sale's, whose price is
    known (0 stands for an unknown one). ``monthly`` holds one price a product and month,
    ``yearly`` one a product and year. Without a price the revenue is null.
    """
    sold = fact.groupBy("date", "product_code").agg(F.sum("sold_quantity").cast("bigint").alias("sold_quantity"))
    # Each known price holds until the next one, so a sale meets one price at most.
    following = F.lead("month").over(Window.partitionBy("product_code").orderBy("month"))
    spans = monthly.filter("price_inr <> 0").select(
        F.col("product_code").alias("_product"), F.col("price_inr").cast("bigint").alias("month_price"),
        F.col("month").alias("_from"), following.alias("_until"))
    in_force = (F.col("product_code") == F.col("_product")) & (F.col("date") >= F.col("_from")) & (
        F.col("_until").isNull() | (F.col("date") < F.col("_until")))
    by_year = yearly.select(F.col("product_code").alias("_priced"), F.col("year").alias("_year"),
                            F.col("price_inr").cast("bigint").alias("year_price"))
    priced = sold.join(spans, in_force, "left").join(
        by_year, (F.col("product_code") == F.col("_priced")) & (F.year("date") == F.col("_year")), "left")
    revenue = {"month_revenue": F.col("sold_quantity") * F.col("month_price"),
               "year_revenue": F.col("sold_quantity") * F.col("year_price")}
    return priced.select("date", "product_code", "sold_quantity", "month_price", "year_price",
                         *[r.alias(name) for name, r in revenue.items()],
                         (revenue["year_revenue"] - revenue["month_revenue"]).alias("difference"))


def price_year_changes(prices: DataFrame) -> DataFrame:
    """Products with both a 2024 and a 2025 price and the relative change."""
    p = prices.groupBy("product_code").pivot("year", [2024, 2025]).agg(F.max("price_inr"))
    p = p.select("product_code", F.col("2024").cast("bigint").alias("price_2024"), F.col("2025").cast("bigint").alias("price_2025"))
    p = p.filter(F.col("price_2024").isNotNull() & F.col("price_2025").isNotNull())
    change = F.when(F.col("price_2024") != 0, (F.col("price_2025") - F.col("price_2024")) / F.col("price_2024"))
    return p.withColumn("change", change.cast("double"))
