"""Yearly price dimension: clean the child's monthly prices, keep each product's
latest month per year, and upsert the yearly prices into the parent's dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import PRICE_MONTH_FORMATS, parse_date
from ledgerloom.functions.numbers import clean_amount
from ledgerloom.operators.merge import upsert_dimension
from ledgerloom.operators.modeling import latest_per_period, latest_period_rows
from ledgerloom.operators.quality import dedupe_rows, split_valid
from ledgerloom.plans.products import id_is_valid
from ledgerloom.plans.rules import PRODUCT_ID_PATTERN

DIM_COLUMNS = ["product_code", "price_inr", "year"]


def clean_prices(raw: DataFrame, lookup: DataFrame, id_pattern: str = PRODUCT_ID_PATTERN,
                 unknown_price: int | None = 0) -> tuple[DataFrame, DataFrame]:
    """(kept monthly prices, quarantine).

    Kept columns: ``product_code``, ``product_id``, ``month`` (date), ``price_inr``.
    The quarantine keeps the original three fields and ``reasons`` in the order
    ``product_id``, ``month``, ``product_unknown``.
    """
    deduped = dedupe_rows(raw)
    pid = F.trim(F.col("product_id"))
    month_text = F.replace(F.trim(F.col("month")), F.lit(" "), F.lit(""))
    codes = lookup.select(F.col("product_id").alias("_pid"), "product_code")
    t = deduped.select(
        "*",
        pid.alias("_id"),
        parse_date(month_text, PRICE_MONTH_FORMATS).alias("_month"),
        clean_amount(F.trim(F.col("gross_price")), unknown_price).alias("_price"),
    ).join(codes, F.col("_id") == F.col("_pid"), "left")
    id_ok = id_is_valid(F.col("_id"), id_pattern)
    checks = [
        ("product_id", id_ok),
        ("month", F.col("_month").isNotNull()),
        ("product_unknown", ~id_ok | F.col("product_code").isNotNull()),
    ]
    valid, rejected = split_valid(t, checks)
    kept = valid.select("product_code", F.col("_id").alias("product_id"), F.col("_month").alias("month"),
                        F.col("_price").alias("price_inr"))
    quarantine = rejected.select("product_id", "month", "gross_price", "reasons")
    return kept, quarantine


def yearly_prices(kept: DataFrame) -> DataFrame:
    """Per product and calendar year, the price of its latest month (largest price
    when the month has several): ``product_code``, ``price_inr``, ``year``."""
    best = latest_per_period(kept, ["product_code"], "month", "price_inr")
    return best.select("product_code", F.col("price_inr").cast("bigint"), F.col("year").cast("int"))


def latest_month_rows(kept: DataFrame) -> DataFrame:
    """The original job's pick: rows in the single latest month of each year across
    all products (ties and repeats stay, products absent that month get nothing)."""
    rows = latest_period_rows(kept, "month")
    return rows.select("product_code", F.col("year").cast("int"), "price_inr")


def price_per_month(kept: DataFrame) -> DataFrame:
    """One price per product and month: the largest."""
    return kept.groupBy("product_code", "month").agg(F.max("price_inr").alias("price_inr"))


def build_dim_prices(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Parent rows whose (product, year) has no child row, plus all child rows."""
    return upsert_dimension(parent.select(*DIM_COLUMNS), child.select(*DIM_COLUMNS), ["product_code", "year"])


def run_prices(wh, raw: DataFrame, lookup: DataFrame, parent: DataFrame) -> dict[str, DataFrame]:
    """Write bronze, silver, quarantine, the child gold table and the merged dimension."""
    bronze = wh.overwrite(raw, "bronze", "prices")
    kept, quarantine = clean_prices(bronze, lookup)
    silver = wh.overwrite(kept, "silver", "prices")
    wh.overwrite(quarantine, "quarantine", "prices")
    child = wh.overwrite(yearly_prices(silver), "gold", "child_dim_prices")
    target = wh.read_current("gold", "dim_prices")
    merged = build_dim_prices(child, parent if target is None else target)
    dim = wh.write_version(merged, "gold", "dim_prices")
    return {"silver": silver, "quarantine": wh.read("quarantine", "prices"), "child": child, "dim": dim}
