"""Conforming, key resolution, calendar, star joins, rollups and period picks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_attributes


def conform(df: DataFrame, mapping: Sequence[tuple[str, str | Column, str]]) -> DataFrame:
    """Select, rename, order and cast columns into a target shape in one projection.

    ``mapping`` is a list of ``(target_name, source_column_or_expr, spark_type)``.
    """
    cols = []
    for name, src, typ in mapping:
        c = F.col(src) if isinstance(src, str) else src
        cols.append(c.cast(typ).alias(name))
    return df.select(*cols)


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Stamp fixed values (market, platform, channel...) on every row."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def rule_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Turn business-supplied pairs into a joinable DataFrame."""
    return spark.createDataFrame(list(rows), schema)


def month_spine(spark: SparkSession, start: str, end: str, col: str = "month_start_date") -> DataFrame:
    """One row per month start from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month"))).alias(col)
    )


def build_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Month calendar dimension with its reporting attributes."""
    return calendar_attributes(month_spine(spark, start, end), "month_start_date")


def build_dim_date(spark: SparkSession, start: str = "2024-01-01", end: str = "2025-12-01") -> DataFrame:
    """The gold month calendar: one row per month start from ``start`` to ``end``
    with ``date_key`` (yyyyMM), ``year``, month names, ``quarter`` and ``year_quarter``."""
    return build_calendar(spark, start, end)


def resolve_key(df: DataFrame, dim: DataFrame, on: str | Sequence[str], how_orphans: bool = False):
    """Attach dimension columns by an equi-join.

    Returns the matched rows; with ``how_orphans`` also the rows whose key has no
    dimension row (``left_anti``), so unknown keys can be quarantined, not lost.
    ``dim`` must hold one row per key.
    """
    matched = df.join(dim, on, "inner")
    if not how_orphans:
        return matched
    return matched, df.join(dim, on, "left_anti")


def fill_from_overrides(df: DataFrame, overrides: DataFrame, on: str, col: str,
                        override_on: str | None = None, override_col: str | None = None) -> DataFrame:
    """Fill a null ``col`` from a business override table; a known value always wins."""
    o = overrides.select(
        F.col(override_on or on).alias("_ov_key"), F.col(override_col or col).alias("_ov_value")
    )
    joined = df.join(o, F.col(on) == F.col("_ov_key"), "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_ov_value"))).drop("_ov_key", "_ov_value")


def fill_by_subquery(spark: SparkSession, df: DataFrame, overrides: DataFrame, on: str, col: str) -> DataFrame:
    """The override fill written as a correlated scalar subquery in SQL.

    A known value is kept; Catalyst decorrelates the subquery into a left join.
    ``overrides`` must hold one row per key.
    """
    df.createOrReplaceTempView("_fill_target")
    overrides.createOrReplaceTempView("_fill_overrides")
    others = ", ".join(f"t.`{c}`" for c in df.columns if c != col)
    sql = (
        f"SELECT {others}, CASE WHEN t.`{col}` IS NULL THEN "
        f"(SELECT o.`{col}` FROM _fill_overrides o WHERE o.`{on}` = t.`{on}`) "
        f"ELSE t.`{col}` END AS `{col}` FROM _fill_target t"
    )
    return spark.sql(sql).select(*df.columns)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, Column | str | Sequence[str]]]) -> DataFrame:
    """Left-join each dimension in order; facts without a match keep null attributes.

    Every dimension must hold one row per join key, so no fact row is repeated.
    """
    out = fact
    for dim, on in dims:
        out = out.join(dim, on, "left")
    return out


def join_period_price(fact: DataFrame, prices: DataFrame, date_col: str = "date",
                      key: str = "product_code", year_col: str = "year", price_col: str = "price_inr") -> DataFrame:
    """Left-join a yearly price on the product and the calendar year of the fact date."""
    p = prices.select(F.col(key).alias("_p_key"), F.col(year_col).alias("_p_year"), F.col(price_col))
    cond = (F.col(key) == F.col("_p_key")) & (F.year(F.col(date_col)) == F.col("_p_year"))
    return fact.join(p, cond, "left").drop("_p_key", "_p_year")


def rollup_monthly(df: DataFrame, date: str, keys: Sequence[str], measure: str,
                   out_date: str = "date", out_measure: str = "sold_quantity") -> DataFrame:
    """Sum daily lines to (month start, keys). Partial aggregation runs before the shuffle."""
    return df.groupBy(F.trunc(F.col(date), "month").alias(out_date), *keys).agg(
        F.sum(measure).cast("bigint").alias(out_measure)
    )


def latest_per_period(df: DataFrame, keys: Sequence[str], date: str, value: str,
                      period: Column | None = None, period_name: str = "year") -> DataFrame:
    """Per key and period (calendar year by default), the row of the latest date;
    among several rows on that date the largest ``value`` wins.

    Written as a max over ``(date, value)`` structs, so it is one hash aggregate with
    map-side partial aggregation, not a window sort. With ``keys=[]`` only the single
    latest date of each period over all keys counts: use
    :func:`latest_period_rows` for that.
    """
    period = F.year(F.col(date)) if period is None else period
    best = F.max(F.struct(F.col(date).alias("d"), F.col(value).alias("v")))
    return (
        df.groupBy(*keys, period.alias(period_name))
        .agg(best.alias("_best"))
        .select(*keys, F.col(period_name), F.col("_best.d").alias(date), F.col("_best.v").alias(value))
    )


def latest_period_rows(df: DataFrame, date: str, period: Column | None = None,
                       period_name: str = "year") -> DataFrame:
    """Rows lying on the latest date of their period across all keys; ties and repeats stay.

    The latest date per period is a tiny aggregate (one row per period), joined back
    by broadcast, so the rows themselves are never gathered into one task.
    """
    period = F.year(F.col(date)) if period is None else period
    marked = df.withColumn(period_name, period)
    latest = marked.groupBy(period_name).agg(F.max(date).alias("_latest"))
    return (
        marked.join(F.broadcast(latest), period_name)
        .filter(F.col(date) == F.col("_latest"))
        .drop("_latest")
    )


def refresh_rollup(gold: DataFrame, silver: DataFrame, changes: DataFrame, date: str = "order_date",
                   keys: Sequence[str] = ("product_code", "customer_code"), measure: str = "quantity",
                   out_date: str = "date", out_measure: str = "sold_quantity") -> DataFrame:
    """The monthly rollup after a batch: every month holding a line of ``changes``
    is recomputed from all ``silver`` lines of that month (late lines included), and
    the other months of ``gold`` stay as they are. A touched month left without
    lines drops out.

    ``changes`` and ``silver`` carry ``date``; the touched months are one row per
    month (bounded by the calendar), so the restriction is a broadcast semi join.
    """
    touched = changes.select(F.trunc(F.col(date), "month").alias("_month")).distinct()
    lines = silver.join(F.broadcast(touched), F.trunc(F.col(date), "month") == F.col("_month"), "left_semi")
    recomputed = rollup_monthly(lines, date, keys, measure, out_date, out_measure)
    kept = gold.join(F.broadcast(touched), F.col(out_date) == F.col("_month"), "left_anti")
    return kept.select(*recomputed.columns).unionByName(recomputed)
