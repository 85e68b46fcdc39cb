"""Validation, quarantine, deduplication and profiling operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_by_pattern(df: DataFrame, col: str, regex: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by an anchored pattern on ``col``: (matching, the rest).

    A null value is not a match, so every row lands on exactly one side.
    """
    ok = F.coalesce(F.col(col).rlike(regex), F.lit(False))
    return df.filter(ok), df.filter(~ok)


def mark_invalid(df: DataFrame, rules: Mapping[str, Column], sentinel: str = "INVALID") -> DataFrame:
    """Overwrite each value whose rule fails (or is null) with ``sentinel``.

    ``rules`` maps a column name to a boolean Column that is true for a good value.
    """
    return df.withColumns(
        {name: F.when(F.coalesce(ok, F.lit(False)), F.col(name)).otherwise(F.lit(sentinel)) for name, ok in rules.items()}
    )


def failed_checks(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the failing checks, in the given order.

    Each check is ``(name, ok)``; a null ``ok`` counts as a failure.
    """
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    )


def split_valid(
    df: DataFrame, checks: Sequence[tuple[str, Column]], reasons_col: str = "reasons"
) -> tuple[DataFrame, DataFrame]:
    """Rows passing every check, and the rejected rows with a ``reasons`` array.

    The reasons are computed once, so a row is on exactly one side.
    """
    marked = df.withColumn(reasons_col, failed_checks(checks))
    valid = marked.filter(F.size(reasons_col) == 0).drop(reasons_col)
    rejected = marked.filter(F.size(reasons_col) > 0)
    return valid, rejected


def rows_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is still null, for review."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def replace_values(df: DataFrame, col: str, mapping: DataFrame | Mapping[str, str],
                   key: str = "spelling", value: str = "city") -> DataFrame:
    """Replace whole values of ``col`` by their case-sensitive fix; others pass through.

    ``mapping`` is either a small dict or a rule DataFrame with ``key`` and ``value``
    columns (one row per key). A DataFrame is joined, so it may be any size.
    """
    if isinstance(mapping, Mapping):
        return df.replace(dict(mapping), subset=[col]) if mapping else df
    rules = mapping.select(F.col(key).alias("_fix_key"), F.col(value).alias("_fix_value"))
    joined = df.join(rules, F.col(col) == F.col("_fix_key"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_fix_value"), F.col(col))).drop("_fix_key", "_fix_value")


def dedupe_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Remove exact duplicate rows; columns in ``ignore`` do not take part in the
    comparison (one arbitrary row of each group keeps them)."""
    if not ignore:
        return df.dropDuplicates()
    return df.dropDuplicates([c for c in df.columns if c not in set(ignore)])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column: the spellings a fix-up table must cover."""
    return df.select(col).distinct()


def row_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``distinct_rows`` over all columns (nulls equal)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
    )


def describe_columns(df: DataFrame, col: str) -> DataFrame:
    """Typed summary of one numeric column: rows, mean, sample stddev, min, max."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("rows"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def distinct_count_having(df: DataFrame, key: str, col: str, n: int, out: str = "cities") -> DataFrame:
    """Groups of ``key`` (non-null) with exactly ``n`` distinct non-null ``col`` values."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(col).alias(out))
        .filter(F.col(out) == n)
    )


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by``, which should be a total order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def groups_with_gaps(df: DataFrame, key: str, col: str, n: int, id_col: str) -> DataFrame:
    """Keys with exactly ``n`` distinct known ``col`` values that also have rows where
    ``col`` is null: ``key`` and ``missing`` (distinct ``id_col`` values with a gap)."""
    having = distinct_count_having(df, key, col, n).select(key)
    gaps = (
        df.filter(F.col(key).isNotNull() & F.col(col).isNull())
        .groupBy(key)
        .agg(F.count_distinct(id_col).alias("missing"))
    )
    return gaps.join(having, key, "left_semi")


def sorted_preview(df: DataFrame, by: Sequence[str], n: int | None = None, position: str = "position") -> DataFrame:
    """Ascending sort on ``by`` (nulls first); with ``n``, the first ``n`` rows numbered
    from 1 in ``position``.

    The top-``n`` is a per-partition top-k followed by a merge of ``n`` rows per
    partition, so no task sorts the whole input.
    """
    order = [F.col(c).asc_nulls_first() for c in by]
    if n is None:
        return df.orderBy(*order)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def one_row_per_key(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Collapse identical rows to one per key; a key left with two different rows
    fails the job that runs the plan.

    One hash aggregate per key takes the smallest and largest row (map-side partial
    aggregation, so a hot key moves two rows per task, not its rows); when they
    differ, ``raise_error`` stops the job with the key in the message. The check is
    part of the plan, so it costs no separate Spark job.
    """
    others = [c for c in df.columns if c not in set(keys)]
    if not others:
        return df.dropDuplicates()
    row = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    message = F.concat(F.lit(f"{what}: key "), F.to_json(F.struct(*[F.col(k) for k in keys])),
                       F.lit(" has two different rows"))
    checked = agg.filter(F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(*keys, *[F.col(f"_lo.{c}").alias(c) for c in others]).select(*df.columns)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when a key holds two different rows (the check runs one Spark job)."""
    clash = df.dropDuplicates().groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"{what}: key {dict(zip(keys, clash[0][:len(keys)]))} has two different rows")
