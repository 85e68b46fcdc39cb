"""Ranks within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc_within(df: DataFrame, groups: Sequence[str], value: str, out: str = "rank", dense: bool = False,
                     buckets: int = 200, accuracy: int = 2_000) -> DataFrame:
    """``out`` = 1 + the number of rows of the same group with a larger ``value`` (ties
    share a rank), without sorting a whole group in one task. With ``dense`` it is
    1 + the number of distinct larger values.

    A plain ``rank()`` window over a group sends all of its rows to one task; one
    group (a market holding every acquired customer) can hold most of the rows, and
    many of them can share one value. So each distinct value of a group is ranked
    once, with its number of rows, and joined back. The values of a group are cut
    into about ``buckets`` ranges by approximate quantiles:

        rank = 1 + (rows in higher ranges) + (rows with a larger value in the range),

    where the first term is a running sum over at most ``buckets`` range counts per
    group, and the second a window over one range. The result is exact; the quantiles
    only balance the ranges. A row with a null ``value`` gets a null rank and is
    counted in no other row's rank.
    """
    # As one struct, group columns that are null compare equal in a join.
    keyed = df.withColumn("_group", F.struct(*groups))
    rows = F.max(F.lit(1)) if dense else F.count(F.lit(1))
    values = keyed.filter(F.col(value).isNotNull()).groupBy("_group", value).agg(rows.alias("_rows"))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = values.groupBy("_group").agg(F.percentile_approx(value, fractions, accuracy).alias("_cuts"))
    # Range index: the number of cut points below the value (higher value, higher index).
    below = F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    ranged = values.join(cuts, "_group").select("_group", value, "_rows", below.alias("_range"))
    higher = Window.partitionBy("_group").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    above = ranged.groupBy("_group", "_range").agg(F.sum("_rows").alias("_rows")).select(
        "_group", "_range", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_above"))
    larger = Window.partitionBy("_group", "_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.coalesce(F.sum("_rows").over(larger), F.lit(0)))
    ranks = inside.join(above, ["_group", "_range"]).select(
        "_group", value, (F.col("_above") + F.col("_inside") + 1).cast("int").alias(out))
    return keyed.join(ranks, ["_group", value], "left").select(*df.columns, out)
