"""Upserts and change capture written as DataFrame jobs (no table format needed)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.quality import one_row_per_key


def _null_safe_equal(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def upsert_dimension(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 upsert: source rows replace target rows of the same key, new keys are
    inserted, and target rows without a source row are kept. Nothing is deleted.

    A source with a null key, or with two different rows for one key, fails the job
    that runs the plan. Applying the same source twice gives the same result.
    """
    source = one_row_per_key(source.select(*target.columns), keys, "upsert source")
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    source = source.filter(F.when(no_key, F.raise_error(F.lit("upsert source: a key is null"))).otherwise(F.lit(True)))
    return _replace_keys(target, source, keys)


def _replace_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    kept = target.join(source.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def upsert_actions(before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """What an upsert of ``after`` into ``before`` does to each key.

    One row per key in either side: ``action`` is ``insert`` (only in ``after``),
    ``update`` (both, some compared column differs, null equal to null),
    ``unchanged`` (both, all equal) or ``keep`` (only in ``before``). The compared
    columns come out as ``old_<col>`` and ``new_<col>``.
    """
    b = before.select(*keys, *compare, F.lit(True).alias("_in")).alias("b")
    a = after.select(*keys, *compare, F.lit(True).alias("_in")).alias("a")
    on = [F.col(f"b.{k}") == F.col(f"a.{k}") for k in keys]
    j = b.join(a, on, "full_outer")
    action = (
        F.when(F.col("b._in").isNull(), F.lit("insert"))
        .when(F.col("a._in").isNull(), F.lit("keep"))
        .when(_null_safe_equal(compare, "a", "b"), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    key_cols = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys]
    olds = [F.col(f"b.{c}").alias(f"old_{c}") for c in compare]
    news = [F.col(f"a.{c}").alias(f"new_{c}") for c in compare]
    return j.select(*key_cols, action.alias("action"), *olds, *news)


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Change feed between two versions of a keyed table.

    One row per key that was inserted, deleted or whose ``value`` changed:
    ``change_type`` (``insert``, ``delete``, ``update``), ``before_<value>`` and
    ``after_<value>``. Keys with equal values are not listed.
    """
    b = before.select(*keys, F.col(value).alias("_before"), F.lit(True).alias("_b")).alias("b")
    a = after.select(*keys, F.col(value).alias("_after"), F.lit(True).alias("_a")).alias("a")
    # Keys match null-safely, so a group with a null key part is one group on both sides.
    on = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    j = b.join(a, on, "full_outer").select(
        *[F.when(F.col("a._a"), F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in keys],
        "_before", "_b", "_after", "_a")
    change = (
        F.when(F.col("_b").isNull(), F.lit("insert"))
        .when(F.col("_a").isNull(), F.lit("delete"))
        .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit("update"))
    )
    return (
        j.select(*keys, change.alias("change_type"), F.col("_before").alias(f"before_{value}"),
                 F.col("_after").alias(f"after_{value}"))
        .filter(F.col("change_type").isNotNull())
    )


def replace_groups(target: DataFrame, recomputed: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace every ``scope`` group present in ``recomputed``; other groups stay.

    This is the fact upsert: the recomputed months replace the stored months whole,
    so a corrected or extended batch never double-counts.
    """
    kept = target.join(recomputed.select(*scope).distinct(), list(scope), "left_anti").select(*target.columns)
    return kept.unionByName(recomputed.select(*target.columns))


def upsert_fact(target: DataFrame, source: DataFrame, keys: Sequence[str], period: str | None = None) -> DataFrame:
    """Type-1 upsert of fact rows on a composite key: source rows replace target rows
    of the same key, new keys are inserted, other target rows stay.

    With ``period`` (a column of both sides, such as the month), only the target
    rows of the periods present in ``source`` take part and are returned: the new
    content of exactly those periods, ready for a dynamic partition overwrite, so
    untouched months are neither read nor rewritten. ``source`` must hold one row
    per key, with the measure already totalled over every line of the key (a
    partial batch total would overwrite the full one).
    """
    if period is not None:
        target = target.join(source.select(period).distinct(), period, "left_semi")
    return _replace_keys(target, source, keys)
