"""Customer dimension: clean the child customer extract, fix and fill cities, and
upsert the result into the parent's customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import compose_label, normalize_space, title_case
from ledgerloom.operators.merge import upsert_dimension
from ledgerloom.operators.modeling import fill_from_overrides, with_constants
from ledgerloom.operators.quality import dedupe_rows, distinct_count_having, groups_with_gaps, one_row_per_key
from ledgerloom.plans.products import id_is_valid
from ledgerloom.plans.rules import CustomerRules

DIM_COLUMNS = ["customer_code", "customer", "market", "platform", "channel"]


def map_city(spellings: DataFrame) -> tuple[DataFrame, F.Column]:
    """Join plan for the city fix: a value equal (case-sensitively) to a spelling
    becomes its city, then anything outside the canonical cities becomes null.

    Returns the joinable rule table (``_spelling``, ``_fixed``, ``_allowed``) and
    the mapped-city expression to use after a left join on the city text.
    """
    allowed = spellings.select(F.col("city").alias("_canon")).distinct()
    fixes = spellings.select(F.col("spelling").alias("_spelling"), F.col("city").alias("_fixed"))
    # Canonical names map to themselves even when the table does not list them.
    canon = allowed.select(F.col("_canon").alias("_spelling"), F.col("_canon").alias("_fixed"))
    rules = fixes.unionByName(canon.join(fixes, "_spelling", "left_anti")).withColumn("_allowed", F.lit(True))
    return rules, F.when(F.col("_allowed"), F.col("_fixed"))


def clean_cities(df: DataFrame, spellings: DataFrame, city_col: str = "city") -> DataFrame:
    """``city`` trimmed and collapsed, then fixed and limited to the allowed cities."""
    rules, mapped = map_city(spellings)
    t = df.withColumn(city_col, normalize_space(city_col))
    return t.join(rules, F.col(city_col) == F.col("_spelling"), "left").withColumn(city_col, mapped).drop(
        "_spelling", "_fixed", "_allowed"
    )


def base_customers(raw: DataFrame, spellings: DataFrame, rules: CustomerRules = CustomerRules(),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Exact copies dropped, ids trimmed (ids that are no digits or exceed a bigint left
    out), names cleaned and title-cased, cities fixed and allow-listed; no override fill
    yet.

    Columns: ``customer_id``, ``customer_name``, ``city`` and those in ``keep``.
    """
    deduped = dedupe_rows(raw)
    cid = F.trim(F.col("customer_id"))
    t = deduped.filter(id_is_valid(cid, rules.id_pattern) & cid.try_cast("bigint").isNotNull()).select(
        cid.alias("customer_id"),
        title_case(normalize_space("customer_name")).alias("customer_name"),
        F.col("city"), *keep,
    )
    return clean_cities(t, spellings)


def filled_customers(raw: DataFrame, spellings: DataFrame, overrides: DataFrame,
                     rules: CustomerRules = CustomerRules()) -> DataFrame:
    """Cleaned customers with null cities filled from the business overrides, before
    identical rows collapse. Columns: ``customer_id``, ``customer_name``, ``city``."""
    base = base_customers(raw, spellings, rules)
    return fill_from_overrides(base, overrides, "customer_id", "city")


def clean_customers(raw: DataFrame, spellings: DataFrame, overrides: DataFrame,
                    rules: CustomerRules = CustomerRules()) -> DataFrame:
    """Cleaned customers with null cities filled from the business overrides;
    identical rows collapse to one, and an id left with two different rows fails
    the job. Columns: ``customer_id``, ``customer_name``, ``city``."""
    return one_row_per_key(filled_customers(raw, spellings, overrides, rules), ["customer_id"], "child customers")


def key_conflicts(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Every distinct cleaned version of the keys that hold more than one, with
    ``versions``, the number of distinct versions of its key.

    The version count is one small aggregate per key, joined back to the distinct
    rows; a key's rows never gather in one task beyond its distinct versions.
    """
    distinct = cleaned.dropDuplicates()
    alias = {k: f"_k{i}" for i, k in enumerate(keys)}
    counts = (
        distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") > 1)
        .select(*[F.col(k).alias(alias[k]) for k in keys], "versions")
    )
    null_safe = [F.col(k).eqNullSafe(F.col(alias[k])) for k in keys]
    return distinct.join(counts, null_safe, "inner").select(*cleaned.columns, "versions")


def child_dimension(cleaned: DataFrame, rules: CustomerRules = CustomerRules()) -> DataFrame:
    """Cleaned customers in the parent's dimension shape."""
    t = cleaned.select(
        F.col("customer_id").try_cast("bigint").alias("customer_code"),
        compose_label(["customer_name", "city"], rules.label_separator).alias("customer"),
    )
    # Two ids can be one number (a leading zero), so the code itself must be unique.
    return one_row_per_key(with_constants(t, rules.constants).select(*DIM_COLUMNS), ["customer_code"], "child customers")


def build_dim_customers(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Parent rows whose code has no child row, plus all child rows."""
    return upsert_dimension(parent.select(*DIM_COLUMNS), child.select(*DIM_COLUMNS), ["customer_code"])


def city_review(cleaned: DataFrame) -> DataFrame:
    """Customers whose city is still unknown after fixes and overrides."""
    return cleaned.filter(F.col("city").isNull()).select(
        F.col("customer_id").try_cast("bigint").alias("customer_code"), "customer_name"
    )


def names_in_cities(base: DataFrame, n: int = 2) -> DataFrame:
    """Names whose customers have exactly ``n`` distinct known cities, with the
    number of distinct customer ids of the name."""
    having = distinct_count_having(base, "customer_name", "city", n)
    ids = base.filter(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count_distinct("customer_id").alias("customers"))
    return having.join(ids, "customer_name").select("customer_name", F.col("cities").cast("bigint"), "customers")


def names_with_gaps(base: DataFrame, n: int = 2) -> DataFrame:
    """Names with exactly ``n`` known cities that also have a customer with no city."""
    return groups_with_gaps(base, "customer_name", "city", n, "customer_id")


def spellings_seen(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """Each cleaned city text of the extract with its customers and mapped city."""
    deduped = dedupe_rows(raw)
    t = deduped.select(F.trim("customer_id").alias("customer_id"), normalize_space("city").alias("city_text"))
    counts = t.groupBy("city_text").agg(F.count_distinct("customer_id").alias("customers"))
    rules, mapped = map_city(spellings)
    return counts.join(rules, F.col("city_text") == F.col("_spelling"), "left").select(
        "city_text", "customers", mapped.alias("mapped_city")
    )


def run_customers(wh, raw: DataFrame, spellings: DataFrame, overrides: DataFrame, parent: DataFrame,
                  rules: CustomerRules = CustomerRules()) -> dict[str, DataFrame]:
    """Write bronze, silver, the child gold table and the merged dimension."""
    bronze = wh.overwrite(raw, "bronze", "customers")
    cleaned = clean_customers(bronze, spellings, overrides, rules)
    silver = wh.overwrite(cleaned, "silver", "customers")
    child = wh.overwrite(child_dimension(silver, rules), "gold", "child_dim_customers")
    target = wh.read_current("gold", "dim_customers")
    merged = build_dim_customers(child, parent if target is None else target)
    dim = wh.write_version(merged, "gold", "dim_customers")
    review = wh.overwrite(city_review(silver), "quarantine", "customers_without_city")
    return {"silver": silver, "child": child, "dim": dim, "review": review}
