"""Product dimension: clean and key the child catalogue, derive variant and
division, and upsert it into the parent's product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import normalize_space, split_variant, substitute, title_case
from ledgerloom.functions.numbers import surrogate_key
from ledgerloom.operators.merge import upsert_dimension
from ledgerloom.operators.quality import dedupe_rows, one_row_per_key
from ledgerloom.plans.rules import ProductRules
from ledgerloom.sources.warehouse import Warehouse

DIM_COLUMNS = ["product_code", "division", "category", "product", "variant"]


def id_is_valid(c, pattern: str) -> F.Column:
    """True for a trimmed id matching the anchored pattern (null is not valid)."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def clean_products(raw: DataFrame, category_divisions: DataFrame,
                   rules: ProductRules = ProductRules()) -> tuple[DataFrame, DataFrame]:
    """(silver products, quarantine) from the raw catalogue.

    Silver columns: ``product_name`` (cleaned, without variant), ``product_id``
    (trimmed), ``category``, ``variant``, ``product_code``, ``division``, ``product``
    (title-cased, spelling fixed). Quarantine keeps the original values of rows
    whose id is malformed, with ``reason = 'product_id'``.
    """
    deduped = dedupe_rows(raw)
    pid = F.trim(F.col("product_id"))
    ok = id_is_valid(pid, rules.id_pattern)
    quarantine = deduped.filter(~ok).select("product_name", "product_id", "category", F.lit("product_id").alias("reason"))

    name = substitute(normalize_space("product_name"), rules.brand_renames)
    base_name, variant = split_variant(name)
    valid = deduped.filter(ok).select(
        base_name.alias("product_name"),
        pid.alias("product_id"),
        normalize_space("category").alias("raw_category"),
        variant.alias("variant"),
        surrogate_key(pid).alias("product_code"),
    )
    valid = valid.select(
        "*",
        substitute(title_case("product_name"), rules.spelling_fixes).alias("product"),
        substitute(title_case("raw_category"), rules.spelling_fixes).alias("category"),
    ).drop("raw_category")
    divisions = category_divisions.select("category", "division")
    silver = valid.join(divisions, "category", "left")
    return silver.select("product_name", "product_id", "category", "variant", "product_code", "division", "product"), quarantine


def child_dimension(silver: DataFrame) -> DataFrame:
    """One row per child product code, in the parent's dimension shape; a code left
    with two different rows fails the job."""
    return one_row_per_key(silver.select(*DIM_COLUMNS), ["product_code"], "child products")


def product_lookup(silver: DataFrame) -> DataFrame:
    """The valid catalogue products: trimmed ``product_id`` and its ``product_code``."""
    return silver.select("product_id", "product_code").dropDuplicates()


def build_dim_products(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Parent rows whose code has no child row, plus all child rows."""
    return upsert_dimension(parent.select(*DIM_COLUMNS), child.select(*DIM_COLUMNS), ["product_code"])


def run_products(wh: Warehouse, raw: DataFrame, category_divisions: DataFrame, parent: DataFrame,
                 rules: ProductRules = ProductRules()) -> dict[str, DataFrame]:
    """Write bronze, silver, quarantine, the child gold table and the merged dimension.

    The merge target is the warehouse's current dimension when there is one, else
    ``parent``; a rerun with the same input therefore changes nothing.
    """
    bronze = wh.overwrite(raw, "bronze", "products")
    silver, quarantine = clean_products(bronze, category_divisions, rules)
    silver = wh.overwrite(silver, "silver", "products")
    wh.overwrite(quarantine, "quarantine", "products")
    child = wh.overwrite(child_dimension(silver), "gold", "child_dim_products")
    target = wh.read_current("gold", "dim_products")
    merged = build_dim_products(child, parent if target is None else target)
    dim = wh.write_version(merged, "gold", "dim_products")
    return {"silver": silver, "quarantine": wh.read("quarantine", "products"), "child": child, "dim": dim}
