"""Business rules of the child company's extracts, passed to the pipelines.

The values are the business's, so they are parameters with these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# An id of exactly eight ASCII digits (a well-formed product id).
PRODUCT_ID_PATTERN = r"^[0-9]{8}\z"
# One or more ASCII digits (a well-formed customer id).
DIGITS_PATTERN = r"^[0-9]+\z"
# Exactly twelve characters, none of them whitespace (a well-formed order id).
ORDER_ID_PATTERN = r"^\S{12}\z"


@dataclass(frozen=True)
class ProductRules:
    # Brand renames applied to the raw name, before title-casing (old, new).
    brand_renames: tuple[tuple[str, str], ...] = (("Trailpeak", "Fieldmark"),)
    # Spelling fixes applied after title-casing, to name and category (wrong, right).
    spelling_fixes: tuple[tuple[str, str], ...] = (("Protien", "Protein"),)
    id_pattern: str = PRODUCT_ID_PATTERN


@dataclass(frozen=True)
class CustomerRules:
    # Fixed attributes of every acquired customer in the parent's dimension.
    constants: dict = field(default_factory=lambda: {"market": "India", "platform": "Fieldmark", "channel": "Acquisition"})
    label_separator: str = "-"
    id_pattern: str = DIGITS_PATTERN


@dataclass(frozen=True)
class OrderRules:
    order_id_pattern: str = ORDER_ID_PATTERN
    product_id_pattern: str = PRODUCT_ID_PATTERN
    customer_id_pattern: str = DIGITS_PATTERN


@dataclass(frozen=True)
class CalendarRules:
    # First and last month of the reporting calendar.
    start: str = "2024-01-01"
    end: str = "2025-12-01"
