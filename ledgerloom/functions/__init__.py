"""Column expressions. Every function takes and returns ``pyspark.sql.Column``
and stays inside Spark's built-in (code-generated) expressions."""

from ledgerloom.functions.text import (
    compose_label,
    map_lookup,
    normalize_space,
    null_unless_allowed,
    split_variant,
    strip_weekday,
    substitute,
    title_case,
)
from ledgerloom.functions.numbers import (
    clean_amount,
    is_decimal_text,
    line_amount,
    surrogate_key,
    to_whole_number,
)
from ledgerloom.functions.dates import (
    ORDER_DATE_FORMATS,
    PRICE_MONTH_FORMATS,
    calendar_attributes,
    date_format_name,
    month_start,
    parse_date,
)

__all__ = [
    "compose_label", "map_lookup", "normalize_space", "null_unless_allowed", "split_variant",
    "strip_weekday", "substitute", "title_case", "clean_amount", "is_decimal_text", "line_amount",
    "surrogate_key", "to_whole_number", "ORDER_DATE_FORMATS", "PRICE_MONTH_FORMATS",
    "calendar_attributes", "date_format_name", "month_start", "parse_date",
]
