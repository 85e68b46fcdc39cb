"""Number, key and amount expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number; false for null or anything else."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def to_whole_number(c: Column | str) -> Column:
    """Decimal text such as ``38.0`` or ``-3.7`` to a bigint, truncated toward zero.

    The whole part is taken from the text itself, so no precision is lost through a
    floating-point step. Text that is not a decimal number gives null.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(is_decimal_text(c), whole.try_cast("bigint"))


def clean_amount(c: Column | str, default: int | None = 0) -> Column:
    """Money text to whole rupees: minus signs are removed, a decimal number keeps its
    whole part, anything else (null, words, ``123x``) becomes ``default``."""
    unsigned = F.replace(_col(c), F.lit("-"), F.lit(""))
    value = to_whole_number(unsigned)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("bigint"))


def surrogate_key(c: Column | str) -> Column:
    """64-character lower-case hex SHA-256 of the value's text."""
    return F.sha2(_col(c).cast("string"), 256)


def line_amount(qty: Column | str, price: Column | str) -> Column:
    """Line revenue; null when either side is null."""
    return _col(qty) * _col(price)
