"""Date parsing and calendar expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order date spellings, in priority order (day-first wins over month-first).
ORDER_DATE_FORMATS = (
    "MMMM dd, yyyy",
    "yyyy/MM/dd",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "yyyy-MM-dd",
    "MM/dd/yyyy",
)

# Price month spellings, in priority order.
PRICE_MONTH_FORMATS = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "yyyy/MM/dd",
)

# Each pattern letter run and the exact text shape it accepts.
_SHAPES = {"yyyy": "[0-9]{4}", "MMMM": "[A-Za-z]+", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shape_regex(fmt: str) -> str:
    """Anchored regex for the whole-value shape of a date pattern.

    Spark's parser is lenient about field widths; the guard makes ``dd`` and ``MM``
    exactly two digits and ``yyyy`` exactly four.
    """
    out, i = "", 0
    while i < len(fmt):
        for token in ("yyyy", "MMMM", "MM", "dd"):
            if fmt.startswith(token, i):
                out += _SHAPES[token]
                i += len(token)
                break
        else:
            ch = fmt[i]
            out += "\\" + ch if ch in r".^$*+?()[]{}|\/" else ch
            i += 1
    return "^" + out + r"\z"


def _try_format(c: Column, fmt: str) -> Column:
    return F.when(c.rlike(_shape_regex(fmt)), F.try_to_date(c, fmt))


def parse_date(c: Column | str, formats: Sequence[str]) -> Column:
    """The first format that gives a real date wins; otherwise null."""
    c = _col(c)
    return F.coalesce(*[_try_format(c, f) for f in formats])


def date_format_name(c: Column | str, formats: Sequence[str]) -> Column:
    """Name of the first format that parses the value: the pattern text, ``'null'``
    for a null value, ``'unparsed'`` when none does."""
    c = _col(c)
    out = F.when(c.isNull(), F.lit("null"))
    for f in formats:
        out = out.when(_try_format(c, f).isNotNull(), F.lit(f))
    return out.otherwise(F.lit("unparsed"))


def month_start(c: Column | str) -> Column:
    """First day of the value's month."""
    return F.trunc(_col(c), "month")


def calendar_attributes(df: DataFrame, col: str) -> DataFrame:
    """Add the month calendar attributes of a month-start date column:
    ``date_key`` (yyyyMM int), ``year``, ``month_name``, ``month_short_name``,
    ``quarter`` (``Q3``) and ``year_quarter`` (``2025-Q3``)."""
    d = F.col(col)
    q = F.quarter(d).cast("string")
    return df.withColumns(
        {
            "date_key": F.date_format(d, "yyyyMM").cast("int"),
            "year": F.year(d),
            "month_name": F.date_format(d, "MMMM"),
            "month_short_name": F.date_format(d, "MMM"),
            "quarter": F.concat(F.lit("Q"), q),
            "year_quarter": F.concat(F.year(d).cast("string"), F.lit("-Q"), q),
        }
    )
