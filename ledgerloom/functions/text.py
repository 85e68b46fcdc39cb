"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space, non-breaking and other Unicode spaces included.
WHITE_SPACE = r"[\p{Z}\x{09}-\x{0D}\x{85}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_space(c: Column | str) -> Column:
    """Collapse every whitespace run to one space and trim the ends. A non-breaking
    space counts as whitespace, so names that look the same are the same.

    A numeric column comes out as its text form, so ids can be compared as text.
    """
    return F.trim(F.regexp_replace(_col(c).cast("string"), WHITE_SPACE, " "))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Null stays null. Letters after a hyphen or apostrophe are not capitalised.
    """
    return F.initcap(_col(c))


def substitute(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered, case-sensitive literal substring replacements."""
    out = _col(c)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def split_variant(c: Column | str) -> tuple[Column, Column]:
    """Split ``name (variant)`` into the name and the variant.

    The variant is the text between the first ``(`` and the last ``)``; it is ``''``
    when the name has no such span (a null name included). The name is the rest,
    trimmed.
    """
    c = _col(c)
    variant = F.coalesce(F.regexp_extract(c, r"\((.*)\)", 1), F.lit(""))
    name = F.trim(F.regexp_replace(c, r"\(.*\)", ""))
    return name, variant


def compose_label(cols: Sequence[Column | str], sep: str = "-") -> Column:
    """Join the non-null values with ``sep``; all null gives ``''``."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def map_lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look a value up in a small literal mapping; unmapped values give null.

    For mappings that grow with the data, join a rule table instead.
    """
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def null_unless_allowed(c: Column | str, allowed: Iterable[str]) -> Column:
    """Keep a value only when it is in the allow-list; otherwise null."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c)


def strip_weekday(c: Column | str) -> Column:
    """Trim, then drop a leading ``Word,`` and the spaces after it."""
    return F.regexp_replace(F.trim(_col(c)), r"^[A-Za-z]+,\s*", "")
