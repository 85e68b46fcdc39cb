"""Secret scans with built-in Spark functions only.

Three patterns find credentials of a known shape. A fourth rule finds strings that look
random: over every window of a candidate string the Shannon entropy of its characters
is taken, counts and entropy being updated by the character that enters and the one
that leaves. Strings that hold a placeholder from the allow-list are left alone by that
rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
PLACEHOLDERS = ("example", "placeholder", "xxxxxxxx", "0123456789", "abcdefghij", "00000000")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of ``alphabet`` (folded to lower case if ``fold``) with ``window``
    characters or more, a digit and a letter among them; a window of at least ``bits``
    of entropy a character counts as random."""

    kind: str
    pattern: str
    alphabet: str
    fold: bool
    window: int
    bits: float


CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])", "0123456789abcdef", True, 20, 2.9),
    CharacterClass(
        "random_text", r"[A-Za-z0-9+/_-]{24,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", False, 24, 4.0,
    ),
)
_KINDS = ("assign", "access", "hex", *(c.kind for c in CLASSES))
_SPAN = "array<struct<start:int,rank:int,kind:string,stop:int,found:string>>"
_BLOCK = 256


def _bind(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def running_sums(numbers: str) -> str:
    """SQL for the running sums of an array of numbers. An array can only grow by being
    copied, so the sums are built in blocks and the long array is put together once."""
    blocks = f"transform(sequence(0, size(_n) div {_BLOCK}), b -> slice(_n, b * {_BLOCK} + 1, {_BLOCK}))"
    before = "aggregate(_blocks, array(0), (s, b) -> concat(s, array(element_at(s, -1) + aggregate(b, 0, (t, n) -> t + n))))"
    within = f"slice(aggregate(b, array(base), (s, n) -> concat(s, array(element_at(s, -1) + n))), 2, {_BLOCK})"
    sums = f"flatten(zip_with(_blocks, slice({before}, 1, size(_blocks)), (b, base) -> {within}))"
    return _bind(numbers, "_n", _bind(blocks, "_blocks", sums))


def spans_of(text: str, pattern: str, kind: str) -> Column:
    """Leftmost, non-overlapping matches in the column ``text`` with their places in
    characters. What lies between the matches gives the places."""
    literal = pattern.replace("\\", "\\\\").replace("'", "\\'")
    matches = f"""
        zip_with(regexp_extract_all({text}, '{literal}', 0), split({text}, '{literal}', -1),
                 (found, gap) -> named_struct('found', found, 'size', coalesce(length(found), 0), 'gap', length(gap)))
    """
    stops = running_sums("transform(_m, m -> m.gap + m.size)")
    spans = f"""
        zip_with(_m, {stops}, (m, stop) -> named_struct(
            'start', stop - m.size, 'rank', {_KINDS.index(kind)}, 'kind', '{kind}', 'stop', stop, 'found', m.found))
    """
    # The text after the last match has no match beside it.
    return F.expr(f"cast(filter({_bind(matches, '_m', spans)}, m -> m.found is not null) as {_SPAN})")


def random_part(found: str, group: CharacterClass) -> str:
    """SQL for the part of the string ``found`` that its random windows cover, as a
    struct of ``first`` and ``last`` (end exclusive), ``first`` -1 if there is none."""
    size = group.window
    text = f"lower({found})" if group.fold else found
    codes = f"transform(filter(split({text}, ''), c -> c <> ''), c -> instr('{group.alphabet}', c))"
    # The counts are a string with one character for each of the alphabet, '0' for none, so
    # that a window changes two characters of it and not a whole array.
    entering, leaving = (f"(ascii(substring(s.counts, c.{c}, 1)) - 48)" for c in ("new", "old"))
    added = f"overlay(s.counts placing char({entering} + 49) from c.new)"
    # n * log2(n) summed over the counts is all that changes in the entropy of a window.
    weight = "if({0} < 2, 0D, ({0}) * log2({0}))".format
    random = f"s.at >= {size} and log2({size}) - s.total / {size} >= {group.bits} - 1e-9"
    seen = f"'first', if({random} and s.first < 0, s.at - {size}, s.first), 'last', if({random}, s.at, s.last)"
    return f"""
        aggregate(
            zip_with({codes}, slice(concat(array_repeat(0, {size}), {codes}), 1, length({found})),
                     (new, old) -> named_struct('new', new, 'old', old)),
            named_struct('counts', repeat('0', {len(group.alphabet)}), 'total', 0D, 'at', 0, 'first', -1, 'last', -1),
            (s, c) -> named_struct(
                'counts', if(c.new = c.old, s.counts, if(c.old = 0, {added},
                    overlay({added} placing char({leaving} + 47) from c.old))),
                'total', if(c.new = c.old, s.total,
                    s.total + {weight(entering + " + 1")} - {weight(entering)}
                    + if(c.old = 0, 0D, {weight(leaving + " - 1")} - {weight(leaving)})),
                'at', s.at + 1, {seen}),
            s -> named_struct({seen}))
    """


def find_secrets(documents: DataFrame, carry: list[str] | None = None, text_col: str = "text",
                 placeholders: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Secrets in every document: ``document`` (a struct of the columns in ``carry``,
    the id alone by default) and ``spans``, an array of ``start``, ``rank``, ``kind``,
    ``stop`` (end exclusive, both in characters) and ``found``, by start and kind.

    Kinds are ``assign`` (a value of 12 characters or more after a telling name),
    ``access`` (access key ids of 18 or more), ``hex`` (16 or more) and the random ones
    of ``CLASSES``. A null or empty text has no spans; repeated rows are answered alike.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in carry or ["doc_id"]]).alias("document")
    rows = documents.select(document, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    allowed = " or ".join(f"contains(lower(m.found), '{p}')" for p in placeholders) or "false"
    named = {
        "assign": (ASSIGN, "length(regexp_extract(m.found, '{}', 2)) >= 12".format(ASSIGN.replace("\\", "\\\\").replace("'", "\\'"))),
        "access": (ACCESS, "length(m.found) >= 18"),
        "hex": (HEX, "true"),
    }
    parts = {}
    for kind, (pattern, holds) in named.items():
        rows = rows.withColumn(f"_{kind}", F.when(F.regexp_like("text", F.lit(pattern)), spans_of("text", pattern, kind)))
        parts[kind] = f"filter(_{kind}, m -> {holds})"
    for group in CLASSES:
        rows = rows.withColumn(
            f"_{group.kind}", F.when(F.regexp_like("text", F.lit(group.pattern)), spans_of("text", group.pattern, group.kind))
        )
        candidates = f"filter(_{group.kind}, m -> m.found rlike '[0-9]' and m.found rlike '[A-Za-z]' and not ({allowed}))"
        parts[group.kind] = f"""
            transform(
                filter(transform({candidates}, m -> named_struct('m', m, 'part', {random_part("m.found", group)})),
                       x -> x.part.first >= 0),
                x -> named_struct('start', x.m.start + x.part.first, 'rank', x.m.rank, 'kind', x.m.kind,
                                  'stop', x.m.start + x.part.last,
                                  'found', substring(x.m.found, x.part.first + 1, x.part.last - x.part.first)))
        """
    every = ", ".join(f"coalesce({part}, cast(array() as {_SPAN}))" for part in parts.values())
    return rows.select("document", F.expr(f"array_sort(concat({every}))").alias("spans"))
