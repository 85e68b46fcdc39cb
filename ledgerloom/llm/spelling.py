"""Spelling variants of the words of a corpus, found with permuterm rotations.

A word is marked with a terminator and rotated to each of its characters. Rotated to the
place after a character, it ends in that character: words that differ in this character
alone share all that stands before it, and a word that lacks the character is that
shared part itself. So in the sorted rotations the near words of a word, whether by a
replacement, a missing or an extra character, are the ranges under its rotations cut by
their last character. A range holds one word for each letter of the alphabet at most.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import store
from ledgerloom.llm.text import slices

# Never part of a word.
_END = "$"
# Different words that a task counts before it hands them on, and bytes it splits at a time.
_WORDS_HELD = 200_000
_BYTES_SPLIT = 1 << 20
# Letters of the Latin-1 alphabet, A-Z in lower case; anything else parts words.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256)
)


def split_words(text: str) -> Iterator[list[bytes]]:
    """Runs of Latin-1 letters of a text in Latin-1, in lists of bounded length."""
    data = text.encode("latin-1", "replace").translate(_LETTERS)
    first = 0
    while first < len(data):
        last = data.find(b" ", first + _BYTES_SPLIT)
        last = len(data) if last < 0 else last
        yield data[first:last].split()
        first = last


def count_words(documents: DataFrame, text_col: str = "text", min_length: int = 5) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of ``min_length`` characters or more."""
    def run(batches):
        def table():
            kept = {w: n for w, n in counts.items() if len(w) >= min_length}
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in kept], pa.string()), pa.array(kept.values(), pa.int64())],
                ["word", "n"],
            )

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    for words in split_words(text or ""):
                        counts.update(words)
                if len(counts) > _WORDS_HELD:
                    yield table()
                    counts.clear()
        yield table()

    texts = documents.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in the ranges of sorted rotations, a row for each word of a range."""
    def scan(rows: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
        size = np.diff(edges)
        many = np.repeat(size > 1, size)
        top = np.repeat(edges[:-1], size)
        # The range is sorted by count: a word's best neighbour is the first, or the second for the first.
        best = np.where(np.arange(len(top)) == top, top + 1, top)[many]
        skips, first = (np.asarray(rows.column(c)).astype(np.int64) for c in ("skips", "first"))
        skipping, firsts = (np.repeat(np.add.reduceat(x, edges[:-1]), size) for x in (skips, first))
        near = np.where(skips > 0, skipping - 1 + first * (np.repeat(size, size) - skipping), firsts)
        return pa.RecordBatch.from_arrays(
            [rows.column("word").filter(pa.array(many)).combine_chunks(), pa.array(near[many]),
             rows.column("order").take(pa.array(best)).combine_chunks(), rows.column("word").take(pa.array(best)).combine_chunks()],
            ["word", "near", "order", "best"],
        )

    # The last range of a batch may go on in the next one.
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        shared = rows.column("shared")
        edges = np.flatnonzero(np.asarray(pc.not_equal(shared[1:], shared[:-1]))) + 1
        if len(edges):
            yield scan(rows.slice(0, edges[-1]), np.append(0, edges))
        held = rows.slice(edges[-1] if len(edges) else 0)
    if held is not None and held.num_rows:
        yield scan(held, np.array([0, held.num_rows]))


def near_words(words: DataFrame) -> DataFrame:
    """For every ``word`` (with its count ``n``) that has near words: their number
    ``n_near`` and the most frequent one, ``best`` (``n``, ``word``; of equally frequent
    ones the first in code-point order)."""
    order = (-F.col("n")).alias("order")
    rotations = words.select("word", order, F.expr("explode(sequence(0, length(word))) as place")).select(
        "word", "order", "place", F.expr(f"concat(substring(word, place + 1), '{_END}', substring(word, 1, place))").alias("turned"))
    # A range starts with the word that is the shared part itself; the others skip a letter.
    whole = rotations.select(F.col("turned").alias("shared"), "order", "word", F.lit(False).alias("skips"), F.lit(False).alias("first"))
    # Leaving out any letter of a doubled one gives the same word: only the first counts.
    skipping = rotations.where("place > 0").selectExpr(
        "substring(turned, 1, length(turned) - 1) as shared", "order", "word", "true as skips",
        "substring(turned, -1, 1) <> substring(turned, -2, 1) as first")
    near = (
        whole.union(skipping).repartitionByRange("shared").sortWithinPartitions("shared", "order", "word")
        .mapInArrow(_scan_ranges, "word string, near long, order long, best string")
    )
    return near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("order", "best")).alias("top")).select(
        "word", "n_near", F.struct((-F.col("top.order")).alias("n"), F.col("top.best").alias("word")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``root`` of every ``word`` that has a ``form``: the end of the chain of forms.

    Each round doubles the steps that are followed, and the rounds are stored. Chains
    must not run in circles.
    """
    roots = store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(documents: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                    times: int = 2) -> DataFrame:
    """Every frequent word of the documents with its more frequent spelling: ``word``,
    ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of Latin-1 letters, A-Z in lower case, that have ``min_length``
    characters or more and occur ``min_count`` times or more. Near words differ by one
    inserted, deleted or replaced character. ``form`` is the most frequent near word (of
    equals the first in code-point order) if it is at least ``times`` as frequent as the
    word, else null; ``root`` is where the forms lead in the end. ``times`` must be above
    1. Null and empty texts hold no words; no words give no rows.
    """
    words = store(count_words(documents, text_col, min_length).where(F.col("n") >= min_count))
    form = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    formed = store(words.join(near_words(words), "word", "left").select(
        "word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        form["n"].alias("form_n")))
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
