"""Benchmark decontamination: a prefix-filtered set join of item windows and documents.

A window is ten consecutive words of a benchmark item, or the whole of a shorter one.
A document that holds a window holds every shingle (three words) of it, so it is enough
to look each window up by one shingle. The shingles of a window are ordered by how
often the documents hold them, and the rarest is its prefix. Documents are joined to
windows on prefix shingles alone; the place of the shingle then fixes where the window
would start and end, and the words there are compared one by one.

Which shingles matter is kept in a table of fixed size, so neither the benchmark nor
the documents are ever held whole: a larger benchmark only lets more shingles through
to the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.storage import map_texts, store
from ledgerloom.llm.text import ALPHANUMERIC, buffers, inside_row, ngram_hashes, slices, word_spans

WINDOW = 10
SHINGLE = 3
SLOT_BITS = 20
_SHIFT = np.uint64(64 - SLOT_BITS)

FIELDS = "n_words long, n_hit long, items array<string>, hits array<struct<first int, words int>>"


def _windows(words: int, window: int) -> list[tuple[int, int]]:
    """First word and length of each window of an item."""
    if words <= window:
        return [(0, words)] if words else []
    return [(first, window) for first in range(words - window + 1)]


def _shingles(hashes: np.ndarray, offsets: np.ndarray, sizes: list[int]):
    """For each size, the hash of the shingle at each word and whether it stays in its row."""
    for n in sizes:
        yield n, ngram_hashes(hashes, n), inside_row(offsets, n)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, carry: list[str] | None = None,
                        id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every document: ``document`` (a struct of the columns in
    ``carry``, the id alone by default) and the columns of ``FIELDS``.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
    ``hits`` lists the found windows (first word from 0, number of words), ``n_hit`` the
    words inside any of them, ``items`` the ids (as strings, sorted) of the items they
    come from. A null text, or one without words, has no words and no hits; a null or
    wordless item is never found. Repeated items are all named; repeated documents are
    answered row by row. An empty benchmark leaves every document without hits.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))

    def item_slots(batches):
        """Slots of all shingles that a window can be looked up by, with their sizes."""
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                _, _, hashes, rows = word_spans(data, offsets, ALPHANUMERIC)
                length = np.repeat(np.diff(rows), np.diff(rows))
                for n, keys, whole in _shingles(hashes, rows, list(range(1, SHINGLE + 1))):
                    whole = whole & (np.minimum(length[: len(keys)], SHINGLE) == n)
                    slots = np.unique(keys[whole] >> _SHIFT).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.full(len(slots), n))], ["slot", "size"])

    known = items.mapInArrow(item_slots, "slot long, size long").distinct().toArrow()
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[known.column("slot").to_numpy()] = True
    sizes = sorted(set(known.column("size").to_pylist()))
    shared_wanted = spark.sparkContext.broadcast(wanted)

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, hashes, rows = word_spans(*buffers(part.column("text")), ALPHANUMERIC)
                for _, keys, whole in _shingles(hashes, rows, sizes):
                    slots = keys >> _SHIFT
                    np.add.at(total, slots[whole & shared_wanted.value[slots]], 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counts = np.zeros(1 << SLOT_BITS, np.int64)
    if sizes:
        texts = documents.select(F.col(text_col).cast("string").alias("text"))
        counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    shared_counts = spark.sparkContext.broadcast(counts)

    def item_windows(batches):
        """Each window under its rarest shingle (ties: the smaller hash, then the first)."""
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                starts, ends, hashes, rows = word_spans(data, offsets, ALPHANUMERIC)
                keys = {n: k for n, k, _ in _shingles(hashes, rows, list(range(1, SHINGLE + 1)))}
                text = data.tobytes().lower()
                out = []
                for item, a, b in zip(part.column("item").to_pylist(), rows[:-1].tolist(), rows[1:].tolist()):
                    for first, length in _windows(b - a, window):
                        n = min(length, SHINGLE)
                        own = keys[n][a + first : a + first + length - n + 1]
                        place = min(range(len(own)), key=lambda i: (shared_counts.value[int(own[i] >> _SHIFT)], int(own[i])))
                        words = [text[starts[i] : ends[i]].decode() for i in range(a + first, a + first + length)]
                        out.append({"key": int(own[place].view(np.int64)), "place": place, "words": words, "item": item})
                yield pa.RecordBatch.from_pylist(out, WINDOW_ROWS)

    windows = store(items.mapInArrow(item_windows, "key long, place int, words array<string>, item string"))
    prefixes = windows.select(F.shiftrightunsigned("key", 64 - SLOT_BITS).alias("slot")).distinct().toArrow()
    prefix = np.zeros(1 << SLOT_BITS, bool)
    prefix[prefixes.column("slot").to_numpy()] = True
    shared_prefix = spark.sparkContext.broadcast(prefix)
    reach = max(window - 1, SHINGLE - 1)

    def candidates(batches):
        """Places of prefix shingles in each document, with the words around them."""
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                starts, ends, hashes, rows = word_spans(data, offsets, ALPHANUMERIC)
                found = [[] for _ in range(part.num_rows)]
                text = None
                for _, keys, whole in _shingles(hashes, rows, sizes):
                    places = np.flatnonzero(whole & shared_prefix.value[keys >> _SHIFT])
                    text = data.tobytes().lower() if text is None and len(places) else text
                    owners = np.searchsorted(rows, places, "right") - 1
                    for i, row, key in zip(places.tolist(), owners.tolist(), keys[places].view(np.int64).tolist()):
                        a, b = max(i - reach, int(rows[row])), min(i + reach + 1, int(rows[row + 1]))
                        around = [text[starts[k] : ends[k]].decode() for k in range(a, b)]
                        found[row].append({"key": key, "at": i - int(rows[row]), "before": i - a, "around": around})
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array(np.diff(rows)), pa.array(found, CANDIDATES)],
                    ["document", "n_words", "candidates"],
                )

    seen = store(
        map_texts(documents, candidates, f"n_words long, candidates array<struct<{CANDIDATE_FIELDS}>>",
                  carry or [id_col], text_col).withColumn("row", F.monotonically_increasing_id())
    )
    start = F.col("before") - F.col("place") + 1
    length = F.size("words")
    hits = (
        seen.where(F.size("candidates") > 0).select("row", F.inline("candidates")).join(windows, "key")
        .where((start >= 1) & (start + length - 1 <= F.size("around")))
        .where(F.slice("around", start, length) == F.col("words"))
        .groupBy("row").agg(
            F.sort_array(F.collect_set("item")).alias("items"),
            F.sort_array(F.collect_set(F.struct((F.col("at") - F.col("place")).alias("first"), length.alias("words")))).alias("hits"),
        )
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.first, h.first + h.words - 1))))
    none = StructType.fromDDL(FIELDS)
    return seen.drop("candidates").join(hits, "row", "left").select(
        "document", "n_words", F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        *(F.coalesce(c, F.array().cast(none[c].dataType)).alias(c) for c in ("items", "hits")),
    )


CANDIDATE_FIELDS = "key long, at int, before int, around array<string>"
CANDIDATES = pa.list_(pa.struct(
    [("key", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.list_(pa.string()))]
))
WINDOW_ROWS = pa.schema(
    [("key", pa.int64()), ("place", pa.int32()), ("words", pa.list_(pa.string())), ("item", pa.string())]
)
