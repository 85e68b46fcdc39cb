"""Quality rules: hashed n-gram likelihood ratio of trusted text against the corpus.

Every text is cut into overlapping runs of four UTF-8 bytes, hashed to a fixed number
of slots. One multinomial over the slots is counted from trusted documents, the other
from the whole corpus. A document's score is the mean log ratio of the two over its
runs: near zero for text like the trusted part, clearly negative for symbol-ridden,
shouted or otherwise foreign text. Slot weights are whole numbers of micro-nats, so a
document gets the same score however its rows are dealt out.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import map_texts
from ledgerloom.llm.text import ASCII_SPACE, buffers, inside_row, slices

SLOT_BITS = 16
_WIDTH = 4
_MICRO = 1_000_000
# Share of the corpus distribution mixed into the trusted one; bounds the penalty of a
# run that no trusted text holds.
_PRIOR = 0.01

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, score double, kept boolean"
)


def surface_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words inside three-word
    windows that the text holds more than once."""
    words = text.split()
    characters = text.translate(None, ASCII_SPACE + bytes(range(0x80, 0xC0)))
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        covered = 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), len(characters), symbols, len(lines) - len(set(lines)), repeated


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the run that starts at each byte, and whether it stays in its row."""
    count = max(len(data) - _WIDTH + 1, 0)
    run = np.zeros(count, np.uint32)
    for k in range(_WIDTH):
        run |= data[k : k + count].astype(np.uint32) << np.uint32(8 * k)
    run *= np.uint32(0x9E3779B1)
    run ^= run >> np.uint32(15)
    run *= np.uint32(0x85EBCA77)
    return run >> np.uint32(32 - SLOT_BITS), inside_row(offsets, _WIDTH)


def fit_weights(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_trusted: int = 20_000) -> np.ndarray:
    """Weight of each slot in micro-nats.

    ``trusted`` lists ids of trusted documents in ``id_col``; at most ``max_trusted`` of
    them, chosen by hash, make the trusted model. The corpus model counts every
    document. Without any trusted text all weights are zero.
    """
    key = F.xxhash64(id_col)
    chosen = (
        trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
        .orderBy(key, id_col).limit(max_trusted).select(F.col(id_col).alias("trusted_id"))
    )
    flagged = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("trusted_id"), "left"
    ).select(F.col("trusted_id").isNotNull().alias("is_trusted"), F.col("text").cast("string").alias("text"))

    def count(batches):
        total = np.zeros((2, 1 << SLOT_BITS), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                slots, whole = _slots(data, offsets)
                good = np.repeat(part.column("is_trusted").to_numpy(zero_copy_only=False), np.diff(offsets))
                total[0] += np.bincount(slots[whole], minlength=1 << SLOT_BITS)
                total[1] += np.bincount(slots[whole & good[: len(slots)]], minlength=1 << SLOT_BITS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["slot", "corpus", "good"]
        )

    counts = (
        flagged.mapInArrow(count, "slot long, corpus long, good long")
        .groupBy("slot").agg(F.sum("corpus").alias("corpus"), F.sum("good").alias("good")).toArrow()
    )
    weights = np.zeros(1 << SLOT_BITS, np.int64)
    corpus, good = (counts.column(c).to_numpy().astype(float) for c in ("corpus", "good"))
    if good.sum():
        p, q = corpus / corpus.sum(), good / good.sum()
        weights[counts.column("slot").to_numpy()] = np.rint(_MICRO * np.log((q / p + _PRIOR) / (1 + _PRIOR)))
    return weights


def rate_quality(documents: DataFrame, trusted: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", threshold: float = -0.5, min_words: int = 50,
                 max_repeat_percent: int = 50, max_trusted: int = 20_000) -> DataFrame:
    """Counts, score and verdict of every document: ``document`` (a struct of the
    columns in ``carry``, the id alone by default) and the columns of ``FIELDS``.

    ``base_failed`` marks texts with too few words or too large a share of repeated
    ones. ``kept`` is true for all others with ``score >= threshold``. A null text
    counts as empty, scores 0 and fails by its word count; a text under four bytes
    scores 0. Repeated rows are rated alike; no documents give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        fit_weights(documents, trusted, id_col, text_col, max_trusted)
    )

    def rate(batches):
        weights = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                slots, whole = _slots(data, offsets)
                sums = np.zeros(len(data) + 1, np.int64)
                np.cumsum(np.where(whole, weights[slots], 0), out=sums[1 : len(slots) + 1])
                sums[len(slots) + 1 :] = sums[len(slots)]
                runs = np.maximum(np.diff(offsets) - _WIDTH + 1, 1)
                score = np.diff(sums[offsets]) / runs / _MICRO
                raw = data.tobytes()
                counts = np.array(
                    [surface_counts(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], np.int64
                ).reshape(-1, 5)
                words, repeated = counts[:, 0], counts[:, 4]
                failed = (words < min_words) | (100 * repeated > max_repeat_percent * words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), *map(pa.array, counts.T), pa.array(failed), pa.array(score),
                     pa.array(~failed & (score >= threshold))],
                    ["document", *(f.split()[0] for f in FIELDS.split(", "))],
                )

    return map_texts(documents, rate, FIELDS, carry or [id_col], text_col)
