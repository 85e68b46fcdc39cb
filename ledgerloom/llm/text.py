"""Texts as Arrow buffers: word spans and 64-bit word hashes without a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ASCII_SPACE = b"\t\n\x0b\x0c\r "
# Bytes of text handled at a time; bounds the working arrays of a task.
SLICE_BYTES = 1 << 20
_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_classes(separators: bytes, lower_ascii: bool) -> np.ndarray:
    """Value of each byte when hashed: 0 separates words, A-Z may fold to a-z."""
    values = np.arange(1, 257, dtype=np.uint16)
    if lower_ascii:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


# Words are runs of anything but ASCII white space.
SPACED = byte_classes(ASCII_SPACE, lower_ascii=False)
# Words are runs of ASCII letters and digits and any non-ASCII character, in lower case.
ALPHANUMERIC = byte_classes(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower_ascii=True
)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each (one row at least)."""
    _, offsets = buffers(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1, first + 1)
        yield batch.slice(first, last - first)
        first = last


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > _CHUNK + 1:
        return _powers(n, _BASE), _powers(n, _INVERSE)
    if not _POWERS:
        _POWERS[0] = _powers(_CHUNK + 1, _BASE), _powers(_CHUNK + 1, _INVERSE)
    return _POWERS[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``values`` (spans in order, none overlapping)."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(int(np.searchsorted(ends, at + _CHUNK, "right")), first + 1)
        part = values[at : ends[last - 1]].astype(np.uint64)
        powers, inverses = _tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        s, e = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[e] - sums[s]) * inverses[s]
        first = last
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of every row: start, end and hash of each, and the rows' offsets into them.

    A word never runs from one row into the next.
    """
    values = classes[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    cuts = cuts[cuts > 0]
    stops[cuts] = inside[cuts - 1]
    ends = np.flatnonzero(stops)
    return starts, ends, span_hashes(values, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by its first word; runs that cross
    a row's end are the caller's to leave out."""
    count = max(len(words) - n + 1, 0)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count])
    return out


def inside_row(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` items, by their first item, end in the row they start in."""
    total = int(offsets[-1])
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(total)
    return room[: max(total - n + 1, 0)] >= n


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of every line, its row, and its number in the row from 0. Lines with
    the same first byte are empty but for the last of them."""
    newlines = np.flatnonzero(data == 10) + 1
    begins = np.concatenate([newlines, offsets[:-1]])
    order = np.argsort(begins, kind="stable")
    opens = order >= len(newlines)
    row = np.cumsum(opens) - 1
    return begins[order], row, np.arange(len(row)) - np.flatnonzero(opens)[row]
