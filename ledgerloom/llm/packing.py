"""Packing documents into training sequences by minimum bin slack.

Every document is tokenised and cut into full windows; what remains of it is shorter
than a window. The remainders are gathered by length. For each window the longest
remainder is taken, and a subset-sum table over the other lengths, kept as the bits of
one integer, tells how close to the capacity the rest can come; walking the table back
gives the number of remainders of each length. A choice is repeated as often as the
lengths last. Where a gap stays, the next remainder is cut to fill it, so only the last
sequence of a block of documents is padded.

Each task packs the documents it reads, block by block, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerloom.llm.storage import map_texts
from ledgerloom.llm.text import buffers, slices
from ledgerloom.llm.token_ids import TextEncoder

CAPACITY = 1024
FIELDS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Ids held by a task before it packs them.
_BLOCK_IDS = 3_000_000
_ROWS_OUT = 4_000


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length fill a window best, the longest length included."""
    longest = max(counts)
    gap = capacity - longest
    mask = (1 << (gap + 1)) - 1
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= gap), reverse=True):
        steps.append((length, reach))
        left, many = min(counts[length] - (length == longest), gap // length), 1
        while left > 0:
            many = min(many, left)
            reach |= (reach << (many * length)) & mask
            left, many = left - many, 2 * many
        if reach >> gap & 1:
            break
    total = reach.bit_length() - 1
    chosen = {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def pack(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences of pieces ``(document, start, ids, doc_tokens)``, each under the capacity."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[len(piece[2])].append(piece)
    while by_length:
        chosen = fullest({n: len(found) for n, found in by_length.items()}, capacity)
        slack = capacity - sum(n * k for n, k in chosen.items())
        times = 1 if slack else min(len(by_length[n]) // k for n, k in chosen.items())
        for _ in range(times):
            sequence = [by_length[n].pop() for n, k in chosen.items() for _ in range(k)]
            for n in chosen:
                if n in by_length and not by_length[n]:
                    del by_length[n]
            if slack and by_length:
                # Every piece left is longer than the gap, else it would have been chosen.
                length = max(by_length)
                document, start, ids, tokens = by_length[length].pop()
                if not by_length[length]:
                    del by_length[length]
                sequence.append((document, start, ids[:slack], tokens))
                by_length[length - slack].append((document, start + slack, ids[slack:], tokens))
            yield sequence


def pack_documents(documents: DataFrame, tokenizer: str, carry: list[str] | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their places in the sequences: ``document`` (a
    struct of the columns in ``carry``, the id alone by default) and the columns of
    ``FIELDS``.

    ``tokenizer`` is the path of a byte-level BPE definition that the driver can read.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers; ``start``
    counts the ids of its document before it. ``end_id`` closes every document, so a
    null or empty text still gives one piece of one id. Repeated documents are packed
    each; no documents give no pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        # A worker process reads the broadcast once and keeps it: the encoder that it puts
        # there serves all its tasks.
        shared = documents.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def run(batches):
        kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = TextEncoder(kept["definition"], end_id)
        encoder = kept["encoder"]
        numbers = count(TaskContext.get().partitionId() << 36)
        owners, pieces, held, base = [], [], 0, 0

        def packed():
            everyone = pa.concat_arrays(owners)
            rows = []
            for sequence in pack(pieces, capacity):
                number, offset = next(numbers), 0
                for document, start, ids, tokens in sequence:
                    rows.append((document, start, len(ids), ids.tobytes(), tokens, number, offset))
                    offset += len(ids)
                if len(rows) >= _ROWS_OUT:
                    yield table(everyone, rows)
                    rows = []
            if rows:
                yield table(everyone, rows)

        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encoder.encode(*buffers(part.column("text")))
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    for first in range(a, b, capacity):
                        pieces.append((base + i, first - a, ids[first : min(first + capacity, b)], b - a))
                owners.append(part.column("document"))
                base += part.num_rows
                held += len(ids)
                if held >= _BLOCK_IDS:
                    yield from packed()
                    owners, pieces, held, base = [], [], 0, 0
        if pieces:
            yield from packed()

    return map_texts(documents, run, FIELDS, carry or [id_col], text_col)


def table(owners: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    document, *columns = zip(*rows)
    names = [f.split()[0] for f in FIELDS.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays(
        [owners.take(pa.array(document)), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["document", *names]
    )
