"""SimHash near-duplicates by a binary-trie self-join of the fingerprints.

A fingerprint has a bit for each bit of the shingle hashes, set where more than half of
them have it set. Fingerprints are the leaves of a binary trie. The join walks pairs of
trie nodes down together, adds one to a pair's difference wherever the two branch
apart, and drops the pair once it exceeds the allowed distance.

To spread the join, the 64 bits are cut into one block more than bits may differ: two
linked fingerprints agree on a block at least. Each fingerprint is sent to the blocks'
values, rotated so that the block comes first; there the upper levels of the trie have
no difference to spend, and the walk starts below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.storage import map_texts, store
from ledgerloom.llm.text import buffers, slices

SEED = 42
# Node pairs walked at a time, and shingles whose bits are counted at a time.
_PAIRS = 2_000_000
_SHINGLES = 200_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a text: ASCII letters in lower case, words between ASCII white
    space, shingles with repeats; a shorter text is one shingle, no word gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    if len(words) <= shingle:
        return int.from_bytes(digest(b" ".join(words), SEED), "big")
    total = len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, total, _SHINGLES):
        part = words[first : first + _SHINGLES + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        hashes = np.frombuffer(b"".join([digest(s, SEED) for s in joined]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def close_pairs(prints: np.ndarray, agreed: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs in ``prints`` (sorted, distinct) that share the ``agreed``
    highest bits and differ in ``distance`` bits at most."""
    tops = prints >> np.uint64(64 - agreed) if agreed else np.zeros(len(prints), np.uint64)
    edges = np.flatnonzero(np.diff(tops)) + 1
    first, last = np.append(0, edges), np.append(edges, len(prints))
    many = last - first > 1
    # A node is a range of the sorted fingerprints; a pair of nodes has the differing bits so far.
    root = np.stack([first[many], last[many], first[many], last[many], np.zeros(many.sum(), np.int64)])
    stack = [(63 - agreed, root)]
    ones = {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if not pairs.shape[1]:
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64))
        set_before = ones[bit]
        a, b, c, d, apart = pairs
        m, n = b - (set_before[b] - set_before[a]), d - (set_before[d] - set_before[c])
        itself = a == c
        below = np.concatenate([
            np.stack([a, m, c, n, apart]), np.stack([m, b, n, d, apart]), np.stack([a, m, n, d, apart + 1]),
            np.stack([m, b, c, n, apart + 1])[:, ~itself],
        ], axis=1)
        a, b, c, d, apart = below
        below = below[:, (a < b) & (c < d) & (apart <= distance) & ((a != c) | (b - a > 1))]
        leaves = (below[1] - below[0] == 1) & (below[3] - below[2] == 1)
        x, y = below[0][leaves], below[2][leaves]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= distance
        yield x[near], y[near]
        if bit:
            stack.append((bit - 1, below[:, ~leaves]))


def _smallest_reachable(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    root = np.arange(size)
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs in the one column of ``prints``
    whose transitive closure is that of all pairs within ``distance`` bits."""
    (name,) = prints.columns
    bounds = [round(64 * k / (distance + 1)) for k in range(distance + 2)]
    blocks = F.explode(F.array(*(
        F.struct(F.lit(start).alias("turn"), F.lit(end - start).alias("agreed"),
                 F.shiftrightunsigned(F.shiftleft(name, start), 64 - end + start).alias("value"))
        for start, end in zip(bounds, bounds[1:])
    )))
    dealt = prints.select(name, blocks.alias("block")).select(name, "block.*").repartition("turn", "value")

    def join(batches):
        rows = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches]
        if not rows:
            return
        own, turns, agreed = map(np.concatenate, zip(*rows))
        for turn in np.unique(turns):
            here = turns == turn
            values = own[here]
            if turn:
                values = (values << np.uint64(turn)) | (values >> np.uint64(64 - turn))
            values.sort()
            found = list(close_pairs(values, int(agreed[here][0]), distance))
            if not found:
                continue
            x, y = map(np.concatenate, zip(*found))
            root = _smallest_reachable(len(values), x, y)
            linked = np.flatnonzero(root != np.arange(len(values)))
            back = (values >> np.uint64(turn)) | (values << np.uint64(64 - turn)) if turn else values
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[linked].view(np.int64)), pa.array(back[root[linked]].view(np.int64))], ["a", "b"]
            )

    return dealt.select(name, "turn", "agreed").mapInArrow(join, "a long, b long")


def group_near_copies(documents: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                      text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Near-duplicate groups of all documents: ``document`` (a struct of the columns in
    ``carry``, the id alone by default), ``fingerprint`` (long), ``component_id`` and
    ``first``.

    Documents are linked when their fingerprints differ in ``distance`` bits at most,
    and belong together when a chain of links joins them. ``component_id`` is the
    smallest id of the group (null if all are null); ``first`` is true for exactly one
    row of it, one with that id. Null and wordless texts have fingerprint zero and are
    linked like any other; repeated rows are in one group.
    """
    def prints(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                raw = data.tobytes()
                found = [fingerprint(raw[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array(np.array(found, np.uint64).view(np.int64)), part.column("id")],
                    ["document", "fingerprint", "id"],
                )

    carry = carry or [id_col]
    kind = documents.schema[id_col].dataType.simpleString()
    rows = store(
        map_texts(documents, prints, f"fingerprint long, id {kind}", carry, text_col, id=id_col)
        .withColumn("row", F.monotonically_increasing_id())
    )
    head = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    groups = store(rows.groupBy("fingerprint").agg(head.alias("head")))
    linked = components(link_fingerprints(groups.select("fingerprint"), distance))
    # Roots hang on themselves, so that a component's heads meet under one root.
    member = linked.union(linked.select("root", "root").distinct())
    heads = groups.join(member, groups.fingerprint == member.node).groupBy("root").agg(F.min("head").alias("lowest"))
    shared = member.join(heads, "root").select(F.col("node").alias("fingerprint"), "lowest")
    # Stored, so that the join below has a plain shuffle on either side and Spark can
    # split the many copies of one text.
    final = store(groups.join(shared, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "head").alias("head")))
    return rows.join(final, "fingerprint").select(
        "document", "fingerprint", F.col("head.id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("first")
    )
