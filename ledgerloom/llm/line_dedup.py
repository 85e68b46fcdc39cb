"""Line deduplication by an exact set-similarity join.

A line is the set of its five-word shingles; two lines match when the Jaccard
similarity of their sets is 0.8 or more. Shingles are ordered from rare to common (by
the corpus count of their rarest word). Two sets that match share a shingle among the
first few of that order, the prefix, so lines are joined on prefix shingles only. A
length filter and a positional filter (how much can still be shared after the common
shingle) drop most candidates before the similarity is computed.

Equal sets are folded into one before the join, and within the lines of a shingle each
one is compared with earlier ones that still stand, so a family of near copies costs
one comparison a copy. The word counts and the filter for sets worth comparing are
tables of fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import map_texts, store
from ledgerloom.llm.text import SPACED, buffers, line_starts, mix, ngram_hashes, slices, word_spans

SHINGLE = 5
_COUNT_BITS = 18
_SET_BITS = 22
_RANK = np.uint64(40)
_HASH = np.uint64((1 << 40) - 1)


def line_sets(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray):
    """Shingle sets of all lines that hold a word: row, line number and set hash of each,
    the shingles (rare to common) of all, and the lines' offsets into them.

    A shingle is its rank by rarity and 40 bits of its hash. A line of fewer words than
    a shingle is one shingle.
    """
    begins, row, number = line_starts(data, offsets)
    starts, _, words, _ = word_spans(data, offsets, SPACED)
    edges = np.searchsorted(starts, np.append(begins, len(data)))
    size = np.diff(edges)
    used = np.flatnonzero(size)
    row, number, first, size = row[used], number[used], edges[:-1][used], size[used]

    common = counts[words >> np.uint64(64 - _COUNT_BITS)]
    whole = np.maximum(size - SHINGLE + 1, 1)
    offsets_out = np.append(0, np.cumsum(whole))
    at = np.repeat(first - offsets_out[:-1], whole) + np.arange(offsets_out[-1])
    hashes = np.zeros(len(at), np.uint64)
    rarest = np.full(len(at), 255, np.uint64)
    short = size < SHINGLE
    grams = ngram_hashes(words, SHINGLE)
    inside = np.repeat(~short, whole)
    hashes[inside] = grams[at[inside]]
    for k in range(SHINGLE):
        rarest[inside] = np.minimum(rarest[inside], common[at[inside] + k])
    own = np.flatnonzero(short)
    folded = size[own].astype(np.uint64)
    for k in range(SHINGLE - 1):
        held = size[own] > k
        folded[held] = mix(folded[held] * np.uint64(0x9E3779B97F4A7C15) + words[first[own][held] + k])
    hashes[offsets_out[:-1][own]] = folded
    return row, number, *_as_sets((rarest << _RANK) | (hashes & _HASH), offsets_out)


def _as_sets(values: np.ndarray, offsets: np.ndarray):
    """Sorted distinct values of each line, its set hash first."""
    line = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    # Lines are numbered within 16 bits at a time, so that one plain sort orders all.
    parts = []
    for a in range(0, len(offsets) - 1, 1 << 16):
        b = min(a + (1 << 16), len(offsets) - 1)
        span = slice(offsets[a], offsets[b])
        part = np.sort(((line[span] - np.uint64(a)) << np.uint64(48)) | values[span])
        keep = np.append(True, part[1:] != part[:-1])
        part = part[keep]
        parts.append((part & np.uint64((1 << 48) - 1), np.bincount((part >> np.uint64(48)).astype(np.int64), minlength=b - a)))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(1, np.int64)
    shingles, sizes = map(np.concatenate, zip(*parts))
    at = np.append(0, np.cumsum(sizes))
    return np.add.reduceat(mix(shingles), at[:-1]), shingles, at


def needed(size: np.ndarray, similarity: float) -> np.ndarray:
    """Smallest set that can match one of ``size``, which is also the least overlap."""
    return np.ceil(similarity * size - 1e-9).astype(np.int64)


def _word_counts(documents: DataFrame, text_col: str) -> np.ndarray:
    """Corpus counts of hashed words as ranks: 0 for the rarest, 8 more for each doubling."""
    def count(batches):
        total = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, words, _ = word_spans(*buffers(part.column("text")), SPACED)
                total += np.bincount((words >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _COUNT_BITS, np.uint64)
    n = found.column("n").to_numpy()
    counts[found.column("slot").to_numpy()] = np.minimum(np.log2(n) * 8, 254).astype(np.uint64)
    return counts


def packed_hashes(shingles: np.ndarray) -> bytes:
    """The 40 hash bits of each shingle."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def unpacked_hashes(packed: bytes) -> set[int]:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return set(wide.view("<u8").ravel().tolist())


def later_matches(sets: list[tuple[int, set[int]]], similarity: float) -> list[int]:
    """Places of the sets that match an earlier one that stands. All hold one shingle,
    each after the given number of rarer ones; they come in line order."""
    standing: list[tuple[int, int, set[int]]] = []
    gone = []
    for i, (before, own) in enumerate(sets):
        after = len(own) - before
        for other_before, other_after, other in standing:
            total = len(own) + len(other)
            if min(len(own), len(other)) < similarity * max(len(own), len(other)) - 1e-9:
                continue
            least = similarity / (1 + similarity) * total - 1e-9
            # All that can be shared: what comes before the common shingle, it, and what comes after.
            if min(before, other_before) + min(after, other_after) >= least and len(own & other) >= least:
                gone.append(i)
                break
        else:
            standing.append((before, after, own))
    return gone


def repeated_lines(documents: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                   text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Lines to remove from every document: ``document`` (a struct of the columns in
    ``carry``, the id alone by default), ``n_lines`` (lines with a word) and ``removed``
    (numbers of the repeated ones from 0, in order).

    Lines are ordered by document id, row and line number. Afterwards no two lines that
    stay match, and each removed line matches an earlier one. Blank lines, null and
    empty texts are left alone; rows with a null id come first. ``documents`` must give
    the same rows in the same partitions each time, as a stored table does.
    """
    spark = documents.sparkSession
    counts = spark.sparkContext.broadcast(_word_counts(documents, text_col))
    numbered = documents.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text")
    )
    kind = documents.schema[id_col].dataType.simpleString()

    def describe(batches):
        """Every line with its set; a set's prefix goes with the first line of the task that has it."""
        told = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                row, line, sets, shingles, at = line_sets(*buffers(part.column("text")), counts.value)
                size = np.diff(at)
                # Sets of three or fewer match equal sets only and need no prefix.
                fresh = np.zeros(len(sets), bool)
                fresh[np.unique(sets, return_index=True)[1]] = True
                fresh &= ~np.isin(sets, told)
                told = np.append(told, sets[fresh])
                length = np.where(fresh & (size > 3), size - needed(size, similarity) + 1, 0)
                ends = np.append(0, np.cumsum(length))
                keys = shingles[np.repeat(at[:-1] - ends[:-1], length) + np.arange(ends[-1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("document").take(pa.array(row)), pa.array(line.astype(np.int32)),
                     pa.array(sets.view(np.int64)), pa.array(size.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.view(np.int64)))],
                    ["document", "line", "set", "size", "keys"],
                )

    lines = store(
        map_texts(numbered, describe, "line int, set long, size int, keys array<long>", ["id", "row"])
        .select("document.*", "line", "set", "size", "keys")
    )
    heads = store(lines.groupBy("set").agg(F.min(F.struct("id", "row", "line")).alias("head")))
    # Length filter: a set whose neighbours by size are too small and too large has no match.
    by_key = Window.partitionBy("key")
    by_size = by_key.orderBy("size", "set")
    near = (F.lag("size").over(by_size) >= F.col("size") * similarity - 1e-9) | (
        F.col("size") >= F.lead("size").over(by_size) * similarity - 1e-9
    )
    shared = store(
        lines.where(F.size("keys") > 0).select("set", "size", F.posexplode("keys").alias("before", "key"))
        .repartition("key").dropDuplicates(["key", "set"]).withColumn("near", near).where("near")
        .select("set", "key", "before", F.bit_xor(F.xxhash64("set")).over(by_key).alias("members"))
    )
    # Lines that share a passage share all its shingles; one of them is enough.
    groups = store(shared.join(shared.groupBy("members").agg(F.min("key").alias("key")), ["members", "key"]).drop("members"))
    slots = groups.select(F.shiftrightunsigned("set", 64 - _SET_BITS).alias("slot")).distinct().toArrow()
    wanted = np.zeros(1 << _SET_BITS, bool)
    wanted[slots.column("slot").to_numpy()] = True
    shared_wanted = spark.sparkContext.broadcast(np.packbits(wanted))

    def spell_out(batches):
        """Shingles of the sets to compare, each once a task."""
        wanted = np.unpackbits(shared_wanted.value).view(bool)
        told: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, sets, shingles, at = line_sets(*buffers(part.column("text")), counts.value)
                places = [i for i in np.flatnonzero(wanted[sets >> np.uint64(64 - _SET_BITS)]).tolist() if sets[i] not in told]
                told.update(sets[places].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets[places].view(np.int64)),
                     pa.array([packed_hashes(shingles[at[i] : at[i + 1]]) for i in places], pa.binary())],
                    ["set", "shingles"],
                )

    spelled = (
        numbered.select("text").mapInArrow(spell_out, "set long, shingles binary")
        .groupBy("set").agg(F.first("shingles").alias("shingles"))
    )
    compared = (
        groups.join(heads.select("set", "head"), "set").join(spelled, "set")
        .repartition("key").sortWithinPartitions("key", "head", "set").select("key", "set", "before", "shingles")
    )

    def match(batches):
        """Streams through the sets of each shingle; a group may span batches."""
        key, names, sets = None, [], []
        for batch in batches:
            gone = []
            for k, name, before, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    gone += [names[i] for i in later_matches(sets, similarity)]
                    key, names, sets = k, [], []
                names.append(name)
                sets.append((before, unpacked_hashes(shingles)))
            yield pa.RecordBatch.from_arrays([pa.array(gone, pa.int64())], ["set"])
        gone = [names[i] for i in later_matches(sets, similarity)]
        yield pa.RecordBatch.from_arrays([pa.array(gone, pa.int64())], ["set"])

    matched = compared.mapInArrow(match, "set long").distinct().withColumn("matched", F.lit(True))
    verdicts = store(heads.join(matched, "set", "left").select("set", "head", F.col("matched").isNotNull().alias("matched")))
    stays = (F.col("row") == F.col("head.row")) & (F.col("line") == F.col("head.line")) & ~F.col("matched")
    found = lines.join(verdicts, "set").groupBy("row").agg(
        F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(~stays, F.col("line")))).alias("removed")
    )
    document = F.struct(*[F.col(f"`{c}`") for c in carry or [id_col]]).alias("document")
    return documents.select(document, F.monotonically_increasing_id().alias("row")).join(found, "row", "left").select(
        "document", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = 0.8) -> DataFrame:
    """``documents`` with the lines that :func:`repeated_lines` names cut from the text.

    Every row stays, with an empty text if nothing is left of it; columns, nulls and
    the order of the lines that stay are kept.
    """
    found = repeated_lines(documents, documents.columns, id_col, text_col, similarity)
    text = F.col("document").getField(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    return found.select(*(
        (F.when(F.size("removed") > 0, kept).otherwise(text) if c == text_col else F.col("document").getField(c)).alias(c)
        for c in documents.columns
    ))
