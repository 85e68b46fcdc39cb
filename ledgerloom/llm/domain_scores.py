"""Language-model scores by cross-entropy difference.

Two word-bigram models share one vocabulary, the words that occur often enough in the
corpus; all others count as one unknown word. The target model is counted from trusted
documents, the background model from all; the background counts are scaled to the size
of the target, so both are smoothed alike. A document's score is the mean difference of
the two losses over its words: the lower, the more it reads like the target.

Every pair of words is counted under its own key. Pairs of the most common words, which
would each fill a task, are counted in a small table that all tasks hold. The others are
dealt out by pair: a task gets all occurrences of its pairs, counts them, and sends the
losses back as one sum a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerloom.llm.text import SPACED, buffers, mix, slices, word_spans

# Words, counting the unknown one, whose pairs with each other all tasks count.
COMMON = 1024
# Weight of the bigram estimate beside the single-word one.
_PAIR_WEIGHT = 0.6
# Stands before the first word of a text.
_START = np.uint64(1)
_CHUNK_BYTES = 4 << 20
_GROUP_WORDS = 4_000_000
FIELDS = "n_words long, target_loss double, background_loss double, score double"


def _numbers(texts: pa.Array, hashes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank of each word and of the word before it, and the rows' offsets. 0 is any
    word outside the vocabulary."""
    _, _, words, rows = word_spans(*buffers(texts), SPACED)
    place = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    word = np.where(hashes[place] == words, ranks[place], 0)
    before = np.append(0, word[:-1])[: len(word)]
    before[rows[:-1][np.diff(rows) > 0]] = ranks[np.searchsorted(hashes, _START)]
    return word, before, rows


def score_documents(documents: DataFrame, trusted: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                    text_col: str = "text", min_count: int = 5) -> DataFrame:
    """Losses of every document: ``document`` (a struct of the columns in ``carry``, the
    id alone by default) and the columns of ``FIELDS``.

    ``trusted`` lists the ids of the target documents. All of them are counted, and the
    vocabulary (words that occur ``min_count`` times) and the background model count
    every document. Losses are in nats a word, ``score`` is target less background. A
    null or wordless text scores 0 throughout; without trusted text every score is 0.
    """
    spark = documents.sparkSession
    # Sent to all tasks, as a join by id would move every text in each of the passes.
    chosen = trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
    flagged = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or [id_col]]).alias("document"),
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"),
    ).join(F.broadcast(chosen), F.col("id") == F.col("trusted_id"), "left").select(
        "document", F.col("trusted_id").isNotNull().alias("is_target"), "text")

    def count_words(batches):
        for batch in batches:
            for part in slices(batch, "text", _CHUNK_BYTES):
                _, _, words, rows = word_spans(*buffers(part.column("text")), SPACED)
                n, trust = np.diff(rows), part.column("is_target").to_numpy(zero_copy_only=False)
                word, place = np.unique(words, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(word, _START).view(np.int64)),
                    pa.array(np.append(np.bincount(place[np.repeat(trust, n)], minlength=len(word)), np.sum(trust & (n > 0)))),
                    pa.array(np.append(np.bincount(place, minlength=len(word)), np.sum(n > 0))),
                ], ["word", "target", "corpus"])

    sums = [F.sum(c).alias(c) for c in ("target", "corpus")]
    start = int(_START)
    # The words outside the vocabulary are summed up under null.
    found = (
        flagged.select("is_target", "text").mapInArrow(count_words, "word long, target long, corpus long")
        .groupBy("word").agg(*sums)
        .groupBy(F.when((F.col("corpus") >= min_count) | (F.col("word") == start), F.col("word")).alias("word")).agg(*sums)
        .toArrow()
    )
    unknown = found.filter(pc.is_null(found["word"]))
    known = found.filter(pc.is_valid(found["word"])).sort_by([("corpus", "descending"), ("word", "ascending")])
    hashes = (known["word"].to_numpy() if known.num_rows else np.array([start])).astype(np.int64).view(np.uint64)
    singles = np.zeros((2, len(hashes) + 1), np.int64)
    for k, name in enumerate(("target", "corpus")):
        singles[k, 0] = pc.sum(unknown[name]).as_py() or 0
        singles[k, 1 : known.num_rows + 1] = known[name].to_numpy()
    order = np.argsort(hashes)
    start_rank = int(np.flatnonzero(hashes == _START)[0]) + 1
    sizes = singles.sum(axis=1) - singles[:, start_rank]
    untrained = not sizes[0]
    if untrained:
        singles[0], sizes[0] = singles[1], sizes[1]
    groups = max(64, int(sizes[1]) // _GROUP_WORDS)
    vocabulary = spark.sparkContext.broadcast((hashes[order], (order + 1).astype(np.int32), singles))

    scale, room = np.array([[1.0], [sizes[0] / max(sizes[1], 1)]]), sizes[0] + singles.shape[1]

    def losses(pairs: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Loss of pairs in both models, from their counts."""
        counts = vocabulary.value[2]
        alone = (counts[:, word] * scale + 1) / room
        return -np.log(_PAIR_WEIGHT * pairs / np.maximum(counts[:, before], 1) + (1 - _PAIR_WEIGHT) * alone)

    def count_common(batches):
        total = np.zeros((2, COMMON * COMMON), np.int64)
        for batch in batches:
            for part in slices(batch, "text", _CHUNK_BYTES):
                word, before, rows = _numbers(part.column("text"), *vocabulary.value[:2])
                trust = np.repeat(part.column("is_target").to_numpy(zero_copy_only=False) | untrained, np.diff(rows))
                common = (word < COMMON) & (before < COMMON)
                pair = before * COMMON + word
                total[0] += np.bincount(pair[common & trust], minlength=COMMON * COMMON)
                total[1] += np.bincount(pair[common], minlength=COMMON * COMMON)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in total)], ["pair", "target", "corpus"])

    found = (
        flagged.select("is_target", "text").mapInArrow(count_common, "pair long, target long, corpus long")
        .groupBy("pair").agg(*sums).toArrow()
    )
    table = np.zeros((2, COMMON * COMMON), np.int64)
    for k, name in enumerate(("target", "corpus")):
        table[k, found["pair"].to_numpy()] = found[name].to_numpy()
    common_pairs = spark.sparkContext.broadcast(table)

    # A chunk of documents is one row that holds them (negative group) and one row for
    # each group of pairs, with the document and the key of every occurrence.
    schema = StructType.fromDDL("chunk long, group long, owners binary, data binary").add(
        "documents", ArrayType(flagged.schema["document"].dataType))
    names = schema.names

    def deal_out(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", _CHUNK_BYTES):
                word, before, rows = _numbers(part.column("text"), *vocabulary.value[:2])
                n = np.diff(rows)
                row = np.repeat(np.arange(len(n)), n)
                common = (word < COMMON) & (before < COMMON)
                w, b = word[common], before[common]
                loss = losses(common_pairs.value[:, b * COMMON + w], b, w)
                summed = np.stack([np.bincount(row[common], x, len(n)) for x in loss])
                documents = part.column("document")
                held = pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), documents)
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk]), pa.array([-1 - chunk]), pa.array([n.astype(np.int64).tobytes()]),
                    pa.array([summed.tobytes()]), held], names)
                trust = part.column("is_target").to_numpy(zero_copy_only=False) | untrained
                owner = (row * 2 + trust[row])[~common].astype(np.uint32)
                key = before[~common].astype(np.uint64) << np.uint64(32) | word[~common].astype(np.uint64)
                group = (mix(key) % np.uint64(groups)).astype(np.int32)
                by_group = np.argsort(group, kind="stable")
                owner, key = owner[by_group], key[by_group]
                ends = np.append(0, np.cumsum(np.bincount(group, minlength=groups)))
                filled = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(filled), chunk)), pa.array(filled),
                    *(pa.array([x[ends[g] : ends[g + 1]].tobytes() for g in filled], pa.binary()) for x in (owner, key)),
                    pa.nulls(len(filled), held.type)], names)
                chunk += 1

    def score_group(rows: pa.Table) -> pa.Table:
        if rows["group"][0].as_py() < 0:
            return rows
        owners = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["owners"]]
        key, place = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in rows["data"]]), return_inverse=True)
        trust = (np.concatenate(owners) & 1).astype(bool)
        pairs = np.stack([np.bincount(p, minlength=len(key)) for p in (place[trust], place)])
        before, word = (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
        loss = losses(pairs, before, word)
        found, summed, at = [], [], 0
        for owner in owners:
            row, own = np.unique(owner >> 1, return_inverse=True)
            mine = place[at : at + len(owner)]
            found.append(row.astype(np.uint32).tobytes())
            summed.append(np.stack([np.bincount(own, x[mine]) for x in loss]).astype(np.float32).tobytes())
            at += len(owner)
        return pa.table([rows["chunk"], rows["group"], pa.array(found, pa.binary()), pa.array(summed, pa.binary()), rows["documents"]], names)

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group")
        owners, data = rows["owners"], rows["data"]
        n = np.frombuffer(owners[0].as_buffer(), np.int64)
        total = np.frombuffer(data[0].as_buffer(), np.float64).reshape(2, -1).copy()
        for i in range(1, rows.num_rows):
            total[:, np.frombuffer(owners[i].as_buffer(), np.uint32)] += np.frombuffer(data[i].as_buffer(), np.float32).reshape(2, -1)
        target, background = total / np.maximum(n, 1)
        return pa.table([rows["documents"][0].values, n, target, background, target - background],
                        ["document", *(f.split()[0] for f in FIELDS.split(", "))])

    return (
        flagged.mapInArrow(deal_out, schema).groupBy("group").applyInArrow(score_group, schema)
        .groupBy("chunk").applyInArrow(gather, StructType([flagged.schema["document"], *StructType.fromDDL(FIELDS).fields]))
    )
