"""Phrases whose words occur together more often than chance, from suffix subtrees.

Every word starts a suffix of the corpus, cut after as many words as the longest phrase
has. The suffixes are parted by their first words into groups that fit a memory budget:
splitters sampled from the texts cut the range of suffix codes, so a rare first word
shares its group with others and a frequent one is split by the words that follow it.
Each group builds its subtree alone, level by level, and goes on only below phrases that
are frequent. The number of leaves below a phrase is its count. A phrase that a splitter
cuts in two has leaves in several groups, whose totals are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import store
from ledgerloom.llm.text import buffers, byte_classes, mix, slices, word_spans

LONGEST = 5
# Characters of text whose suffixes make up a group.
GROUP_CHARACTERS = 8_000_000
# Characters of text that the splitters are sampled from, for each group.
_SAMPLE = 200_000
_SLICE = 2 << 20

_ENDS = b".,;:!?\n\x0b\x0c\r"
_CLASSES = byte_classes(b" \t" + _ENDS, lower_ascii=True)
_LOWER = (np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))).astype(np.uint8)
_IS_END = np.isin(np.arange(256), list(_ENDS))
_LINES = byte_classes(b"\n", lower_ascii=False)

# Bits of a suffix's code that come from each of its words.
_BITS = (20, 13, 11, 10, 10)
_LEFT = np.cumsum(_BITS)


def code_part(hashes: np.ndarray, place: int) -> np.ndarray:
    """What the word at ``place`` adds to the code of a suffix. Suffixes that start alike
    have codes that start alike."""
    return (hashes >> np.uint64(64 - _BITS[place])) << np.uint64(64 - int(_LEFT[place]))


def suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and their places: start, end and hash of each word, and for every word the
    number of words up to the end of its piece, itself included."""
    starts, ends, hashes, rows = word_spans(data, offsets, _CLASSES)
    breaks = np.append(0, np.cumsum(_IS_END[data], dtype=np.int32))
    cut = np.ones(len(starts), bool)
    cut[:-1] = breaks[starts[1:]] != breaks[ends[:-1]]
    last = rows[1:][rows[1:] > 0] - 1
    cut[last] = True
    at = np.flatnonzero(cut)
    return starts, ends, hashes, at[np.searchsorted(at, np.arange(len(starts)))] - np.arange(len(starts)) + 1


def following(values: np.ndarray, room: np.ndarray, place: int) -> np.ndarray:
    """For every word the value of the word ``place`` words on, 0 past the end of its piece."""
    out = np.zeros_like(values)
    fits = np.flatnonzero(room > place)
    out[fits] = values[fits + place]
    return out


def suffix_codes(hashes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Code of the suffix that starts at each word."""
    code = np.zeros(len(hashes), np.uint64)
    for place in range(LONGEST):
        code |= following(code_part(hashes, place), room, place)
    return code


def _deal(splitters: np.ndarray):
    """Suffixes of texts in packets, one for each language and group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                data, offsets = buffers(part.column("text"))
                starts, ends, hashes, room = suffixes(data, offsets)
                if not len(starts):
                    continue
                known, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
                lower = _LOWER[data].tobytes()
                words = pa.array([lower[a:b] + b"\n" for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary())
                code = suffix_codes(hashes, room)
                order = np.argsort(code, kind="stable")
                code = code[order]
                # Word 0 stands for the end of a piece.
                ids = ids.astype(np.uint32) + np.uint32(1)
                rows = np.stack([following(ids, room, place)[order] for place in range(LONGEST)])
                new = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))
                at = np.flatnonzero(new)
                many = np.diff(np.append(at, len(order))).astype(np.uint32)
                rows = rows[:, at]
                group = np.searchsorted(splitters, code[at], "right")
                edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
                # A packet numbers its words anew, in the order of the slice's.
                here, number, packets = np.zeros(len(words) + 1, bool), np.zeros(len(words) + 1, np.uint32), []
                for a, b in zip(edges[:-1], edges[1:]):
                    own = rows[:, a:b]
                    here[own] = True
                    here[0] = False
                    used = np.flatnonzero(here)
                    here[used] = False
                    number[used] = np.arange(1, len(used) + 1)
                    taken = words.take(pa.array(used - 1))
                    packets.append((int(group[a]), taken.buffers()[2].to_pybytes()[: np.frombuffer(taken.buffers()[1], np.int32)[len(used)]],
                                    number[own].astype(np.uint16 if len(used) < 1 << 16 else np.uint32).tobytes(), many[a:b].tobytes()))
                numbers, *blobs = zip(*packets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)],
                    ["group", "words", "suffixes", "many"])
    return run


def _unpack(packets: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """All words of a group's packets, their hashes, the suffixes as word numbers, and
    how often each occurs."""
    texts = packets.column("words").combine_chunks()
    data, offsets = buffers(texts.cast(pa.large_binary()).view(pa.large_string()))
    starts, ends, hashes, rows = word_spans(data, offsets, _LINES)
    known, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    words = [raw[starts[i] : ends[i]] for i in first]
    ids = ids.astype(np.uint32) + np.uint32(1)
    found, many = [], []
    for i, (own, times) in enumerate(zip(packets.column("suffixes").to_pylist(), packets.column("many").to_pylist())):
        many.append(np.frombuffer(times, np.uint32))
        width = len(own) // (LONGEST * len(many[-1]))
        own = np.frombuffer(own, np.uint16 if width == 2 else np.uint32).reshape(LONGEST, -1)
        found.append(np.append(np.uint32(0), ids[rows[i] : rows[i + 1]])[own])
    return words, np.append(np.uint64(0), known), np.concatenate(found, axis=1), np.concatenate(many).astype(np.int64)


def count_leaves(rows: np.ndarray, many: np.ndarray, hashes: np.ndarray, edges: tuple, least: int) -> Iterator[tuple]:
    """Phrases of a group, as columns of word numbers, with their numbers of leaves:
    those with ``least`` or more, and those that go on in a neighbouring group."""
    node = np.zeros(rows.shape[1], np.uint64)
    for depth in range(1, LONGEST + 1):
        inside = rows[depth - 1] > 0
        rows, many, node = rows[:, inside], many[inside], node[inside]
        if not len(many):
            return
        key = (node << np.uint64(32)) | rows[depth - 1]
        order = np.argsort(key, kind="stable")
        key = key[order]
        at = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        leaves = np.add.reduceat(many[order], at)
        head = rows[:depth, order[at]]
        code = np.zeros(len(at), np.uint64)
        for place, word in enumerate(head):
            code |= code_part(hashes[word], place)
        code >>= np.uint64(64 - _LEFT[depth - 1])
        cut = np.zeros(len(at), bool)
        for edge in edges:
            if edge is not None:
                cut |= code == edge >> np.uint64(64 - _LEFT[depth - 1])
        keep = (leaves >= least) | cut
        yield head[:, keep], leaves[keep]
        # The next level grows only below the phrases that were kept.
        below = np.repeat(keep, np.diff(np.append(at, len(key))))
        number = np.repeat(np.cumsum(keep) - 1, np.diff(np.append(at, len(key)))).astype(np.uint64)
        rows, many, node = rows[:, order[below]], many[order[below]], number[below]


def find_splitters(texts: DataFrame, group_characters: int) -> np.ndarray:
    """Codes that cut the suffixes of all texts into about equal groups."""
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = math.ceil(total / group_characters)
    if groups < 2:
        return np.zeros(0, np.uint64)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                *_, hashes, room = suffixes(*buffers(part.column("text")))
                code = suffix_codes(hashes, room)
                # One suffix in 64, whatever its words are.
                code = code[mix(np.arange(len(code), dtype=np.uint64) + np.uint64(len(code))) < np.uint64(1 << 58)]
                yield pa.RecordBatch.from_arrays([pa.array((code >> np.uint64(1)).astype(np.int64))], ["code"])

    sample = texts.sample(min(1.0, _SAMPLE / group_characters), seed=1).mapInArrow(run, "code long")
    shares = [k / groups for k in range(1, groups)]
    found = sample.agg(F.percentile_approx("code", shares, 20 * groups)).first()[0] or []
    return np.unique(np.array(found, np.uint64) << np.uint64(1))


def count_phrases(documents: DataFrame, text_col: str = "text", by: str = "lang", least: int = 100,
                  group_characters: int = GROUP_CHARACTERS) -> DataFrame:
    """Words and phrases of up to five words that occur ``least`` times or more, with
    their count ``n``, for each value ``part`` of the column ``by``. A row without a
    phrase has the number of all words."""
    texts = documents.select(F.col(f"`{by}`").alias("part"), F.col(f"`{text_col}`").cast("string").alias("text"))
    splitters = find_splitters(texts, group_characters)
    deal = _deal(splitters)

    def packets(batches):
        for batch in batches:
            parts = batch.column("part")
            for value in parts.unique():
                mine = pc.equal(parts, value) if value.is_valid else parts.is_null()
                for found in deal([batch.filter(mine)]):
                    yield found.add_column(0, "part", pa.array([value.as_py()] * found.num_rows, parts.type))

    def subtree(key, packets):
        group = key[1].as_py()
        words, hashes, rows, many = _unpack(packets)
        edges = (splitters[group - 1] if group else None, splitters[group] if group < len(splitters) else None)
        phrases, counts = [None], [int(many.sum())]
        for found, leaves in count_leaves(rows, many, hashes, edges, least):
            phrases += [b" ".join([words[w - 1] for w in phrase]).decode() for phrase in found.T.tolist()]
            counts += leaves.tolist()
        return pa.table({"part": pa.array([key[0].as_py()] * len(counts), packets.column("part").type),
                         "phrase": pa.array(phrases, pa.string()), "n": pa.array(counts, pa.int64())})

    part = texts.schema["part"].dataType.simpleString()
    dealt = texts.mapInArrow(packets, f"part {part}, group int, words binary, suffixes binary, many binary")
    found = dealt.groupBy("part", "group").applyInArrow(subtree, f"part {part}, phrase string, n long")
    return found.groupBy("part", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least))


def mine_phrases(documents: DataFrame, text_col: str = "text", by: str = "lang", least: int = 100, top: int = 2000,
                 group_characters: int = GROUP_CHARACTERS) -> DataFrame:
    """The ``top`` phrases of two to five words for each value of the column ``by``:
    ``part`` (that value), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are cut at punctuation and line ends, and a phrase lies within one piece; A-Z
    count as lower case. ``a`` is the number of its occurrences (``least`` or more),
    ``n`` that of all words. Cut in two, its parts occur ``l`` and ``r`` times, which
    makes 1000 * a * n / (l * r) the score of the cut, rounded down; the cut with the
    lowest score counts (of equals the first). A phrase that occurs only inside one
    longer phrase is left out. Best scores come first, then higher ``a``, then the phrase
    in byte order. Null texts hold no words; texts with a null in ``by`` are a part of
    their own; no texts give no rows.
    """
    counted = store(count_phrases(documents, text_col, by, least, group_characters))
    totals = counted.where("phrase is null").select("part", F.col("n").alias("total"))
    counts = counted.where("phrase is not null")
    phrases = counts.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")

    def same(a: DataFrame, b: DataFrame, mine: str, other: str):
        return a["part"].eqNullSafe(b["part"]) & (a[mine] == b[other])

    # One word more on either side: a phrase that occurs as often inside a longer one.
    inner = F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))")
    longer = phrases.where("size > 2").select("part", inner.alias("inside"), "n").groupBy("part", "inside").agg(F.max("n").alias("most"))
    free = phrases.join(longer, same(phrases, longer, "phrase", "inside") & (F.col("n") <= F.col("most")), "left_anti")

    cuts = free.select("part", "phrase", F.col("n").alias("a"), F.expr("explode(sequence(1, size - 1)) as cut"), "size").select(
        "*", F.expr("substring_index(phrase, ' ', cut) as left"), F.expr("substring_index(phrase, ' ', cut - size) as right"))
    for side, count in (("left", "l"), ("right", "r")):
        other = counts.select(F.col("part").alias("_part"), F.col("phrase").alias("_phrase"), F.col("n").alias(count))
        cuts = cuts.join(other, F.col("part").eqNullSafe(F.col("_part")) & (F.col(side) == F.col("_phrase"))).drop("_part", "_phrase")
    totals = totals.select(F.col("part").alias("_part"), F.col("total").alias("n"))
    whole = "cast({} as decimal(38, 0))".format
    scored = cuts.join(totals, F.col("part").eqNullSafe(F.col("_part"))).select(
        "part", "phrase", "a", F.expr(f"{whole('a * 1000')} * n div ({whole('l')} * r)").alias("score"), "cut", "l", "r", "n")
    worst = scored.groupBy("part", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("of"))
    rows = worst.select("part", "phrase", "of.*")

    # The best of each share first, so that no task sorts all phrases of a part.
    best = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    share = Window.partitionBy("part", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    ranked = rows.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    everything = Window.partitionBy("part").orderBy(*best)
    return ranked.withColumn("rank", F.row_number().over(everything).cast("long")).where(F.col("rank") <= top).select(
        "part", "rank", "phrase", "a", "l", "r", "n", "score")
