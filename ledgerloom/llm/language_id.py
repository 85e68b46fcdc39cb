"""Language identification by cross-parsing.

For every language a bounded sample of labelled text is turned into a suffix automaton,
which knows each string the sample holds. A text is cut into phrases, each the longest
match that starts where the last one ended. A phrase is worth the bits that name its
place in the sample, or a single letter: a long sample has longer matches, but more
places. So samples of any length compare, and the language that needs the fewest bits
for the text wins.

Texts are parsed in stretches of equal length, thousands at a time, with one table
look-up per character and language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import map_texts
from ledgerloom.llm.text import slices

STRETCH = 500
UNKNOWN = "und"


def code_points(text: str) -> np.ndarray:
    """Code points of a text in lower case."""
    return np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)


def suffix_automaton(text: np.ndarray, letters: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``: state by letter, -1 for none."""
    table = np.full((2 * len(text) + 2, letters), -1, np.int32)
    nexts: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(nexts)
        nexts.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in nexts[p]:
            nexts[p][c] = new
            p = link[p]
        if p >= 0:
            q = nexts[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(nexts)
                nexts.append(dict(nexts[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and nexts[p].get(c) == q:
                    nexts[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    for state, out in enumerate(nexts):
        for c, to in out.items():
            table[state, c] = to
    return table[: len(nexts)]


@dataclass
class Languages:
    """Automata of all languages over one alphabet. Letter 0 is anything that isn't a
    letter, the last one any letter that no sample holds."""

    names: list[str]
    known: np.ndarray
    tables: list[np.ndarray]
    lengths: list[int]

    @classmethod
    def learn(cls, samples: dict[str, str]) -> "Languages":
        names = sorted(samples)
        points = {name: code_points(samples[name]) for name in names}
        found = sorted({int(c) for p in points.values() for c in np.unique(p) if chr(c).isalpha()})
        languages = cls(names, np.array(found, np.uint32), [], [])
        parts = [languages.codes(points[name]) for name in names]
        languages.tables = [suffix_automaton(part, languages.letters) for part in parts]
        languages.lengths = [len(part) for part in parts]
        return languages

    @property
    def letters(self) -> int:
        return len(self.known) + 2

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Letter of each character."""
        distinct = np.flatnonzero(np.bincount(points)) if len(points) else points
        letters = np.zeros(int(distinct[-1]) + 1 if len(distinct) else 0, np.int64)
        for point in distinct.tolist():
            if chr(point).isalpha():
                place = int(np.searchsorted(self.known, point))
                known = place < len(self.known) and self.known[place] == point
                letters[point] = place + 1 if known else self.letters - 1
        return letters[points]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // STRETCH) for t in texts])
        lanes = np.full((len(owner), STRETCH), -1, np.int64)
        at = 0
        for text in texts:
            rows = -(-len(text) // STRETCH)
            lanes[at : at + rows].ravel()[: len(text)] = text
            at += rows
        # Longest lanes first: those that have ended drop off the end.
        length = (lanes >= 0).sum(axis=1)
        order = np.argsort(-length, kind="stable")
        lanes, owner, length = np.ascontiguousarray(lanes[order].T), owner[order], length[order]
        active = np.searchsorted(-length, -np.arange(1, STRETCH + 1), "right")
        counts = np.zeros((len(self.names), len(texts)), np.int64)
        for k, table in enumerate(self.tables):
            flat, roots = table.ravel(), table[0]
            state, cuts = np.zeros(len(owner), np.int64), np.ones(len(owner), np.int64)
            for column, n in zip(lanes, active.tolist()):
                if not n:
                    break
                letter = column[:n]
                to = flat[state[:n] * self.letters + letter]
                fail = np.flatnonzero(to < 0)
                cuts[fail] += 1
                # A letter the sample lacks is a phrase of its own.
                to[fail] = np.maximum(roots[letter[fail]], 0)
                state[:n] = to
            counts[k] = np.bincount(owner, cuts, len(texts))
        return counts.T

    def bits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits that each text needs in each language."""
        return self.phrases(texts) * np.log2(np.array(self.lengths, float) + self.letters)


def sample_texts(labelled: DataFrame, lang_col: str, text_col: str, texts: int, characters: int) -> dict[str, str]:
    """Different whole texts of each language, chosen by hash: at most ``texts``, as long as
    they have no more than ``characters`` together. A longer text is taken, whole and
    alone, only if a language has no shorter one."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).withColumn("order", F.struct((F.length("text") > characters).alias("long"), F.xxhash64("text").alias("hash")))
    by_hash = Window.partitionBy("lang").orderBy("order")
    # Copies are told by their hash, so only the chosen texts are moved.
    chosen = rows.select("lang", "order").distinct().withColumn("n", F.row_number().over(by_hash)).where(
        (F.col("n") <= texts) & (~F.col("order.long") | (F.col("n") == 1)))
    found = rows.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "n").agg(F.min("text").alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda r: (r.lang, r.n)):
        sample = samples.setdefault(row.lang, [])
        if not sample or sum(map(len, sample)) + len(row.text) <= characters:
            sample.append(row.text)
    return {lang: "\n".join(parts) for lang, parts in samples.items()}


def identify_language(documents: DataFrame, labelled: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                      text_col: str = "text", lang_col: str = "lang", texts: int = 40,
                      characters: int = 40_000) -> DataFrame:
    """Language of every document: ``document`` (a struct of the columns in ``carry``,
    the id alone by default), ``language`` and ``score``.

    The models learn from ``labelled`` alone: up to ``texts`` different whole texts a language
    with ``characters`` together; every document is parsed whole. ``score`` is from 0 to
    1: how many fewer bits the winner needs than the next language (ties: the first
    by name, score 0; a single language scores 1). A text that is null or has no letter
    is ``und`` with score 0, and so is every text if nothing is labelled.
    """
    learned = Languages.learn(sample_texts(labelled, lang_col, text_col, texts, characters))
    models = documents.sparkSession.sparkContext.broadcast((learned.names, learned.known, learned.tables, learned.lengths))

    def run(batches):
        languages = Languages(*models.value)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                points = [code_points(t or "") for t in part.column("text").to_pylist()]
                letters = np.split(languages.codes(np.concatenate(points)), np.cumsum([len(p) for p in points])[:-1])
                names, scores = [], []
                for row, text in zip(languages.bits(letters).tolist(), letters):
                    if not row or not text.any():
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    best = min(row)
                    names.append(languages.names[row.index(best)])
                    scores.append(1 - best / sorted(row)[1] if len(row) > 1 else 1.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["document", "language", "score"],
                )

    return map_texts(documents, run, "language string, score double", carry or [id_col], text_col)
