"""Exact duplicates compared with a plain grouping of the same rows (texts made up for the tests)."""

import hashlib
import random
from collections import defaultdict

from ledgerloom.llm.exact_dedup import mark_exact_copies

SCHEMA = "doc_id long, text string, id string, content string, document string, spread string"


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), i))
    out = []
    for i, text in rows:
        content = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        group = groups[content]
        out.append((i, min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in rows], SCHEMA)


def got(df):
    return sorted(tuple(r) for r in df.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


def test_groups_match_plain_grouping(spark):
    rng = random.Random(5)
    words = ["a", "b", "é", "🙂", "a b", " ", "x" * 40, "x" * 39 + "y"]
    rows = [(i, "".join(rng.choices([" ", "\t", "\n", "\r\n", ""], k=2)).join(rng.choices(words, k=rng.randint(0, 3))))
            for i in range(3000)]
    rows += [(3000, None), (3001, ""), (3002, " \n"), (3003, "long " * 200_000), (3004, "long" * 200_000)]
    # A third of the rows hold one text, each with its own white space.
    rows += [(4000 + i, "the  hot text" + " " * (i % 7)) for i in range(1500)]
    rng.shuffle(rows)
    documents = frame(spark, rows).repartition(7)
    assert got(mark_exact_copies(documents, carry=documents.columns)) == plain(rows)


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    rows = mark_exact_copies(frame(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (None, "c")])).collect()
    assert sorted((r.document.doc_id or 0, r.keep_id or 0, r.group_size) for r in rows) == [
        (0, 0, 2), (0, 0, 2), (0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert sum(r.kept for r in rows) == 2


def test_no_documents_give_no_rows(spark):
    assert mark_exact_copies(frame(spark, [])).count() == 0


def test_work_stays_in_built_in_functions(spark):
    plan = mark_exact_copies(frame(spark, [(1, "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "MapInArrow" not in plan
