"""Spelling variants compared with trying all pairs of words (texts made up for the tests)."""

import random
import re
from collections import Counter

from ledgerloom.llm.spelling import group_spellings

SCHEMA = "doc_id long, text string, word string, n string"


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(texts, min_length=5, min_count=3):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    forms, counts = {}, {}
    for w in n:
        close = [v for v in n if near(w, v)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        forms[w] = best if best and n[best] >= 2 * n[w] else None
        counts[w] = len(close)
    rows = []
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n[w], counts[w], n.get(forms[w])))
    return sorted(rows, key=repr)


def got(spark, texts):
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    return sorted(map(tuple, group_spellings(documents).collect()), key=repr)


def test_near_words_match_trying_all_pairs(spark):
    rng = random.Random(4)
    # Few letters give doubled letters, ties and long chains of forms.
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 7))) for _ in range(400)]
    weights = [rng.choice([1, 2, 4, 9, 20, 45, 100]) for _ in words]
    texts = [rng.choice([" ", ", ", "1", "日", "\n", "_"]).join(rng.choices(words, weights, k=60)) for _ in range(120)]
    texts += [None, "", "A" * 30_000, "aaaaa " * 5000, "aaaaaa " * 20, "xÿxÿx Xÿxÿx XÿxÿX", "×÷×÷× " * 3]
    assert got(spark, texts) == plain(texts)


def test_no_words_give_no_rows(spark):
    assert got(spark, []) == got(spark, [None, "a bb ccc"]) == []
