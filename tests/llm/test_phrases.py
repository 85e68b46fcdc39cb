"""Phrases compared with plain counting of all word runs (texts made up for the tests)."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, part string, phrase string, n string"


def plain(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (q := p[i:j]) != p and a >= found[q]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out, key=repr)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, (t, lang) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("group_characters", [1_500, 10_000_000])
def test_phrases_match_plain_counts(spark, group_characters):
    rng = random.Random(8)
    words = ["a", "B", "é", "日本", "the", "The", "of", "\x00", "x-y", " "]
    gaps = [" ", " ", " ", "\t ", ". ", "\n", ", "]

    def text():
        return "".join(w + rng.choice(gaps) for w in rng.choices(words, range(1, 11), k=rng.randint(0, 80)))

    rows = [(text(), rng.choice(["en", "fr", None])) for _ in range(300)]
    rows += [("one very common passage of words " * 40, "en")] * 30 + [(None, "en"), ("", "xx"), ("alone", "yy"), ("!?", None)]
    documents = frame(spark, rows).repartition(3)
    got = mine_phrases(documents, least=12, top=150, group_characters=group_characters).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows, 12, 150)


def test_no_documents_give_no_rows(spark):
    assert mine_phrases(frame(spark, [])).count() == 0
