import random
import re

import xxhash

from ledgerloom.llm.components import components
from ledgerloom.llm.simhash import fingerprint, group_near_copies, link_fingerprints


def groups_of(nodes, links):
    """Smallest reachable node of each node, by plain search."""
    near = {n: set() for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for n in sorted(nodes):
        todo = [n] if n not in root else []
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = n
                todo += near[x]
    return root


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    rng.shuffle(links)
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups_of({n for link in links for n in link}, links)
    assert found == {n: r for n, r in expected.items() if n != r}


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_all_fingerprints_within_the_distance(spark):
    rng = random.Random(7)
    prints = {0, 1, 3, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [tuple(r) for r in link_fingerprints(frame, 2).collect()]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2]
    assert near and groups_of(signed, links) == groups_of(signed, near)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_the_shingle_bits():
    for text in ["", " \n", "One", "one TWO", "a b c", "a b c d a b c", "Ärger É x y\tz " * 40]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_copies_and_near_copies_share_a_group(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(4000)]
    changed = words[:2000] + ["other"] + words[2001:]
    rows = [
        (9, " ".join(words), "x"), (4, " ".join(changed), "x"), (7, " ".join(words), None), (7, " ".join(words), None),
        (2, None, "y"), (3, "  ", "y"), (None, "", "y"), (5, "something else altogether here", "z"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = group_near_copies(documents, carry=documents.columns)
    got = found.select("document.doc_id", "component_id", "first").collect()
    distance = (plain_fingerprint(rows[0][1]) ^ plain_fingerprint(rows[1][1])).bit_count()
    family = {9: 4, 4: 4, 7: 4} if distance <= 2 else {9: 7, 4: 4, 7: 7}
    assert {r.doc_id: r.component_id for r in got} == family | {2: 2, 3: 2, None: 2, 5: 5}
    assert len(got) == 8
    firsts = [r.component_id for r in got if r.first]
    assert sorted(firsts) == sorted(set(family.values()) | {2, 5})
    assert all(r.doc_id == r.component_id for r in got if r.first)


def test_no_documents_give_no_groups(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
