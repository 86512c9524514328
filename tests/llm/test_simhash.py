"""SimHash fingerprints, links and components against brute force on small made-up rows."""

import random

import xxhash

from tidemark.llm import simhash


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks: dict, most: int) -> dict:
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= most and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in marks}


def test_fingerprints():
    rng = random.Random(4)
    texts = [None, "", " \n", "A", "É a\x1fb \x0b C", *(" ".join(rng.choices("The cat SAT é on\n a mat".split(" "), k=n)) for n in range(1, 40))]
    for t in texts:
        assert simhash.fingerprint(t) == plain_fingerprint(t), t


def test_links_and_components_equal_brute_force(spark):
    rng, marks = random.Random(5), {}
    for c in range(12):  # chains of fingerprints one or two bits apart
        x = rng.getrandbits(64)
        for k in range(rng.randint(1, 9)):
            marks[len(marks) * 3 + 1] = x
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    marks = {i: x for x, i in {x: i for i, x in marks.items()}.items()}
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in marks.items()]
    classes = spark.createDataFrame(signed, "id long, simhash long")
    for most, segments in ((2, 2), (3, 2), (2, 4), (0, 2), (4, 4)):
        got = {(r.a, r.b) for r in simhash.hamming_links(classes, most, segments).collect()}
        assert got == {(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= most}
    from tidemark.llm.graph import connected_components
    found = {r.node: r.component for r in connected_components(simhash.hamming_links(classes, 2)).collect()}
    assert {i: found.get(i, i) for i in marks} == components(marks, 2)


def test_groups_and_removal(spark):
    rng = random.Random(6)
    long_text = " ".join(f"w{rng.randrange(900)}" for _ in range(4000))
    rows = [(5, long_text, "a"), (2, long_text, "b"), (9, long_text + " end", "c"), (7, "other words here now", None),
            (1, None, "d"), (3, "", "e"), (None, "free", "f"), (None, long_text, "g"), (7, "other words here now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    ids = {r.doc_id: r for r in got if r.doc_id is not None}
    want = components({i: plain_fingerprint(t) for i, t, _ in rows if i is not None}, 2)
    assert {i: r.component_id for i, r in ids.items()} == want
    assert all(r.fingerprint == f"{plain_fingerprint(t):016x}" for i, t, _ in rows if i is not None for r in [ids[i]])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, -1, *sorted(set(want.values()))]
    empty = docs.limit(0)
    assert simhash.near_duplicates(empty).count() == 0 and simhash.drop_near_duplicates(empty).count() == 0
