"""Differences between sources against a plain version on small made-up documents."""

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def plain(rows, min_docs, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for _, text, lang, source, _ in rows]
    out = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(t for d in own for t in set(d[2]))
        kept = {t for t, n in seen.items() if n >= min_docs}

        def priced(words):
            n = Counter(w for w in words if w in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (n.total() + 5 * len(kept)) for t in kept}, n

        q, _ = priced([w for d in own for w in d[2]])
        p = {s: priced([w for d in own if d[1] == s for w in d[2]]) for s in {d[1] for d in own}}
        for s, (ps, n) in p.items():
            pair = [(sum(abs(ps[t] - pt[t]) for t in kept), o) for o, (pt, _) in p.items() if o != s]
            term = [(ps[t] - q[t], t) for t in kept if n[t] and ps[t] > q[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda r: (-r[0], r[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)]
    return out


def test_same_as_the_plain_version(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{'abcdefghij'[i % 10]}{'KLMNOPQRST'[i // 10]}" for i in range(100)] + ["é\u0085", "Ünï", "日本"]
    rows = []
    for i in range(300):
        text = " ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.randint(0, 80)))
        rows.append((i, text.replace(" ", rng.choice([" ", "\n", ", ", "7"])), rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "c", None, "É"]), "x"))
    rows += [(None, None, None, None, "x"), (1, "", "xx", "only", "x"), (1, "rare", "xx", "other", "x"), (2, None, "yy", "alone", "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = sorted(plain(rows, 5, 7))
    assert sorted(map(tuple, divergence.source_divergence(table, 5, 7).collect())) == want
    # small blocks, tiles and held counts change nothing
    for name, value in (("TERMS", 10), ("SOURCES", 2), ("HELD", 20)):
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, divergence.source_divergence(table, 5, 7).collect())) == want


def test_block_products_are_split_without_loss(monkeypatch):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 30, (200, 4)), rng.integers(0, 30, (200, 3))
    want = np.abs((a * 10)[:, :, None] - (b * 7)[:, None]).sum(axis=0)
    for columns in (10_000, 20, 1):
        monkeypatch.setattr(divergence, "COLUMNS", columns)
        assert (divergence.block_differences((a, a * 10), (b, b * 7)) == want).all()


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequencies_are_exact_at_any_size(spark):
    rows = [(n, total, kept) for n in (0, 1, 9 * 10**9 - 1, 9 * 10**9, 2**62) for total in (2**62, 10**18, 10**18 - 1, n + 7)
            for kept in (1, 3, 10**17 - 1, 10**17) if total >= n]
    priced = spark.createDataFrame(rows, "n long, total long, kept long").select("*", divergence.frequency("n", "total", "kept")).collect()
    assert len(priced) == len(rows)
    assert all(p == 1 + 10**9 * (n + 5) // (total + 5 * kept) for n, total, kept, p in priced)
