"""Packing against the documents' own ids, on small made-up documents."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing


def test_every_id_lies_in_one_piece_and_nothing_is_padded(monkeypatch):
    rng = random.Random(4)
    for length, most in ((64, 1024), (60, 5)):
        monkeypatch.setattr(packing, "OPEN", most)
        docs = {i: np.arange(i * 1000, i * 1000 + rng.choice([1, 9, 20, 33, 40, 64, 200])).astype("<u4").tobytes() for i in range(600)}
        packer = packing.Packer(length)
        for doc_id, ids in docs.items():
            packer.add(doc_id, ids)
            assert packer.levels.sum() == sum(map(len, packer.windows.values())) <= most
        packer.close()
        sizes = [sum(len(p[2]) for p in window) // 4 for window in packer.ready]
        assert all(n == length or n & (n - 1) == 0 and n < length for n in sizes) and sum(n < length for n in sizes) < 8
        parts: dict = {}
        for window in packer.ready:
            for doc_id, start, ids, total in window:
                assert total == len(docs[doc_id]) // 4
                parts.setdefault(doc_id, {})[start] = ids
        for doc_id, ids in docs.items():
            own = sorted(parts[doc_id].items())
            assert b"".join(p for _, p in own) == ids
            assert [s for s, _ in own] == [sum(len(p) // 4 for _, p in own[:i]) for i in range(len(own))]


def test_documents_go_where_the_sum_of_squares_grows_least():
    packer, rng = packing.Packer(12), random.Random(8)
    for i in range(300):
        size, before = rng.randint(1, 11), packer.levels.copy()
        choices = []
        for level in range(12 - size + 1):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 12
                choices.append((after[1:12] ** 2).sum())
        packer.add(i, bytes(4 * size))
        assert (packer.levels[1:12] ** 2).sum() == min(choices)


def test_pieces_of_packed_documents(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = ["Some words, and more.", None, "", "é 日本 " * 3000, "tail"] * 3
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string").repartition(2)
    got = packing.piece_digests(packing.pack(docs, path, 256)).collect()
    tokenizer = Tokenizer.from_file(path)
    want = {}
    for doc_id, text, _ in rows:
        want.setdefault(doc_id, []).append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"))
    for doc_id, versions in want.items():
        for ids in versions:
            own = sorted((r for r in got if r.doc_id == doc_id and r.doc_tokens == len(ids)), key=lambda r: r.start)
            assert sum(r.length for r in own) == len(ids)
            for r in own:
                assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    windows: dict = {}
    for r in got:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for window in windows.values():
        window.sort()
        assert [o for o, _ in window] == [sum(n for _, n in window[:i]) for i in range(len(window))]
        assert sum(n for _, n in window) <= 256
    assert packing.piece_digests(packing.pack(docs.limit(0), path)).count() == 0
