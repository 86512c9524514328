"""Token files and web archives: exact round trips of small made-up rows."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_files, warc

ODD = [None, "", " ", "Hello WORLD, it's 42!\tTabs\x1fand\xa0spaces\n\nnew  lines", "é é ΑΣ Σ", "word " * 30_000,
       "x" * 20_000, "<|endoftext|> a<|endoftext|>b", "́ mark first", "日本語 text 👍🏽", "Été, Çà. İ, ſ.. ab,.,. a.b, it's. don't, Ⅷ, x², ǅ. ŉ,"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files(spark, tmp_path, tokenizer_file):
    rows = [(3 * i, t, "x") for i, t in enumerate(ODD * 3)] + [(None, "no id", "x"), (6, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    shards = token_files.write_token_files(docs, tmp_path.as_uri(), tokenizer_file, sequence_length=64)
    got = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(tokenizer_file), 0
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(got) == len(want)
    for r, (doc_id, text, _) in zip(got, want):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for s in shards.collect():
        table = pa.ipc.open_file(pa.memory_map(s.path.removeprefix("file://"))).read_all()
        assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 64)
        assert sum(map(sum, table["mask"].to_pylist())) == s.n_tokens
    empty = token_files.write_token_files(docs.limit(0), tmp_path.as_uri(), tokenizer_file)
    assert token_files.read_token_files(empty).count() == 0


def test_archives(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>é" * 9000, "<p>one</p>", "<p>one</p>", "two\r\n\r\nWARC/1.1\r\n", "z"]
    rows = [(10 - i, f"http://h/{i} \n?é" if i % 3 else None, h, "x") for i, h in enumerate(html)] + [(None, "u", "<p>one</p>", "x"), (3, "u", "z", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    for least in (0, 5):
        files = warc.write_archives(pages, tmp_path.as_uri(), least)
        got = sorted(warc.read_archives(files).collect(), key=str)
        assert len(got) == len(rows)
        want = []
        for page_id, _, h, _ in rows:
            data = (h or "").encode()
            first = min(p for p, _, other, _ in rows if (other or "") == (h or "") and p is not None)
            refers = first if len(data) >= least and page_id != first else None
            want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if refers is None else "revisit", refers))
        assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    with open(files.first().path.removeprefix("file://"), "rb") as f:
        assert f.read(4) == bytes.fromhex("5d2a4d18")
    assert warc.read_archives(warc.write_archives(pages.limit(0), tmp_path.as_uri())).count() == 0


def test_archives_of_many_pages_share_a_trained_dictionary(spark, tmp_path):
    pages = spark.range(3000).selectExpr("id page_id", "concat('http://h/', id) url", "concat('<html><body class=\"page\"><p>', id * 7919, '</p></body></html>') html")
    files = warc.write_archives(pages.coalesce(1), tmp_path.as_uri())
    assert warc.read_archives(files).where("record_type = 'response'").distinct().count() == 3000
    path = files.first().path.removeprefix("file://")
    assert os.path.getsize(path) < 3000 * 250
