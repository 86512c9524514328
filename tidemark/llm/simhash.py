"""SimHash near-duplicates: fingerprints, links by multi-index hashing, and their components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.llm.storage import stored

#: Row v holds the eight bits of byte value v, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMNS = 256 * np.arange(8, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words are runs without ASCII white space. Each
    shingle, repeats included, votes with the bits of its XXH64; a bit is set if
    it is set in over half of them. A text with fewer words than a shingle votes
    once, as a whole, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:n - 1])).tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, stops)], ">u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _COLUMNS).ravel(), minlength=2048)
    votes = np.einsum("cv,vb->cb", counts.reshape(8, 256), _BITS).ravel()
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, simhash)`` for every row; ``simhash`` holds the 64 bits as a long."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "simhash"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(work, "doc_id long, simhash long"))


def hamming_links(classes: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``classes(id, simhash)`` holds each fingerprint once. The 64 bits are cut into
    ``segments``. Of two fingerprints that close, at least one segment differs in no
    more bits than its share, so each fingerprint looks up that small Hamming ball
    in the segment's table, and the full distance is checked for what it finds.
    """
    width, (share, rest) = 64 // segments, divmod(max_bits, segments)
    tables, probes = [], []
    for s in range(segments):
        part = F.shiftrightunsigned("simhash", s * width).bitwiseAND(F.lit((1 << width) - 1))
        radius = share if s <= rest else share - 1  # the first rest + 1 segments take the larger ball
        if radius < 0:
            continue
        flips = [sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(width), r)]
        tables.append(F.struct(F.lit(s).alias("segment"), part.alias("value")))
        probes += [F.array(*(F.struct(F.lit(s).alias("segment"), part.bitwiseXOR(F.lit(flip).cast("long")).alias("value"))
                             for flip in flips))]
    table = classes.select("id", "simhash", F.explode(F.array(*tables)).alias("k")).select(
        F.col("id").alias("b"), F.col("simhash").alias("other"), "k.*")
    probe = classes.select("id", "simhash", F.explode(F.concat(*probes)).alias("k")).select(
        F.col("id").alias("a"), "simhash", "k.*")
    return (probe.join(table, ["segment", "value"])
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= max_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits``
    differing bits reach. Null and empty texts share fingerprint zero and are
    linked like any other. Equal fingerprints form one class before any pair is
    made, so a large group of copies costs one row. Documents without an id take
    part only through a class that has an id; else their component is null.
    """
    marks = stored(fingerprints(docs, shingle_words), "simhash")
    classes = stored(marks.groupBy("simhash").agg(F.min("doc_id").alias("id")), "simhash_classes")
    found = connected_components(hamming_links(classes.where("id is not null"), max_bits))
    classes = (classes.join(found, classes["id"] == found["node"], "left")
               .select("simhash", F.coalesce("component", "id").alias("component_id")))
    return (marks.join(classes, "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    Of rows that share an id one stays. Documents without an id all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(docs.columns))
