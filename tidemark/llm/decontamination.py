"""Benchmark passages in documents, also paraphrased, by latent semantic retrieval.

A randomised SVD of the benchmark's TF-IDF passages gives a latent space. Every
stretch of every document is compared with all passages by cosine there, and
what is near is checked by longest common subsequence and by the passage's answer.
Both sides are scaled to unit length within the latent space, so a copy stays near
its passage however many passages share the dimensions. Long passages are compared
in overlapping pieces, as a stretch is never near to a much longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import array_sum

#: Hashed terms; ASCII punctuation and control characters separate words.
TERMS = 1 << 16
_SPLIT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Words in a block; documents are compared in stretches of so many consecutive blocks.
BLOCK, BLOCKS = 8, 3
#: Words in a piece of a passage; passages of up to one and a half pieces stay whole.
PIECE = 32
#: Stretches searched at once.
WINDOW = 64
_BASE = 0x01000193


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text in order."""
    return (text or "").lower().encode().translate(_SPLIT).split()


@lru_cache(64)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2 to the 32nd."""
    up, down = (np.cumprod(np.full(size, x, np.uint32), dtype=np.uint32) for x in (_BASE, pow(_BASE, -1, 1 << 32)))
    return up, down


def terms(text: str | None) -> np.ndarray:
    """The hashed term of each word of a text in order."""
    data = np.frombuffer(b" " + (text or "").lower().encode().translate(_SPLIT) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(data != 32))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _powers(1 << len(data).bit_length())
    sums = np.cumsum(data * up[:len(data)], dtype=np.uint32)
    return ((sums[ends] - sums[starts]) * down[starts] * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def _passages(batch: pa.RecordBatch, weights: np.ndarray, place: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length of a batch of texts, one column per term in use."""
    rows = np.zeros((batch.num_rows, len(weights)), np.float32)
    for row, text in zip(rows, batch.column(0)):
        np.add.at(row, t := place[terms(text.as_py())], weights[t])
        row /= np.linalg.norm(row) or 1
    return rows


def latent_space(texts: DataFrame, weights: np.ndarray, place: np.ndarray, size: int = 256, spare: int = 8) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix of one text column, as columns.

    ``place`` gives the matrix column of each hashed term. A random projection of
    the matrix is multiplied out over all partitions twice; the matrix itself is
    never gathered.
    """
    def through(basis: np.ndarray) -> np.ndarray:
        def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
            for i in range(0, batch.num_rows, 256):
                a = _passages(batch.slice(i, 256), weights, place)
                total += a.T @ (a @ basis)
        return array_sum(texts, add, basis.shape, np.float32)

    random = np.random.default_rng(1).standard_normal((len(weights), min(size + spare, len(weights)))).astype(np.float32)
    basis = np.linalg.qr(through(random))[0]
    inner = basis.T @ through(basis)
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    leading = np.argsort(-values)[:size]
    return basis @ vectors[:, leading[values[leading] > 1e-5 * max(values.max(), 1e-12)]]


def pieces(passage: list[bytes]) -> list[list[bytes]]:
    """A passage's words in pieces that overlap by half."""
    if len(passage) <= PIECE * 3 // 2:
        return [passage]
    return [passage[i:i + PIECE] for i in range(0, len(passage) - PIECE // 2, PIECE // 2)]


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists, one machine step per word of ``b``."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full, row = (1 << len(a)) - 1, (1 << len(a)) - 1
    for w in b:
        if hit := row & places.get(w, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


@dataclass
class Benchmark:
    """Benchmark passages, ready to be searched for in documents.

    Row ``place[t]`` of ``space`` is what one occurrence of term ``t`` adds to a stretch's
    vector in the latent space. The last row, zero, stands for terms that no passage
    has. ``vectors`` has a column of unit length for each piece of a passage, and
    ``owners`` tells which passage that is. The passages with
    term ``place[t]`` are ``holders[starts[place[t]]:starts[place[t] + 1]]``, one entry
    per occurrence.
    """

    ids: list[int]
    words: list[list[bytes]]
    answers: list[set[bytes]]
    idf: np.ndarray
    place: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    owners: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    min_cosine: float = 0.45
    min_common: float = 0.7

    def __post_init__(self) -> None:
        self.sizes = np.array([len(w) for w in self.words])
        self.margin = -(-int(self.sizes.max(initial=0)) // BLOCK)

    def possible(self, places: np.ndarray) -> np.ndarray:
        """Passages that can have enough words in common with a text of these terms, in whatever order."""
        places = np.unique(places)
        begin, n = self.starts[places], self.starts[places + 1] - self.starts[places]
        entries = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.flatnonzero(np.bincount(self.holders[entries], minlength=len(self.ids)) >= self.min_common * self.sizes - 1e-6)

    def find(self, text: str | None) -> dict[int, float]:
        """Passages in a text: for each id the share of its words found in order."""
        t = terms(text)
        if not len(t) or not self.ids:
            return {}
        blocks = -(-len(t) // BLOCK)
        place = np.full(max(blocks, BLOCKS) * BLOCK, len(self.space) - 1)
        place[:len(t)] = self.place[t]
        energy = np.zeros(len(place), np.float32)
        energy[:len(t)] = self.idf[t] ** 2
        place = place.reshape(-1, BLOCK)
        stretches = lambda x: sum(x[i:len(x) - BLOCKS + 1 + i] for i in range(BLOCKS))
        energy = energy.reshape(-1, BLOCK)
        total = stretches(energy.sum(axis=1))
        # a stretch is no nearer to any passage than the share of its weight in benchmark terms allows
        near = stretches((energy * (place < len(self.space) - 1)).sum(axis=1)) > self.min_cosine ** 2 * total
        hits: dict[int, float] = {}
        found: list[bytes] = []
        for first in range(0, len(near), WINDOW):
            part = np.flatnonzero(near[first:first + WINDOW]) + first
            if not len(part):
                continue
            items = self.possible(place[max(0, part[0] - self.margin):part[-1] + BLOCKS + self.margin])
            parts = np.flatnonzero(np.isin(self.owners, items))
            if not len(parts):
                continue
            used = np.unique(part[:, None] + np.arange(BLOCKS))
            blocks = np.zeros((used[-1] - first + 1, self.space.shape[1]), np.float32)
            blocks[used - first] = self.space[place[used]].sum(axis=1)
            latent = sum(blocks[part - first + i] for i in range(BLOCKS))
            cosines = latent @ self.vectors[:, parts] / np.maximum(np.linalg.norm(latent, axis=1), 1e-12)[:, None]
            n, i = np.nonzero(cosines > self.min_cosine)
            for n, item in dict.fromkeys(zip(n.tolist(), self.owners[parts[i]].tolist())):
                if hits.get(self.ids[item], 0) == 1:
                    continue
                found = found or words(text)
                passage, begin = self.words[item], int(part[n]) * BLOCK
                region = found[max(0, begin - len(passage)):begin + BLOCK * BLOCKS + len(passage)]
                share = common_subsequence(passage, region) / len(passage)
                if share >= self.min_common and 2 * len(self.answers[item] & set(region)) >= len(self.answers[item]):
                    hits[self.ids[item]] = max(share, hits.get(self.ids[item], 0))
        return hits


def fit(docs: DataFrame, benchmark: DataFrame, size: int = 256, answer_words: int = 5) -> Benchmark:
    """Prepare ``benchmark(item_id, text)`` for a search in ``docs(text)``.

    Term weights come from the document frequencies of all documents. An item's
    answer is its column ``answer`` if there is one, else its ``answer_words``
    rarest words. Items without words or id are left out. The benchmark is the
    stated query set and must fit on one machine.
    """
    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for text in batch.column(0):
            counts[np.unique(terms(text.as_py()))] += 1
            counts[-1] += 1

    counts = array_sum(docs.select(F.col("text").cast("string")), add, (TERMS + 1,))
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32) + np.float32(0.01)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.where("item_id is not null").select(F.col("text").cast("string"), F.col("item_id").cast("long"),
                                                          answer.cast("string").alias("answer"))
    rows = [r for r in items.distinct().orderBy("item_id", "text").collect() if words(r.text)]
    cut = [(i, b" ".join(piece).decode()) for i, r in enumerate(rows) for piece in pieces(words(r.text))]
    used = np.unique(np.concatenate([np.zeros(0, np.int64), *(terms(r.text) for r in rows)]))
    place = np.full(TERMS, len(used), np.int32)
    place[used] = np.arange(len(used))
    texts = docs.sparkSession.createDataFrame([(text,) for _, text in cut], "text string")
    space = latent_space(texts, idf[used], place, size) if rows else np.zeros((0, 1))
    vectors = np.zeros((len(cut), space.shape[1]), np.float32)
    for i, (_, text) in enumerate(cut):
        t = terms(text)
        v = idf[t] @ space[place[t]]
        vectors[i] = v / (np.linalg.norm(v) or 1)
    held = [place[terms(r.text)] for r in rows]
    order = np.argsort(np.concatenate([np.zeros(0, int), *held]), kind="stable")
    holders = np.repeat(np.arange(len(rows)), [len(h) for h in held])[order]
    starts = np.append(0, np.cumsum(np.bincount(np.concatenate([np.zeros(0, int), *held]), minlength=len(used) + 1)))
    by_term = np.vstack([idf[used][:, None] * space, np.zeros((1, space.shape[1]))]).astype(np.float32)
    rare = lambda found: set(sorted(set(found), key=lambda w: (-idf[terms(w.decode(errors="replace"))].sum(), w))[:answer_words])
    return Benchmark([r.item_id for r in rows], [words(r.text) for r in rows],
                     [set(words(r.answer)) or rare(words(r.text)) for r in rows], idf, place, by_term, vectors.T.copy(),
                     np.array([i for i, _ in cut], int), holders, starts)


def contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """``(doc_id, contaminated, item_ids, common)`` for every row of ``docs(doc_id, text)``.

    ``item_ids`` lists the benchmark items found, and ``common`` is the largest
    share of an item's words found in order. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [shared.value.find(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([bool(h) for h in hits], pa.bool_()), pa.array([sorted(h) for h in hits], pa.list_(pa.int64())),
                 pa.array([max(h.values(), default=0.0) for h in hits], pa.float64())], ["doc_id", "contaminated", "item_ids", "common"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(work, "doc_id long, contaminated boolean, item_ids array<long>, common double"))


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)
    place = docs.columns.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not shared.value.find(t.as_py()) for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(work, docs.schema)
