"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model has a short vector for each, whose
products weigh pairs of terms, such as an insult with the mention of a group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: ASCII punctuation and control characters separate words.
_SPLIT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Terms are whole words and their beginnings of so many bytes, which stand for inflected forms.
STEMS = (4, 5, 6, 8)
WORDS_KEPT = 500_000


def words(text: str | None) -> set[bytes]:
    """Distinct lower-cased words of a text."""
    return set((text or "").lower().encode().translate(_SPLIT).split())


def terms(word: bytes) -> list[int]:
    """Hashed terms of a word, 31 bits each."""
    return [zlib.crc32(t) >> 1 for t in (word, *(b"^" + word[:n] for n in STEMS if len(word) >= n))]


@dataclass
class FactorizationMachine:
    """A binary classifier over sets of terms: bias, weights, and factors for their pairs."""

    terms: np.ndarray
    bias: float = 0.0
    weights: np.ndarray = None
    factors: np.ndarray = None
    known: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}}

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Scores before the logistic function of rows of 0 and 1."""
        return self.bias + x @ self.weights + ((x @ self.factors) ** 2 - x @ self.factors ** 2).sum(axis=1) / 2

    def fit(self, x: np.ndarray, y: np.ndarray, n_factors: int = 8, steps: int = 300,
            rate: float = 0.03, decay: float = 3e-4) -> FactorizationMachine:
        """Minimise the logistic loss over ``x``, both classes weighted equally, by Adam steps."""
        rng, n = np.random.default_rng(1), x.shape[1]
        p = [np.zeros(1, np.float32), np.zeros(n, np.float32), rng.normal(0, 0.05, (n, n_factors)).astype(np.float32)]
        mean, square = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
        share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y != 1).sum(), 1)).astype(np.float32)
        for step in range(1, steps + 1):
            self.bias, self.weights, self.factors = p[0][0], p[1], p[2]
            off = (1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30))) - y).astype(np.float32) * share
            sums = x @ self.factors
            slopes = [np.array([off.sum()]), x.T @ off + decay * p[1],
                      x.T @ (off[:, None] * sums) - self.factors * (x.T @ off)[:, None] + decay * p[2]]
            for a, m, s, g in zip(p, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                a -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)
        self.bias = float(p[0][0])
        return self

    def find(self, text: str | None) -> list[int]:
        """Positions of the model's terms that a text has."""
        if not self.known:
            self.places = {int(t): i for i, t in enumerate(self.terms)}
            self.known[b""] = ()
        known, places, found = self.known, self.places, set()
        for w in words(text):
            if (at := known.get(w)) is None:
                at = tuple(places[t] for t in terms(w) if t in places)
                if len(known) < WORDS_KEPT and len(w) <= 40:
                    known[w] = at
            found.update(at)
        return sorted(found)

    def score(self, text: str | None) -> float:
        """Probability of the label, from 0 to 1."""
        x = self.find(text)
        v = self.factors[x]
        logit = self.bias + self.weights[x].sum() + ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted({t for w in words(x.as_py()) for t in terms(w)}) for x in batch.column(0)]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["toxic", "terms"])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, n_terms: int = 2048) -> FactorizationMachine:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``max_rows`` labelled documents are used, up to a third of them toxic,
    drawn by a hash of their ids. The model keeps the ``n_terms`` terms whose
    presence differs most between the classes. Labels that are null, and ids whose
    labels differ, are ignored. Without labels of both kinds every score is one half.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most"))
    draw = lambda kind, n: known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = draw(1, max_rows // 3).union(draw(0, max_rows - max_rows // 3))
    # the sample has at most max_rows rows of two numbers
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    rows = stored(rows.select("text", "toxic").mapInArrow(_term_rows, "toxic int, terms array<long>"), "toxic_terms")
    sizes = dict(rows.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return FactorizationMachine(np.zeros(0, np.int64), 0.0, np.zeros(0, np.float32), np.zeros((0, 1), np.float32))
    share = lambda kind: F.sum((F.col("toxic") == kind).cast("int")) / sizes[kind]
    gap = (F.col("p") - F.col("q")) / F.sqrt((F.col("p") + F.col("q")) / 2 + F.lit(5 / sum(sizes.values())))
    chosen = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(share(1).alias("p"), share(0).alias("q"))
              .orderBy(F.abs(gap).desc(), "term").limit(n_terms).select("term"))
    model = FactorizationMachine(np.array([r.term for r in chosen.collect()], np.int64))
    kept = rows.select("toxic", F.array_intersect("terms", F.array(*map(F.lit, model.terms.tolist()))).alias("terms")).toArrow()
    places = {int(t): i for i, t in enumerate(model.terms)}
    x = np.zeros((kept.num_rows, len(model.terms)), np.float32)
    for i, found in enumerate(kept["terms"].to_pylist()):
        x[i, [places[t] for t in found]] = 1
    return model.fit(x, kept["toxic"].to_numpy())


def score(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(t.as_py()) for t in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(work, "doc_id long, score double, predicted int"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < threshold for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(work, docs.schema)


def held_out(doc_id, parts: int, part: int):
    """Whether a document belongs to the held-out fold ``part`` of ``parts``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))
