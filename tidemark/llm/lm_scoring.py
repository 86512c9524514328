"""Log-probabilities of documents under word counts and under the context-mixing model.

The model spells each word bit by bit and blends that with how often the training
corpus has the whole word, and how often the document had it so far. The share of
each adapts along every document. All
counts come from the whole training corpus and are summed by Spark, so the words
known grow with it. Words too rare for every worker to hold are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import context_mixing as cm
from tidemark.llm.arrays import array_sum
from tidemark.llm.storage import stored

#: Words that make up at least one in so many tokens are sent to every worker: at most so many words.
FREQUENT = 1_000_000
#: Characters of text handled at once.
CHUNK = 250_000
#: Shares of spelling, the document's own words and the corpus' words when a document begins, as numbers of words seen.
BEGIN = np.array([2.0, 0.2, 2.0])


def _chunks(column: pa.Array) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in column:
        chunk.append(cm.normal(text.as_py()))
        size += len(text.as_py() or "")
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of hashed words, which are odd; key 0 counts texts, and ``2 * b + 2`` the bytes ``b``."""
    seen, texts, spelled = Counter(), 0, np.zeros(256, np.int64)

    def flush() -> pa.RecordBatch:
        words = np.array([xxhash.xxh64_intdigest(w) | 1 for w in seen], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([words, [0], np.arange(256) * 2 + 2])),
                                           pa.array([*seen.values(), texts, *spelled], pa.int64())], ["word", "n"])

    for batch in batches:
        for chunk in _chunks(batch.column(0)):
            texts += len(chunk)
            spelled += np.bincount(cm.joined(chunk)[0], minlength=256)
            for words in chunk:
                seen.update(words)
            if len(seen) > 1_000_000:
                yield flush()
                seen, texts, spelled = Counter(), 0, np.zeros(256, np.int64)
    yield flush()


def word_counts(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``(word, n)``: how often each word, by its hash, occurs, word 0 being the end of a text; and how often each byte does."""
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
                    .where("n > 0"), "word_counts")
    is_byte, spelled = (F.col("word") % 2 == 0) & F.col("word").between(2, 512), np.zeros(256, np.int64)
    for word, n in counts.where(is_byte).collect():
        spelled[word // 2 - 1] = n
    return counts.where(~is_byte), spelled


def train(texts: DataFrame, spelled: np.ndarray) -> cm.Model:
    """The context-mixing model of a training corpus, one text column, in which each byte is ``spelled`` so often.

    The byte code, the bit counts and the mixing weights all come from every text.
    """
    code = cm.Code.of(spelled)

    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for chunk in _chunks(batch.column(0)):
            cm.count(cm.joined(chunk)[0], code, counts)

    counts = array_sum(texts, count, (len(cm.ORDERS), 2 * cm.SLOTS), np.int32)
    left = texts.sparkSession.sparkContext.broadcast(cm.without_one(counts))

    def meet(batch: pa.RecordBatch, met: np.ndarray) -> None:
        for chunk in _chunks(batch.column(0)):
            cm.meet(cm.joined(chunk)[0], code, left.value, met)

    return cm.Model.of(code, counts, array_sum(texts, meet, (cm.MEETINGS,), np.int32))


def repeated(words: list[bytes | None], starts: np.ndarray) -> np.ndarray:
    """For each word the share it has in the words before it in its text; ``starts`` tells where each text begins."""
    sizes = np.diff(np.append(starts, len(words)))
    places, bits = np.arange(len(words)), len(words).bit_length()
    keys = np.fromiter(map(hash, words), np.int64, len(words)) + np.repeat(np.arange(len(starts)) * 0x9E3779B97F4A7C1, sizes)
    keys = np.sort(keys << bits | places)  # equal words of a text side by side, in order
    new = np.append(True, np.diff(keys >> bits) != 0)
    times = np.empty(len(words))
    times[keys & (1 << bits) - 1] = places - np.maximum.accumulate(np.where(new, places, 0))
    return times / np.maximum(places - np.repeat(starts, sizes), 1)


def blend(spelled: np.ndarray, own: np.ndarray, counted: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of words predicted in three ways, and what a count can still add.

    ``spelled`` has log10 probabilities; ``own`` and ``counted`` have probabilities, 0
    for words not seen. Each text begins at one of ``starts``. A prediction's share is
    how well it has done so far in the text. If a word turns out to have probability
    ``p`` by its count, ``log10(1 + 10 ** more * p)`` is to be added, ``more`` being the
    second result.
    """
    sizes = np.diff(np.append(starts, len(spelled)))
    chances = np.stack([10.0 ** np.maximum(spelled, -290), own, counted])
    done = np.zeros((3, len(spelled) + 1))
    np.cumsum(chances / chances.sum(axis=0), axis=1, out=done[:, 1:])
    shares = BEGIN[:, None] + np.maximum(done[:, :-1] - np.repeat(done[:, starts], sizes, axis=1), 0)
    shares /= shares.sum(axis=0)
    known = (shares * chances).sum(axis=0)
    return np.log10(known) + np.minimum(spelled + 290, 0), np.log10(shares[2]) - np.log10(known)


class _Counts:
    """Log10 of one more than the count of each word that every worker has; ``None`` stands for a text without words."""

    def __init__(self, words: np.ndarray, n: np.ndarray) -> None:
        self.hashed = dict(zip(words.tolist(), np.log10(n + 1.0).tolist()))
        self.known: dict[bytes | None, float] = {None: 0.0}

    def find(self, words: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """The logarithm of each word, 0 if its count isn't here, and the places and keys of those words."""
        logs = np.fromiter(map(self.known.get, words, repeat(np.nan)), np.float64, len(words))
        places, keys = [], []
        for i in np.flatnonzero(np.isnan(logs)).tolist():
            key = _key(words[i])
            value = self.hashed.get(key)
            if value is None:
                places.append(i)
                keys.append(key)
                logs[i] = 0
            else:
                logs[i] = self.known[words[i]] = value
        return logs, np.array(places, np.int64), keys


def _key(word: bytes) -> int:
    key = xxhash.xxh64_intdigest(word) | 1
    return key - (1 << 64) if key >> 63 else key


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` after learning from those not ``held_out``.

    Texts are taken as lower-case (A-Z) words one space apart, then one end.

    - ``n_tokens``: words and the end; ``n_known``: those the training texts have
    - ``train_tokens``: tokens of all training texts
    - ``base_score``: log10 probability by single-word counts with one added to each
    - ``score``: log10 probability of the text by the context-mixing model, blended with word counts of the
      training texts and of the text so far
    - ``bits_per_byte``: the model's code length over the text's bytes

    A null text counts as empty. Without training texts the models know nothing
    and every text still has a score.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    train_texts = rows.where("not held_out").select("text")
    counts, spelled = word_counts(train_texts)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where((F.col("n") * FREQUENT >= total) | (F.col("word") == 0))
    common = frequent.toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["word"].to_numpy(), common["n"].to_numpy(), train(train_texts, spelled)))
    ends = common["n"].to_numpy()[common["word"].to_numpy() == 0].sum()
    spoken, ending = max(total - ends, 1), ends / max(total, 1)
    state: dict = {}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, model = shared.value
        if not state:
            state["known"] = _Counts(words, n)
        known, row = state["known"], TaskContext.get().partitionId() << 40
        end_log = known.hashed.get(0, 0.0)
        for batch in batches:
            at = 0
            for chunk in _chunks(batch.column(1)):
                sizes = np.array([len(text) for text in chunk])
                flat = [word for text in chunk for word in text or (None,)]  # None: a text without words
                starts = np.cumsum(np.maximum(sizes, 1)) - np.maximum(sizes, 1)
                logs, places, keys = known.find(flat)
                # after each word the text ends or goes on; before the first it goes on, or is empty
                follows = np.full(len(flat), 1 - ending)
                follows[starts + np.maximum(sizes, 1) - 1] = ending
                follows[starts[sizes > 0]] *= 1 - ending
                counted = (10.0 ** logs - 1) / spoken
                counted[starts[sizes == 0]] = 1
                spelled, more = blend(model.log10_words(chunk), repeated(flat, starts) * follows, counted * follows, starts)
                lists = np.searchsorted(places, np.append(starts, len(flat)))
                odds = more[places] + np.log10(np.maximum(follows[places], 1e-300) / spoken)
                found = pa.StructArray.from_arrays([pa.array(keys, pa.int64()),
                                                    pa.array(odds, pa.float32())], ["word", "more"])
                part = batch.slice(at, len(chunk))
                at += len(chunk)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(np.arange(row, row + len(chunk))), pa.array(sizes + 1),
                     pa.array(sizes - np.diff(lists) + (0 in known.hashed)), pa.array(np.add.reduceat(logs, starts) + end_log),
                     pa.array([sum(map(len, text)) + len(text) for text in chunk], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(lists, pa.int32()), found), pa.array(np.add.reduceat(spelled, starts))],
                    ["doc_id", "held_out", "row", "n_tokens", "n_known", "log_sum", "n_bytes", "rare", "score"])
                row += len(chunk)

    marked = stored(rows.mapInArrow(work, "doc_id long, held_out boolean, row long, n_tokens long, n_known long, log_sum double,"
                                          " n_bytes long, rare array<struct<word: long, more: float>>, score double"), "lm_scores")
    rare = (marked.select("row", F.inline("rare")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("log_more"),
                                F.sum(F.log10(1 + F.pow(F.lit(10.0), "more") * F.col("n"))).alias("score_more")))
    base = F.col("log_sum") + F.coalesce("log_more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + kinds + 1))
    blended = F.col("score") + F.coalesce("score_more", F.lit(0.0))
    return marked.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), blended.alias("score"),
        (-blended / float(np.log10(2)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
