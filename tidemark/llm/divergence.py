"""How differently the sources of a language use its words.

Every source gives each common term a smoothed frequency that depends only on how
often the term occurs there, its count level. Two sources are compared by their
joint table: for each pair of levels, the number of terms that have the one level
in the first source and the other in the second. One-hot columns for every
(source, level), multiplied by their transpose, yield the joint tables of all
pairs at once, and each table is then priced with the difference of the two
levels' frequencies. The products are cut into blocks of terms and of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Terms and sources of a block of the product, about; one-hot columns multiplied at a time, at most.
TERMS, SOURCES, COLUMNS = 2048, 32, 1024
#: Distinct terms that a task holds before it sends on their counts.
HELD = 400_000
#: Bytes of a text as terms see them: plain letters in lower case, all other ASCII as spaces.
_LETTERS = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def _terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters, plain capitals in lower case."""
    return text.translate(_LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents with it.

    A null language, source or text counts as empty text. Each language and source
    that occurs also has a row with a null term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = 0, defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                n, docs = found[lang, source]
                held, words = held - len(n), _terms(text)
                n.update(words)
                docs.update(set(words))
                held += len(n)
                if held > HELD:
                    yield from rows(found)
                    held = 0
                    found.clear()
        yield from rows(found)

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(n) + 1), pa.repeat(source, len(n) + 1), pa.array([None, *n], pa.binary()).cast(pa.string()),
                 pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text"))
    return (docs.select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text"))
            .mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def frequency(n: Column | str, total: Column | str, vocabulary: Column | str) -> Column:
    """``1 + floor(10^9 * (n + 5) / (total + 5 * vocabulary))``, exact at any size."""
    n, total, vocabulary = (F.col(c) if isinstance(c, str) else c for c in (n, total, vocabulary))

    def share(kind: str) -> Column:
        return F.call_function("div", (n.cast(kind) + 5) * F.lit(10**9).cast(kind), total.cast(kind) + vocabulary.cast(kind) * 5)

    # whole numbers are many times faster than decimals, and hold all but the largest counts
    small = (n < 9 * 10**9) & (total < 10**18) & (vocabulary < 10**17)
    return F.lit(1) + F.when(small, share("long")).otherwise(share("decimal(20,0)"))


def _one_hot(counts: np.ndarray, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns for every (source, level) in ``counts[term, source]``, the price of each, and where sources start."""
    found = [np.unique(column, return_index=True, return_inverse=True) for column in counts.T]
    starts = np.cumsum([0, *(len(levels) for levels, _, _ in found)])
    columns = np.zeros((len(counts), starts[-1]), np.float32)
    for start, (_, _, level) in zip(starts, found):
        columns[np.arange(len(counts)), start + level] = 1
    return columns, np.concatenate([prices[first, i] for i, (_, first, _) in enumerate(found)]), starts[:-1]


def block_differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sum over terms of the absolute price difference of each source of ``a`` to each of ``b``.

    Both sides are ``(counts, prices)``, arrays of terms by sources whose price
    depends only on source and count. Terms are taken in runs that keep the number
    of columns bounded; a product counts at most ``TERMS``-odd terms, which 32-bit
    floating-point numbers hold exactly.
    """
    widest = max(sum(len(np.unique(column)) for column in side[0].T) for side in (a, b))
    if widest > COLUMNS and len(a[0]) > 1:
        half = len(a[0]) // 2
        return (block_differences(*((n[:half], p[:half]) for n, p in (a, b)))
                + block_differences(*((n[half:], p[half:]) for n, p in (a, b))))
    (x, price_x, from_x), (y, price_y, from_y) = _one_hot(*a), _one_hot(*b)
    joint = (x.T @ y).astype(np.int64)
    joint *= np.abs(price_x[:, None] - price_y)
    return np.add.reduceat(np.add.reduceat(joint, from_x, axis=0), from_y, axis=1)


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences between the sources of two tiles over one block of terms."""
    sides: dict[int, list] = {}
    for batch in batches:
        lang, expected = batch["lang"][0], {batch["first"][0].as_py(), batch["second"][0].as_py()}
        for row in zip(*(batch[c] for c in ("tile", "source", "terms", "p0", "place", "n", "p"))):
            tile, source, terms, p0 = (v.as_py() for v in row[:4])
            counts, prices = np.zeros(terms, np.int64), np.full(terms, p0)
            if row[4].is_valid:
                place = np.asarray(row[4].values)
                counts[place], prices[place] = np.asarray(row[5].values), np.asarray(row[6].values)
            sides.setdefault(tile, []).append((source, counts, prices))
    if set(sides) != expected:  # the other tile has no sources
        return
    a, b = sides[min(sides)], sides[max(sides)]
    totals = block_differences(*((np.stack([n for _, n, _ in side], 1), np.stack([p for _, _, p in side], 1)) for side in (a, b)))
    rows = [(s, t, v) for (s, _, _), line in zip(a, totals.tolist()) for (t, _, _), v in zip(b, line) if s != t]
    if len(sides) > 1:
        rows += [(t, s, v) for s, t, v in rows]
    if rows:
        source, item, value = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(rows)), pa.array(source), pa.array(item), pa.array(value, pa.int64())],
                                         ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Rank, for each source of a language, the other sources by difference and its own overused terms.

    ``docs`` needs ``lang``, ``source`` and ``text``; nulls count as empty text.
    Each language keeps the terms that at least ``min_docs`` of its documents hold.
    Rows of part ``pair`` sum the absolute difference in :func:`frequency` to source
    ``item`` over all kept terms; without any, it is 0. Rows of part ``term`` give
    the ``top_terms`` terms that the source uses most above its language. Returns
    ``lang, source, part, item, value, rank``. No documents give no rows.
    """
    counts = stored(term_counts(docs), "term_counts")
    by_term = (counts.where("term is not null").groupBy("lang", "term")
               .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"))
    langs = by_term.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    block = Window.partitionBy("lang", "block")
    kept = stored(by_term.join(langs, "lang")
                  .withColumn("block", F.pmod(F.xxhash64("term"), F.ceil(F.col("vocabulary") / TERMS)))
                  .repartition("lang", "block")  # else a language's terms all stay in one task
                  .withColumn("place", (F.row_number().over(block.orderBy(F.desc("lang_n"), "term")) - 1))
                  .withColumn("terms", F.count("*").over(block).cast("int")), "kept_terms")
    used = counts.join(kept, ["lang", "term"])
    langs = langs.join(counts.where("term is null").groupBy("lang").agg(F.count("*").alias("sources")), "lang", "right")
    groups = stored(counts.where("term is null").select("lang", "source")
                    .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang").fillna(0, ["total", "vocabulary"])
                    .withColumn("tiles", F.ceil(F.col("sources") / SOURCES))
                    .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int"))
                    .select("lang", "source", "total", "vocabulary", "tiles", "tile"), "source_totals")
    priced = used.join(groups.select("lang", "source", "total"), ["lang", "source"]).withColumn("p", frequency("n", "total", "vocabulary"))

    over = priced.select("lang", "source", F.col("term").alias("item"),
                         (F.col("p") - frequency("lang_n", "lang_total", "vocabulary")).alias("value")).where("value > 0")
    strips = priced.groupBy("lang", "source", "block").agg(F.collect_list(F.struct("place", "n", "p")).alias("used"))
    tiles = (groups.join(kept.select("lang", "block", "terms").distinct(), "lang").join(strips, ["lang", "source", "block"], "left")
             .withColumn("p0", frequency(F.lit(0), "total", "vocabulary"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("tiles") - 1).cast("int"))))
             .select("lang", "block", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
                     "tile", "source", "terms", "p0", "used.place", "used.n", "used.p"))
    pairs = (tiles.groupBy("lang", "block", "first", "second")
             .applyInArrow(_tile, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    bare = groups.where("vocabulary = 0").select("lang", "source")
    pairs = pairs.union(bare.join(bare.select("lang", F.col("source").alias("item")), "lang").where("source != item")
                        .select("lang", "source", "item", F.lit(0).cast("long")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(over, "term").where(F.col("rank") <= top_terms))
