"""Document fingerprints as bottom-k sketches of shingle hashes, in DataFrame functions only.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's
word shingles. Sketches of parts merge into the sketch of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(text: Column, k: int = 128, shingle_words: int = 5) -> Column:
    """Sketch of a text's lower-cased word shingles.

    A text with fewer words than a shingle is one shingle; one without words has
    an empty sketch.
    """
    words = F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    shingles = _let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - shingle_words, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(shingle_words))))))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def merge(a: Column, b: Column, k: int = 128) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 for two empty sketches."""
    return _let(merge(a, b, k), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)))


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def text_form(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next_text(docs: DataFrame, rows_per_group: int = 1024) -> tuple[DataFrame, Window]:
    """``(doc_id, text, last)`` and a window in which the next row holds the next document.

    The order is by ``doc_id``, then text, and the first document follows the
    last. Ids are cut into ranges of about ``rows_per_group`` documents, and the first
    document of each range is also sent, marked ``last``, to the range before it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * rows_per_group // max(rows, 1))
    docs = docs.withColumn("range", F.coalesce(F.floor((F.col("doc_id") - (low or 0)) / width), F.lit(-1)))
    by_range = Window.orderBy("range")  # one row per range
    everything = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = docs.groupBy("range").agg(F.min("doc_id").alias("first_id")).select(
        F.col("range").alias("own"), "first_id",
        F.coalesce(F.lag("range").over(by_range), F.max("range").over(everything)).alias("before"))
    heads = (docs.join(first, (F.col("range") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy("before", "doc_id").agg(F.min("text").alias("text"))
             .select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("last")))
    rows = docs.withColumn("last", F.lit(False)).unionByName(heads)
    return rows, Window.partitionBy("range").orderBy("last", "doc_id", "text")


def fingerprint_edits(docs: DataFrame, k: int = 128) -> DataFrame:
    """Fingerprint every text of ``docs(doc_id, text)``, and the text as an edit leaves it.

    The edit replaces the last half of a text's characters by as many from the
    start of the next document (or by all it has). Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, the resemblance
    ``near_edited`` of a document to its edited text and ``near_next`` to the next
    document, and ``n_shingles``, the estimated number of distinct shingles. A
    null text counts as empty; a lone document follows itself.
    """
    rows, order = with_next_text(docs)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half))
    rows = (rows.withColumn("n_chars", F.length("text")).withColumn("next_text", F.lead("text").over(order))
            .select("range", "last", "doc_id", "text", "n_chars", edited.alias("edited"))
            .select("range", "last", "doc_id", "text", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    sketch(F.col("text"), k).alias("own"), sketch(F.col("edited"), k).alias("changed"))
            .withColumn("following", F.lead("own").over(order)).where("not last"))
    return rows.select(
        "doc_id", F.col("n_chars").cast("long"), "edited_sha256", text_form(F.col("own")).alias("fingerprint"),
        text_form(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed"), k).alias("near_edited"),
        resemblance(F.col("own"), F.col("following"), k).alias("near_next"),
        distinct_shingles(F.col("own"), k).alias("n_shingles"))
