"""Each operator applied to the whole tables of a corpus folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (centroids, decontamination, divergence, html_text, line_dedup, lm_scoring, mixing, packing,
                          simhash, sketches, token_files, toxicity, warc)
from tidemark.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_links(spark: SparkSession, folder: str) -> DataFrame:
    """Copies and near-copies of every distinct line of the documents."""
    return line_dedup.near_lines(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    archives = warc.write_archives(table(spark, folder, "pages"), run_dir(spark, "warc"))
    return warc.read_archives(archives)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(table(spark, folder, "pages"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and list the documents read back from them."""
    shards = token_files.write_token_files(table(spark, folder, "documents"), run_dir(spark, "tokens"),
                                           os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(shards)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return sketches.fingerprint_edits(table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """The model learned from the labels outside the held-out third of the ids."""
    labels = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id"), 3, 1))
    return toxicity.fit(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the held-out third marked."""
    scores = toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", "predicted")


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    return lm_scoring.score(table(spark, folder, "documents"), toxicity.held_out(F.col("doc_id"), 7, 2))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document for the target mixture, and whether it is drawn."""
    drawn = mixing.sampled(table(spark, folder, "documents"), mixing.kind_of_text(F.col("text")))
    return drawn.select("doc.doc_id", "doc.source", "doc.lang", "topic", "probability", "selected")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document."""
    docs = table(spark, folder, "documents")
    return decontamination.contaminated(docs, decontamination.fit(docs, table(spark, folder, "benchmark")))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty exact clusters of all 64-dimensional embeddings."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"), dims=64, clusters=40, rounds=5, seed=2)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their use of its words."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens and list the pieces in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.piece_digests(packing.pack(table(spark, folder, "documents"), tokenizer))
