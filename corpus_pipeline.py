"""Turn raw documents into training files, one operator of ``tidemark.llm`` per stage.

Each stage takes ``(spark, docs, folder)`` with what the stage before it kept.
All but the last return the columns of ``docs``. ``folder`` also holds the tables
``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, mixing, simhash, token_files, toxicity
from tidemark.llm.storage import stored
from tidemark.session import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from ``labels``, scores at 0.7 or more."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out(F.col("doc_id"), 3, 1))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels), threshold=0.7)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by SimHash fingerprints within 2 bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``, also paraphrased."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, decontamination.fit(docs, items))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and kinds of text get their target weights."""
    return mixing.mix(docs, mixing.kind_of_text(F.col("text")))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids and masks; returns where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_files(token_files.write_token_files(docs, run_dir(spark, "tokens"), tokenizer))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
