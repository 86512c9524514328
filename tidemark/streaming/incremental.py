"""Structured Streaming forms of the incremental loads.

Every query runs with ``trigger(availableNow=True)``: it processes what has
arrived, in bounded micro-batches, and stops. Progress lives in the
checkpoint folder, so a restart after a stop or a lost executor resumes
where the last committed batch ended: no file is read twice, none is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dedup import first_per_key
from tidemark.operators.joins import match_rows
from tidemark.operators.relations import compare_relations
from tidemark.plans.entities import invoice_settlement
from tidemark.sources import versions
from tidemark.sources.sinks import merge_rows, replace_rows, stored_rows


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream over the Parquet files landing in ``source_dir``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def incremental_stream(source: DataFrame, transform: Callable[[DataFrame], DataFrame],
                       target_dir: str, checkpoint: str) -> DataFrame:
    """Apply ``transform`` to files of the stream ``source`` not seen before; append to ``target_dir``.

    Unlike a cursor-based append it keeps late and repeated rows. Returns the
    target as read back once the stream has stopped.
    """
    spark = source.sparkSession
    out_schema = transform(source).schema
    query = (transform(source).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).option("path", target_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(out_schema).parquet(target_dir)


def streaming_invoice_settlement(spark: SparkSession, invoices: DataFrame, payments_stream: DataFrame,
                                 target_dir: str, checkpoint: str) -> DataFrame:
    """Keep a settlement table current after each micro-batch of payments that arrive as a stream.

    The only state is a stored table of the earliest payment per invoice. A
    micro-batch is merged into it, and then the settlement rows of the invoices that
    the batch pays are read, settled anew and replaced, so the work follows the batch
    and not the tables.
    Repeating a batch changes nothing, and an earlier payment that arrives late
    replaces the one stored. Before the stream starts, invoices that are new or
    changed since the last run are settled with the payments known so far.
    """
    base = target_dir.rstrip("/")
    earliest, settlement = f"{base}/earliest_payments", f"{base}/invoice_settlement"

    def first_payments(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return first_per_key(stored.unionByName(incoming), "invoice_ref", "paid_on", "payment_id")

    def settle(rows: DataFrame, payments: DataFrame | None) -> None:
        known = payments if payments is not None else spark.createDataFrame([], payments_stream.schema)
        replace_rows(invoice_settlement(rows, known), settlement, "invoice_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        paid = batch.where("invoice_ref is not null").persist()
        merge_rows(paid, earliest, "invoice_ref", first_payments)
        ids = paid.select("invoice_ref").distinct().persist()
        settle(stored_rows(ids, settlement, "invoice_id", nulls=False).select(invoices.columns),
               stored_rows(ids, earliest, "invoice_ref", nulls=False))
        ids.unpersist()
        paid.unpersist()
        for path in (earliest, settlement):
            versions.remove_superseded(spark, path, keep=2)

    before, new = versions.latest(spark, settlement), invoices
    if before:
        both = compare_relations(invoices, versions.read(spark, before), summarize=False)
        new = match_rows(invoices, both.where("not in_a or not in_b"), "invoice_id")
    settle(new, versions.read_table(spark, earliest) if versions.latest(spark, earliest) else None)
    query = (payments_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return versions.read_table(spark, settlement)


def daily_counts_stream(spark: SparkSession, events_stream: DataFrame, time_col: str, group_col: str,
                        target_dir: str, checkpoint: str, count_col: str = "incidents") -> DataFrame:
    """Maintain per-day, per-group row counts from a stream in a table kept current.

    The stream aggregate emits changed (day, group) totals per micro-batch;
    they replace their rows in the counts table, bucket by bucket. Late rows
    still count: no watermark drops them, and state is one row per day and group.
    """
    counts = (events_stream.groupBy(F.col(time_col).cast("date").alias("day"), F.col(group_col))
              .agg(F.count(F.lit(1)).alias(count_col)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch, target_dir, ["day", group_col])

    query = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(apply).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return (versions.read_table(spark, target_dir) if versions.latest(spark, target_dir)
            else spark.createDataFrame([], counts.schema))
