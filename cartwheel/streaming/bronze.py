"""Incremental loads into the append-only raw table.

Three entry routes, each exactly-once through a checkpoint:

* the event topic (Kafka or a topic folder): decode, append, quarantine rejects;
* JSON-lines landing files: read under the fixed nine-string schema;
* monthly CSV export files: bind fields by position, quarantine bad lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schema import RAW_FIELDS
from cartwheel.sources import csv_files, inbox
from cartwheel.sources.messages import decode_messages, is_accepted, message_rejects
from cartwheel.streaming.runner import run_all, run_until_caught_up


def ingest_topic(messages: DataFrame, bronze_dir: str, rejects_dir: str, checkpoint_dir: str) -> None:
    """Append decoded events of a topic stream to the raw table and rejects beside it.

    Two queries over the same stream, each with its own checkpoint: the raw
    table and the rejects are both exactly-once, and a bad message never
    blocks later ones.
    """
    events = decode_messages(messages)
    rejects = message_rejects(messages)
    run_all(
        [
            (events.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/bronze"), bronze_dir),
            (rejects.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/rejects"), rejects_dir),
        ]
    )


def land_topic(
    messages: DataFrame,
    inbox_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    max_lines: int = inbox.MAX_LINES_PER_FILE,
) -> None:
    """Drain a topic stream into JSON-lines landing files of at most ``max_lines`` lines.

    Each accepted message value is written as one line, its values unchanged, into
    the folder of its topic. Files of such folders are opened for their first line,
    so none is ever empty. The file sink names files uniquely and records a batch's
    files as committed only after they have all landed; progress on the topic is
    committed after that, so a stop before it lands them again.
    """
    # Line breaks in a JSON text are white space between its parts, never part of a value.
    text = F.translate(F.col("msg_value").cast("string"), "\r\n", "  ").alias("value")
    accepted = messages.filter(is_accepted(F.col("msg_value"))).select(text, "topic")
    rejects = message_rejects(messages)
    run_all(
        [
            (
                accepted.writeStream.format("text").partitionBy("topic")
                .option("maxRecordsPerFile", max_lines)
                .option("checkpointLocation", f"{checkpoint_dir}/landing"),
                inbox_dir,
            ),
            (rejects.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/rejects"), rejects_dir),
        ]
    )


def ingest_inbox(
    spark: SparkSession,
    inbox_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 250,
) -> None:
    """Load every waiting landing file into the raw table unchanged, then stop."""
    events = inbox.stream_jsonl(spark, inbox_dir, max_files_per_trigger).select(*RAW_FIELDS)
    run_until_caught_up(
        events.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/inbox"), bronze_dir
    )


def ingest_csv(
    spark: SparkSession,
    csv_dir: str,
    bronze_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 10,
) -> None:
    """Load CSV export files not loaded before into the raw table, quarantining bad lines.

    The file stream hands each micro-batch its new files, at most
    ``max_files_per_trigger`` at a time; lines are numbered and bound as in a
    batch scan. Each batch writes into folders named by its batch id, replaced
    whole on a retry, so a replayed batch never doubles rows.
    """
    lines = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        lines = lines.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = lines.load(csv_dir).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = csv_files.data_lines(csv_files.number_lines(batch)).persist()
        try:
            events = csv_files.events_from_lines(numbered)
            bad = csv_files.rejects_from_lines(numbered)
            events.write.mode("overwrite").parquet(f"{bronze_dir}/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")
        finally:
            numbered.unpersist()

    run_until_caught_up(
        stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{checkpoint_dir}/csv")
    )


def read_loaded_csv(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The raw rows loaded by ``ingest_csv`` (all batches)."""
    return spark.read.parquet(bronze_dir).select(*RAW_FIELDS)


def read_csv_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return spark.read.schema(csv_files.REJECT_SCHEMA).parquet(rejects_dir).select(*csv_files.REJECT_SCHEMA.names)
