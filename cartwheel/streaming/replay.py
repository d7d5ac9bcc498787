"""Replaying CSV export files into the event topic, file by file, resumable."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources import csv_files
from cartwheel.sources.messages import encode_events
from cartwheel.streaming.runner import run_until_caught_up


def replay_csv(
    spark: SparkSession,
    csv_dir: str,
    publish: Callable[[DataFrame, int], None],
    rejects_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Publish one keyed JSON message per valid CSV row of files not published before.

    The file stream's checkpoint records which files are done, so a rerun
    resumes after the last published file. Bad lines go to the rejects folder
    and do not stop the file. ``publish`` takes each micro-batch's messages and its
    number: a ``KafkaSink`` or a ``FolderSink``, or any function like them.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(csv_dir).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = csv_files.data_lines(csv_files.number_lines(batch)).persist()
        try:
            publish(encode_events(csv_files.events_from_lines(numbered)), batch_id)
            csv_files.rejects_from_lines(numbered).write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")
        finally:
            numbered.unpersist()

    run_until_caught_up(
        stream.writeStream.foreachBatch(publish_batch).option("checkpointLocation", f"{checkpoint_dir}/replay")
    )
