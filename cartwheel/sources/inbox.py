"""JSON-lines landing files: bounded-size writes and reads under the fixed raw schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schema import RAW_FIELDS, RAW_SCHEMA

MAX_LINES_PER_FILE = 1000


def write_jsonl(events: DataFrame, folder: str, max_rows: int = MAX_LINES_PER_FILE) -> None:
    """Append events as JSON-lines files of at most ``max_rows`` lines into ``folder``.

    Spark names every file with the write job's unique id and never writes a
    file for an empty task; an empty input writes nothing at all.
    """
    if events.isEmpty():
        return
    events.select(*RAW_FIELDS).write.mode("append").option("maxRecordsPerFile", max_rows).json(folder)


def read_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files under the nine-string schema, with each row's file_name."""
    df = spark.read.schema(RAW_SCHEMA).json(folder)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *RAW_FIELDS)


def stream_jsonl(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing files as a stream under the nine-string schema; other keys are ignored."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)
