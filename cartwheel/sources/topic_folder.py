"""Publishing messages into a topic folder, the file-based stand-in for the broker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.topic import DEFAULT_TOPIC, read_folder

TOPIC_PARTITIONS = 3


def next_offset(spark: SparkSession, folder: str) -> int:
    """The first offset after all messages in a topic folder; 0 if the folder does not exist yet."""
    try:
        last = read_folder(spark, folder).agg(F.max("msg_offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def publish_to_folder(
    messages: DataFrame,
    folder: str,
    topic: str = DEFAULT_TOPIC,
    partitions: int = TOPIC_PARTITIONS,
    mode: str = "append",
    first_offset: int | None = None,
) -> None:
    """Append keyed messages to a topic folder, one file per writing task.

    A message's partition is a hash of its key, as a keyed producer picks it;
    offsets start at ``first_offset``, or after those already in the folder, and
    increase in write order within each writing task. One publisher at a time
    may write to a topic. ``mode="overwrite"`` replaces the folder, for idempotent retries.
    """
    if messages.isEmpty():
        return
    if first_offset is None:
        first_offset = next_offset(messages.sparkSession, folder)
    out = messages.select(
        "msg_key",
        "msg_value",
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("msg_key"), F.lit(partitions)).cast("int").alias("topic_partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("msg_offset"),
        F.current_timestamp().alias("publish_time"),
    )
    out.write.mode(mode).parquet(folder)


@dataclass(frozen=True)
class FolderSink:
    """Publishes the message batches of a stream to a topic folder, each into a folder of its own.

    A repeated batch replaces what it wrote before, so each message is delivered once.
    """

    folder: str
    topic: str = DEFAULT_TOPIC

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        first = 0
        # Offsets go on after the last batch that had messages; older ones are not read.
        for earlier in reversed(range(batch_id)):
            if first := next_offset(messages.sparkSession, f"{self.folder}/batch={earlier}"):
                break
        publish_to_folder(messages, f"{self.folder}/batch={batch_id}", self.topic, mode="overwrite", first_offset=first)
