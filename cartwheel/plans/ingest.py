"""Jobs that turn raw events into messages and landing files, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import new_run_folder, prepare
from cartwheel.sources import inbox, messages, topic
from cartwheel.sources.tables import bus_messages, raw_events
from cartwheel.sources.topic_folder import publish_to_folder


def event_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event as a keyed message: user id bytes and a JSON object of the nine fields."""
    prepare(spark)
    return messages.encode_events(raw_events(spark, data_dir))


def bus_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages whose value is not a JSON object of event fields."""
    prepare(spark)
    return messages.message_rejects(bus_messages(spark, data_dir))


def inbox_file_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw events as JSON-lines files of at most 1,000 lines, then read the folder back."""
    prepare(spark)
    folder = new_run_folder(spark, "inbox")
    inbox.write_jsonl(raw_events(spark, data_dir), folder)
    return inbox.read_jsonl(spark, folder)


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw events and publish them to a topic folder."""
    prepare(spark)
    folder = new_run_folder(spark, "topic")
    publish_to_folder(messages.encode_events(raw_events(spark, data_dir)), folder)
    return topic.read_folder(spark, folder)
