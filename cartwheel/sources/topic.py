"""The event topic: a Kafka topic, or a folder of Parquet message batches with the same columns.

Messages carry msg_key, msg_value, topic, topic_partition, msg_offset and
publish_time, the columns Spark's Kafka source yields (renamed). Jobs read
the topic as a stream from its earliest offset, so the broker and a folder of
archived topic batches are interchangeable inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
    ]
)

DEFAULT_TOPIC = "shop_events_topic"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("publish_time"),
    )


def kafka_source_options(brokers: str, topic: str = DEFAULT_TOPIC, max_offsets_per_trigger: int | None = None) -> dict:
    """Options of the Kafka source: subscribe from the earliest offset, fail rather than skip lost data."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_stream(
    spark: SparkSession, brokers: str, topic: str = DEFAULT_TOPIC, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """The topic from its earliest offset via Spark's Kafka source (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka").options(**kafka_source_options(brokers, topic, max_offsets_per_trigger))
    return _from_kafka(reader.load())


def folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived topic batches in ``folder`` as a stream; each file is read once, oldest first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Everything published to a topic folder so far, as a batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder).select(*MESSAGE_SCHEMA.names)


def kafka_sink_options(brokers: str, topic: str = DEFAULT_TOPIC, batch_bytes: int = 500 * 1024) -> dict:
    """Options of the Kafka sink: target topic and the producer's bounded batch size."""
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.batch.size": str(batch_bytes),
        "kafka.linger.ms": "5",
    }


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """msg_key/msg_value renamed to the key/value columns the Kafka sink writes."""
    return messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC, batch_bytes: int = 500 * 1024) -> None:
    """Publish msg_key/msg_value rows to Kafka in producer batches of at most ``batch_bytes``."""
    to_kafka_rows(messages).write.format("kafka").options(**kafka_sink_options(brokers, topic, batch_bytes)).save()


@dataclass(frozen=True)
class KafkaSink:
    """Publishes the message batches of a stream to a Kafka topic; a repeated batch is delivered again."""

    brokers: str
    topic: str = DEFAULT_TOPIC
    batch_bytes: int = 500 * 1024

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        publish_to_kafka(messages, self.brokers, self.topic, self.batch_bytes)
