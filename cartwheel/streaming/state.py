"""State store settings for the stateful streaming jobs.

Streamed dedup keeps every key it has seen, and the monitors keep one row per
(window, type, user) or (date, brand, category). Spark's default state store
holds all of that in executor JVM memory; RocksDB, bundled with Spark, keeps it
on local disk with a bounded memory footprint, and changelog checkpointing
uploads only the changes of each micro-batch to the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose a non-default provider.

    A query keeps the provider recorded in its checkpoint, so this only
    affects queries started from a fresh checkpoint.
    """
    current = spark.conf.get(PROVIDER_KEY, None)
    if current is None or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
        spark.conf.set(CHANGELOG_KEY, "true")

