"""A changelog sink for streaming aggregates in update mode.

Each micro-batch of an update-mode aggregate carries the new value of every
key it touched. The sink writes that batch into its own folder, replaced
whole if the batch is retried, so the log is exactly-once. The current table
is the row with the highest batch id per key, a distributed max_by that never
gathers a key's history in one place beyond its own versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def current(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Latest version of every key in the changelog."""
    log = spark.read.parquet(folder)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
