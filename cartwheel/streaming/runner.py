"""Running a streaming query until it has caught up."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def shuffle_partitions(spark: SparkSession | None, partitions: int | None):
    """Start queries inside this block with ``partitions`` shuffle partitions.

    A streaming query copies the session settings when it starts, so the
    previous value is restored once the queries have been started.
    """
    if spark is None or partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_until_caught_up(
    writer: DataStreamWriter, path: str | None = None, spark: SparkSession | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger, wait for it to finish, re-raise its error."""
    with shuffle_partitions(spark, partitions):
        query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_all(writers: list[tuple[DataStreamWriter, str | None]]) -> None:
    """Start several queries together and wait for all of them."""
    queries = [w.trigger(availableNow=True).start(p) if p else w.trigger(availableNow=True).start() for w, p in writers]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
