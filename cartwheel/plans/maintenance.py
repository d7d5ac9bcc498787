"""Table maintenance and modelling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import marts
from cartwheel.operators.clusters import rfm_kmeans
from cartwheel.plans.silver import stored_clean
from cartwheel.schema import RAW_SCHEMA
from cartwheel.session import new_run_folder, prepare
from cartwheel.sources.append_table import TARGET_FILE_BYTES, AppendTable
from cartwheel.sources.tables import arrivals, raw_events
from cartwheel.streaming.runner import run_until_caught_up

# Files the landing step writes hold at most this many rows each.
LANDED_ROWS_PER_FILE = 1000


def rfm_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing users clustered on recency, frequency and monetary value with k-means."""
    return rfm_kmeans(marts.rfm_scores(stored_clean(spark, data_dir)))


def _deliver(table: AppendTable, seen: str, after_compaction: bool) -> None:
    """Run the table's stream reader until it has caught up; it goes on where its last run ended."""
    rows = table.stream().withColumn("after_compaction", F.lit(after_compaction))
    run_until_caught_up(rows.writeStream.format("parquet").option("checkpointLocation", f"{seen}-checkpoint"), seen)


def bronze_compaction(spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Land the raw rows as many small files, then compact the raw table into few large ones.

    A stream reader is run before and after the compaction with the same
    checkpoint; the second run must find nothing new.
    """
    prepare(spark)
    table = AppendTable(spark, new_run_folder(spark, "compaction"), RAW_SCHEMA)
    for rows in (raw_events(spark, data_dir), arrivals(spark, data_dir)):
        table.append(rows, max_rows_per_file=LANDED_ROWS_PER_FILE)
    seen = f"{table.root}/seen"
    _deliver(table, seen, False)
    table.compact(target_file_bytes)
    _deliver(table, seen, True)
    if not spark.read.parquet(seen).filter("after_compaction").isEmpty():
        raise RuntimeError("a stream reader saw compacted rows as new input")
    return table.read()


def bronze_compaction_stream_reader(spark: SparkSession, data_dir: str, last_run_before: int = 3) -> DataFrame:
    """What one stream over the raw table delivers when the table is compacted between two of its runs."""
    prepare(spark)
    table = AppendTable(spark, new_run_folder(spark, "compacted-stream"), RAW_SCHEMA)
    later = arrivals(spark, data_dir)
    table.append(raw_events(spark, data_dir))
    table.append(later.filter(F.col("run_no") <= last_run_before))
    seen = f"{table.root}/seen"
    _deliver(table, seen, False)
    table.compact()
    table.append(later.filter(F.col("run_no") > last_run_before))
    _deliver(table, seen, True)
    return spark.read.schema(T.StructType([*RAW_SCHEMA, T.StructField("after_compaction", T.BooleanType())])).parquet(seen)
