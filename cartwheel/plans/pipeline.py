"""One entry point for the whole pipeline: topic to raw table, clean table, star schema, report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import audit, marts
from cartwheel.plans.reports import print_report
from cartwheel.schema import CLEAN_COLUMNS, RAW_SCHEMA
from cartwheel.session import prepare
from cartwheel.sources.lake import Lakehouse
from cartwheel.streaming import bronze, lists, silver


def full_refresh(spark: SparkSession, topic_stream: Callable[[], DataFrame], root: str) -> DataFrame:
    """Run every layer in order under ``root`` and return table_name, row_count.

    Streams and their checkpoints live under ``root``, so calling it again
    with no new messages loads nothing new and gives the same counts.
    """
    prepare(spark)
    bronze_dir, rejects_dir, silver_dir = f"{root}/bronze", f"{root}/bronze_rejects", f"{root}/silver"
    bronze.ingest_topic(topic_stream(), bronze_dir, rejects_dir, f"{root}/checkpoints/topic")
    raw = spark.read.schema(RAW_SCHEMA).parquet(bronze_dir)
    snapshot = lists.follow(silver.raw_stream(spark, bronze_dir), f"{root}/lists", f"{root}/checkpoints/lists")
    silver.refresh_silver(spark, bronze_dir, silver_dir, f"{root}/checkpoints/silver", snapshot)
    clean = silver.read_silver(spark, silver_dir).select(*CLEAN_COLUMNS)
    lake = Lakehouse(spark, f"{root}/gold")
    for name, frame in marts.gold_tables(clean).items():
        lake.overwrite(frame, name)
    print_report(audit.monthly_reconciliation(raw, clean))
    counts = [
        raw.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("bronze").alias("table_name"), "row_count"),
        spark.read.parquet(rejects_dir).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("bronze_rejects").alias("table_name"), "row_count"
        ),
        clean.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("silver").alias("table_name"), "row_count"),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.unionByName(lake.row_counts(marts.GOLD_TABLES))
