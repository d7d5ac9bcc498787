"""The whole warehouse on lasting tables: each run takes only the export files that came since the last one.

    python -m cartwheel warehouse.load_exports /data/exports --checkpoint-dir hdfs:///shared
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import audit, marts
from cartwheel.plans.gold import refresh_star
from cartwheel.plans.reports import print_report
from cartwheel.plans.silver import CLEAN_TABLE
from cartwheel.schema import CLEAN_SCHEMA, RAW_SCHEMA
from cartwheel.session import make_folder, prepare
from cartwheel.sources import topic
from cartwheel.sources.lake import Lakehouse
from cartwheel.sources.topic_folder import FolderSink
from cartwheel.streaming import bronze, lists, replay, silver

RAW_TABLE = "bronze_events"


def load_exports(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Take the folder's new CSV export files through topic, landing files, raw and clean table to the star schema.

    Tables and progress belong to the folder and last from run to run. A run
    without new files leaves every table as it is. The six gold tables are replaced from
    the stored clean table, to which only new raw rows add: earlier ones are not
    cleaned again, nor withdrawn. Returns table_name and row_count of all tables.
    """
    prepare(spark)
    lake = Lakehouse.lasting(spark, csv_dir)
    state = lambda name: f"{lake.root}/_progress/{name}"
    inbox_dir, topic_dir = f"{lake.root}/inbox", make_folder(spark, f"{lake.root}/topic")
    raw_dir, clean_dir = make_folder(spark, lake.path(RAW_TABLE)), make_folder(spark, lake.path(CLEAN_TABLE))

    replay.replay_csv(spark, csv_dir, FolderSink(topic_dir), f"{lake.root}/csv_rejects", state("replay"), max_files_per_trigger=None)
    bronze.land_topic(topic.folder_stream(spark, topic_dir), inbox_dir, f"{lake.root}/message_rejects", state("landing"))
    bronze.ingest_inbox(spark, inbox_dir, raw_dir, state("inbox"))
    listed = lists.follow(silver.raw_stream(spark, raw_dir), f"{lake.root}/lists", state("lists"))
    new_rows = silver.refresh_silver(spark, raw_dir, clean_dir, state("clean"), listed)

    if new_rows or not lake.exists(marts.GOLD_TABLES[-1]):
        raw, clean = lake.register(RAW_TABLE, raw_dir, RAW_SCHEMA), lake.register(CLEAN_TABLE, clean_dir, CLEAN_SCHEMA)
        refresh_star(lake, clean)
        print_report(audit.monthly_reconciliation(raw, clean))
    return lake.row_counts([RAW_TABLE, CLEAN_TABLE, *marts.GOLD_TABLES])


def customer_segments(spark: SparkSession, csv_dir: str, cycle: int) -> DataFrame:
    """fact_rfm_segmentation as ``load_exports`` left it, marked with the number of the load cycle."""
    return Lakehouse.lasting(spark, csv_dir).read("fact_rfm_segmentation").select(F.lit(cycle).alias("cycle"), "*")
