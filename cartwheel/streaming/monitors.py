"""Live monitors fed by the clean table as a stream, and run-by-run abuse alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import date_key, is_type
from cartwheel.schema import CLEAN_SCHEMA, MONEY_TYPE, PURCHASE
from cartwheel.streaming import changelog
from cartwheel.streaming.lists import ListSnapshot
from cartwheel.streaming.runner import run_until_caught_up
from cartwheel.streaming.state import use_disk_backed_state


def clean_table_stream(spark: SparkSession, silver_dir: str, extra_columns: dict | None = None) -> DataFrame:
    """The clean table as a stream of newly committed rows (plus any extra stored columns)."""
    extra = [T.StructField(name, dtype, True) for name, dtype in (extra_columns or {}).items()]
    schema = T.StructType(list(CLEAN_SCHEMA.fields) + extra)
    return spark.readStream.schema(schema).parquet(silver_dir).select(*schema.names)


def hourly_counts(clean: DataFrame, changes_dir: str, checkpoint_dir: str, partitions: int | None = None) -> None:
    """Per tumbling UTC hour, event type and user: events so far, as an update-mode changelog.

    Keeping the user in the state key makes the distinct-user count exact:
    the hourly table is the number of (hour, type, user) keys and the sum of
    their events. Streaming aggregates cannot count distinct values directly.
    """
    use_disk_backed_state(clean.sparkSession)
    per_user = clean.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type", "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    flat = per_user.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "user_id", "events"
    )
    spark = clean.sparkSession
    run_until_caught_up(
        flat.writeStream.outputMode("update")
        .foreachBatch(changelog.batch_writer(changes_dir))
        .option("checkpointLocation", checkpoint_dir),
        spark=spark,
        partitions=partitions,
    )


def hourly_table(spark: SparkSession, changes_dir: str) -> DataFrame:
    per_user = changelog.current(spark, changes_dir, ["window_start", "event_type", "user_id"])
    return per_user.groupBy("window_start", "event_type").agg(
        F.first("window_end").alias("window_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("users"),
    ).select("window_start", "window_end", "event_type", "events", "users")


def daily_gmv(clean: DataFrame, changes_dir: str, checkpoint_dir: str, partitions: int | None = None) -> None:
    """Running purchase value and purchase rows per date, brand and main category (update mode)."""
    use_disk_backed_state(clean.sparkSession)
    agg = (
        clean.filter(is_type(PURCHASE))
        .groupBy(date_key("event_time").alias("date_key"), "brand", "main_category")
        .agg(F.sum("price").cast(MONEY_TYPE).alias("gmv"), F.count(F.lit(1)).alias("purchase_rows"))
    )
    spark = clean.sparkSession
    run_until_caught_up(
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog.batch_writer(changes_dir))
        .option("checkpointLocation", checkpoint_dir),
        spark=spark,
        partitions=partitions,
    )


def daily_gmv_table(spark: SparkSession, changes_dir: str) -> DataFrame:
    return changelog.current(spark, changes_dir, ["date_key", "brand", "main_category"])


def new_alerts(snapshot: ListSnapshot, alerts: DataFrame | None, run: int) -> DataFrame:
    """Keys listed by this run's snapshot that no earlier run has alerted on."""
    listed = snapshot.bots.select(F.lit("bot").alias("kind"), F.col("user_id").alias("key_value")).unionByName(
        snapshot.spam.select(F.lit("spam").alias("kind"), F.col("user_session").alias("key_value"))
    )
    if alerts is not None:
        listed = listed.join(alerts.select("kind", "key_value"), ["kind", "key_value"], "left_anti")
    return listed.withColumn("first_run", F.lit(run))
