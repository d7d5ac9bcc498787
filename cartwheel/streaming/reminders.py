"""Cart reminders kept up to date by a stream over the clean table.

    <root>/events/batch=N/bucket=B   cart, purchase and removal events of micro-batch N
    <root>/clock/batch=N             latest event time of the micro-batch
    <root>/reminders/batch=N         all reminders of the users that the micro-batch touched

An event may come late and change reminders of any day, so a touched user's
reminders are worked out again from all of the user's events. Events lie in buckets of users,
and a micro-batch reads only the buckets of its own users. Each folder is
replaced whole if its micro-batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import is_type
from cartwheel.operators.baskets import REMOVAL
from cartwheel.operators.reminders import cart_reminders
from cartwheel.schema import CART, PURCHASE
from cartwheel.session import make_folder
from cartwheel.streaming.runner import run_until_caught_up

USER_BUCKETS = 32
EVENTS = "user_id STRING, product_id STRING, event_time TIMESTAMP, event_type STRING, price DECIMAL(18,2), batch BIGINT, bucket INT"
REMINDERS = "user_id STRING, remind_at TIMESTAMP, product_id STRING, price DECIMAL(18,2), batch BIGINT"


def follow(clean: DataFrame, root: str, checkpoint_dir: str) -> None:
    """Bring the reminders under ``root`` up to date with the stream of clean rows, then stop."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch={batch_id}"
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")
        events = batch.filter(is_type(CART) | is_type(PURCHASE) | is_type(REMOVAL)).select(
            "user_id", "product_id", "event_time", "event_type", "price", bucket.alias("bucket"))
        events.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/events/{part}")
        batch.agg(F.max("event_time").alias("latest")).write.mode("overwrite").parquet(f"{root}/clock/{part}")
        stored = spark.read.schema(EVENTS).parquet(f"{root}/events")
        touched = stored.filter(F.col("batch") == batch_id).select("bucket", "user_id").distinct()
        history = stored.filter(F.col("batch") <= batch_id).join(touched, ["bucket", "user_id"], "left_semi")
        # A touched user without reminders gets an empty one, which takes the place of earlier ones.
        touched.select("user_id").join(cart_reminders(history), "user_id", "left").write.mode("overwrite").parquet(f"{root}/reminders/{part}")

    for name in ("clock", "reminders"):
        make_folder(clean.sparkSession, f"{root}/{name}")
    run_until_caught_up(clean.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir))


def due(spark: SparkSession, root: str) -> DataFrame:
    """The reminders whose time has come by the latest event."""
    log = spark.read.schema(REMINDERS).parquet(f"{root}/reminders")
    newest = log.groupBy("user_id").agg(F.max("batch").alias("batch"))
    now = spark.read.schema("latest TIMESTAMP").parquet(f"{root}/clock").select(F.max("latest")).scalar()
    return log.join(newest, ["user_id", "batch"], "left_semi").filter(F.col("remind_at") <= now).select(
        "user_id", "remind_at", "product_id", "price")
