"""Reminders of products left in the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import is_type
from cartwheel.operators.baskets import cart_outcomes
from cartwheel.schema import CART, PURCHASE

WAIT = "INTERVAL 24 HOURS"


def quiet_carts(clean: DataFrame) -> DataFrame:
    """user_id, carted_at and remind_at where a shopper neither carts nor buys anything for a day after a cart.

    A purchase in the same second counts as later. Only the rest of the day and the
    first event of the next one matter, so even a very busy user is spread over days.
    """
    seconds = clean.filter(is_type(CART) | is_type(PURCHASE)).groupBy("user_id", "event_time").agg(
        F.bool_or(is_type(CART)).alias("carted"), F.bool_or(is_type(PURCHASE)).alias("bought"))
    seconds = seconds.withColumn("day", F.to_date("event_time"))
    soon = F.lead("event_time").over(Window.partitionBy("user_id", "day").orderBy("event_time"))
    tomorrow = seconds.groupBy("user_id", F.date_sub("day", 1).alias("day")).agg(F.min("event_time").alias("tomorrow"))
    following = seconds.withColumn("soon", soon).filter("carted AND NOT bought").join(tomorrow, ["user_id", "day"], "left")
    coming = F.coalesce("soon", "tomorrow")
    return following.withColumn("remind_at", F.col("event_time") + F.expr(WAIT)).filter(coming.isNull() | (coming > F.col("remind_at"))).select(
        "user_id", F.col("event_time").alias("carted_at"), "remind_at")


def cart_reminders(clean: DataFrame) -> DataFrame:
    """user_id, remind_at, product_id and price of every product still in the cart a day after the last cart.

    A product is in the cart from its latest cart event until it is bought or
    removed, in whatever session. A user has at most one reminder a day, so the join with
    all carts of the user stays within carts times days.
    """
    carts = cart_outcomes(clean).select("user_id", "product_id", "event_time", "price", F.col("outcome.time").alias("ended"))
    left = carts.join(quiet_carts(clean), "user_id").filter(
        (F.col("event_time") <= F.col("carted_at")) & (F.col("ended").isNull() | (F.col("ended") > F.col("remind_at"))))
    latest = F.max(F.struct("event_time", "price")).alias("latest")
    return left.groupBy("user_id", "remind_at", "product_id").agg(latest).select("user_id", "remind_at", "product_id", "latest.price")
