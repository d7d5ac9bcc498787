"""Who is likely to buy next, learned from what shoppers did a month earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import date_key, is_type
from cartwheel.schema import CART, PURCHASE, VIEW
from cartwheel.session import cut_lineage

HORIZON_DAYS = 30
# Older behaviour only counts through the last days of a kind, so that a short history compares with a long one.
RECENT_DAYS = 21
KINDS = {"view": VIEW, "cart": CART, "purchase": PURCHASE}


def shopper_features(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """user_id and ``features`` of everyone seen up to ``as_of``, from the events up to that date alone.

    Events are counted per day first, so a busy shopper's rows are combined before they are moved.
    """
    known = clean.select("user_id", "event_type", "price", date_key("event_time").alias("day")).filter(F.col("day") <= F.lit(as_of))
    days = known.groupBy("user_id", "day").agg(
        *(F.count_if(is_type(kind)).alias(name) for name, kind in KINDS.items()),
        F.sum(F.when(is_type(PURCHASE), F.col("price"))).cast("double").alias("spent"))
    ago = F.date_diff(F.lit(as_of), "day")
    recent = lambda value: F.sum(F.when(ago < RECENT_DAYS, value).otherwise(0))
    sums = [F.log1p(recent(F.col(name))).alias(f"{name}s") for name in KINDS]
    active = [F.log1p(recent(F.when(F.col(name) > 0, 1).otherwise(0))).alias(f"{name}_days") for name in KINDS]
    last = [F.log1p(F.coalesce(F.min(F.when(F.col(name) > 0, ago)), F.lit(365))).alias(f"{name}_ago") for name in KINDS]
    spent = F.log1p(recent(F.coalesce("spent", F.lit(0.0)))).alias("spending")
    features = days.groupBy("user_id").agg(*sums, *active, *last, spent)
    return VectorAssembler(inputCols=features.columns[1:], outputCol="features").transform(features).select("user_id", "features")


def likely_next_buyers(clean: DataFrame) -> DataFrame:
    """as_of, user_id and score: how likely each shopper is to buy in the 30 days after ``as_of``.

    ``as_of`` lies 30 days before the latest event. A logistic regression learns from
    the 30 days before it who bought, given what was known when they began, and so
    never sees a later event. Without both buyers and others to learn from, shoppers all score 0.5.
    """
    latest = clean.agg(F.max(date_key("event_time"))).first()[0]
    if latest is None:
        return clean.select(F.lit(None).cast("date").alias("as_of"), "user_id", F.lit(0.5).alias("score"))
    as_of = latest - dt.timedelta(days=HORIZON_DAYS)
    begin = as_of - dt.timedelta(days=HORIZON_DAYS)
    bought = clean.filter(is_type(PURCHASE) & date_key("event_time").between(F.date_add(F.lit(begin), 1), F.lit(as_of)))
    # Learning reads the examples many times.
    examples = cut_lineage(shopper_features(clean, begin).join(
        bought.select("user_id", F.lit(1.0).alias("label")).distinct(), "user_id", "left").fillna(0.0, ["label"]))
    shoppers = shopper_features(clean, as_of)
    score = F.lit(0.5)
    if examples.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01).fit(examples)
        shoppers, score = model.transform(shoppers), vector_to_array("probability")[1]
    return shoppers.select(F.lit(as_of).alias("as_of"), "user_id", score.alias("score"))
