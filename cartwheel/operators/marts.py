"""Silver to gold: the star schema of three dimensions and three facts.

Every builder takes the clean event frame and returns a lazy DataFrame. All
grouping is exact and runs as partial plus final hash aggregates, so a hot
product or user is pre-combined on the map side before its shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.config import DEFAULT_RULES, Rules
from cartwheel.functions import date_key, is_type, rfm_segment
from cartwheel.schema import CART, MONEY_TYPE, PURCHASE, VIEW


def with_date_key(clean: DataFrame) -> DataFrame:
    """Adds date_key, the UTC calendar date of event_time."""
    return clean.withColumn("date_key", date_key("event_time"))


def purchases(clean: DataFrame) -> DataFrame:
    return clean.filter(is_type(PURCHASE))


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per product from its latest clean event.

    Latest means the greatest (event_time, brand, main_category, sub_category),
    NULL lowest, so a product that changed brand shows the newest one.
    """
    latest = F.max(F.struct("event_time", "brand", "main_category", "sub_category")).alias("_latest")
    return clean.groupBy("product_id").agg(latest).select(
        "product_id",
        F.col("_latest.main_category").alias("main_category"),
        F.col("_latest.sub_category").alias("sub_category"),
        F.col("_latest.brand").alias("brand"),
    )


def dim_user(clean: DataFrame) -> DataFrame:
    """Every clean user with the date of their first purchase, NULL for non-buyers.

    One aggregate instead of distinct users left-joined to first purchases.
    """
    return clean.groupBy("user_id").agg(
        F.min(F.when(is_type(PURCHASE), date_key("event_time"))).alias("first_purchase_date")
    )


def calendar(dates: DataFrame, column: str = "date_key") -> DataFrame:
    """Calendar parts of a date column; day_of_week runs from 1 (Sunday) to 7 (Saturday)."""
    d = F.col(column)
    return dates.select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Calendar rows for the dates that occur in clean events; gaps stay unfilled."""
    return calendar(clean.select(date_key("event_time").alias("date_key")).distinct())


def fact_daily_performance(clean: DataFrame) -> DataFrame:
    """Purchase value (GMV) and orders per date, brand and main category.

    Orders are distinct non-NULL sessions, so a session buying two brands is an
    order in each row and a purchase with NULL session adds value but no order.
    """
    return (
        purchases(clean)
        .groupBy(date_key("event_time").alias("date_key"), "brand", "main_category")
        .agg(
            F.sum("price").cast(MONEY_TYPE).alias("total_gmv"),
            F.count_distinct("user_session").alias("total_orders"),
        )
    )


def event_type_counts(df: DataFrame, keys: list[str | Column], names: dict[str, str]) -> DataFrame:
    """One count column per listed event type, zero when absent.

    Equal to a pivot over a fixed value list followed by fillna(0), but done in
    one aggregation round instead of two.
    """
    return df.groupBy(*keys).agg(*[F.count_if(is_type(t)).alias(n) for t, n in names.items()])


FUNNEL_COUNTS = {VIEW: "total_views", CART: "total_add_to_carts", PURCHASE: "total_purchases"}


def fact_user_funnel(clean: DataFrame) -> DataFrame:
    """Views, add-to-carts and purchases per date, product and user; step order is not checked."""
    return event_type_counts(
        clean, [date_key("event_time").alias("date_key"), "product_id", "user_id"], FUNNEL_COUNTS
    )


def anchor_date(clean: DataFrame) -> Column:
    """The latest clean date over all event types, as a lazy scalar subquery."""
    return clean.select(F.max(date_key("event_time"))).scalar()


def rfm_scores(clean: DataFrame, as_of: Column | _dt.date | None = None) -> DataFrame:
    """user_id, recency, frequency, monetary and calc_date of every purchasing user.

    calc_date is ``as_of`` when given, else the latest clean date. The anchor
    stays a lazy scalar subquery; nothing is collected to the driver.
    """
    anchor = anchor_date(clean) if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    base = (
        purchases(clean)
        .groupBy("user_id")
        .agg(
            F.max(date_key("event_time")).alias("_last"),
            F.count_distinct("user_session").alias("frequency"),
            F.sum("price").cast(MONEY_TYPE).alias("monetary"),
        )
    )
    return base.select(
        "user_id",
        F.datediff(anchor, F.col("_last")).alias("recency"),
        "frequency",
        "monetary",
        anchor.alias("calc_date"),
    )


def fact_rfm_segmentation(
    clean: DataFrame, as_of: Column | _dt.date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """RFM scores with the rule-based Customer_Segment; non-buyers are absent."""
    scores = rfm_scores(clean, as_of)
    return scores.select(
        "user_id",
        "recency",
        "frequency",
        "monetary",
        "calc_date",
        rfm_segment("recency", "frequency", "monetary", rules).alias("Customer_Segment"),
    )


# Gold table names in build order.
GOLD_TABLES = [
    "dim_product",
    "dim_user",
    "dim_date",
    "fact_daily_performance",
    "fact_user_funnel",
    "fact_rfm_segmentation",
]


def gold_tables(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """All six star-schema frames keyed by table name."""
    return {
        "dim_product": dim_product(clean),
        "dim_user": dim_user(clean),
        "dim_date": dim_date(clean),
        "fact_daily_performance": fact_daily_performance(clean),
        "fact_user_funnel": fact_user_funnel(clean),
        "fact_rfm_segmentation": fact_rfm_segmentation(clean, rules=rules),
    }
