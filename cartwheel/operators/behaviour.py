"""Shopper behaviour reports over the clean event table.

All are grouped aggregates planned as partial plus final hash aggregates;
windows appear only over already-aggregated per-date or per-group tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import date_key, is_type, month_year, safe_ratio
from cartwheel.schema import CART, MONEY_TYPE, PURCHASE, VIEW


def _purchase_value() -> F.Column:
    return F.coalesce(F.sum(F.when(is_type(PURCHASE), F.col("price"))), F.lit(0)).cast(MONEY_TYPE)


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Distinct users, buyers and non-NULL sessions per UTC date."""
    return clean.groupBy(date_key("event_time").alias("date_key")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(is_type(PURCHASE), F.col("user_id"))).alias("buyers"),
        F.count_distinct("user_session").alias("sessions"),
    )


def product_conversion_rates(clean: DataFrame) -> DataFrame:
    """Views, carts, purchases, buyers, revenue and view-to-purchase rate per product."""
    per_product = clean.groupBy("product_id").agg(
        F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(CART)).alias("carts"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        F.count_distinct(F.when(is_type(PURCHASE), F.col("user_id"))).alias("buyers"),
        _purchase_value().alias("gmv"),
    )
    return per_product.withColumn("view_to_purchase", safe_ratio("purchases", "views"))


def session_summary(clean: DataFrame) -> DataFrame:
    """One row per non-NULL session: user, span, event counts by type and purchase value."""
    sessions = clean.filter(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(CART)).alias("carts"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        _purchase_value().alias("purchase_value"),
    )
    duration = (F.unix_seconds("last_event") - F.unix_seconds("first_event")).alias("duration_seconds")
    return sessions.select(
        "user_session", "user_id", "n_users", "first_event", "last_event", duration,
        "events", "views", "carts", "purchases", "purchase_value",
    )


def cart_abandonment_daily(clean: DataFrame) -> DataFrame:
    """Per date of a cart session's first event: cart sessions, abandoned ones, their cart value and rate."""
    per_session = clean.filter(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min("event_time").alias("_start"),
        F.count_if(is_type(CART)).alias("_carts"),
        F.count_if(is_type(PURCHASE)).alias("_purchases"),
        F.sum(F.when(is_type(CART), F.col("price"))).alias("_cart_value"),
    )
    abandoned = F.col("_purchases") == 0
    daily = per_session.filter(F.col("_carts") > 0).groupBy(date_key("_start").alias("date_key")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(abandoned).alias("abandoned_sessions"),
        F.coalesce(F.sum(F.when(abandoned, F.col("_cart_value"))), F.lit(0)).cast(MONEY_TYPE).alias("abandoned_value"),
    )
    return daily.withColumn("abandonment_rate", safe_ratio("abandoned_sessions", "cart_sessions"))


def orders(clean: DataFrame) -> DataFrame:
    """One row per order (a non-NULL session with purchases): user_session and its value."""
    return (
        clean.filter(is_type(PURCHASE) & F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(F.sum("price").cast(MONEY_TYPE).alias("value"))
    )


def order_value_histogram(clean: DataFrame, width: int = 5) -> DataFrame:
    """Orders per value bucket of ``width`` with shares and cumulative shares.

    The bucket table has one row per non-empty bucket, so the ordered window
    for the cumulative share runs over a small, already aggregated frame.
    """
    floor = (F.floor(F.col("value") / F.lit(width)) * F.lit(width)).cast(MONEY_TYPE)
    buckets = orders(clean).groupBy(floor.alias("bucket_floor")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast(MONEY_TYPE).alias("order_value_sum"),
    )
    everything = Window.partitionBy()
    upto = Window.orderBy("bucket_floor").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("orders").over(everything)
    return buckets.select(
        "bucket_floor",
        "orders",
        "order_value_sum",
        (F.col("orders") / total).alias("share"),
        (F.sum("orders").over(upto) / total).alias("cumulative_share"),
    )


def hourly_traffic_profile(clean: DataFrame) -> DataFrame:
    """Events and distinct users by weekday (1 = Sunday), UTC hour and exact event type."""
    return clean.groupBy(
        F.dayofweek("event_time").alias("day_of_week"),
        F.hour("event_time").alias("hour_of_day"),
        "event_type",
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def daily_gmv_running_total(clean: DataFrame) -> DataFrame:
    """Daily purchase value with month-to-date and trailing seven-calendar-day totals.

    Windows run over the per-date totals (one row per date), not over events.
    """
    daily = clean.filter(is_type(PURCHASE)).groupBy(date_key("event_time").alias("date_key")).agg(
        F.sum("price").cast(MONEY_TYPE).alias("day_gmv")
    )
    day_no = F.unix_date("date_key")
    month = Window.partitionBy(F.trunc("date_key", "month")).orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    week = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "date_key",
        "day_gmv",
        F.sum("day_gmv").over(month).cast(MONEY_TYPE).alias("month_to_date_gmv"),
        F.sum("day_gmv").over(week).cast(MONEY_TYPE).alias("trailing_7d_gmv"),
    )


def brand_rank_by_category(clean: DataFrame) -> DataFrame:
    """Brands ranked by purchase value within each main category, with their share of it.

    The window runs over one row per (category, brand), not over events.
    """
    per_brand = clean.filter(is_type(PURCHASE)).groupBy("main_category", "brand").agg(
        F.sum("price").cast(MONEY_TYPE).alias("gmv"),
        F.count_distinct("user_session").alias("orders"),
    )
    by_value = Window.partitionBy("main_category").orderBy(F.col("gmv").desc())
    category = Window.partitionBy("main_category")
    return per_brand.select(
        "main_category",
        "brand",
        "gmv",
        "orders",
        F.rank().over(by_value).cast("int").alias("brand_rank"),
        safe_ratio("gmv", F.sum("gmv").over(category)).alias("gmv_share"),
    )


def top_products_by_gmv(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by purchase value in each main category, ties at the cut included.

    product_rank = 1 + products of the category with strictly larger value, so
    every product tied at the cut is kept. The window runs over one row per
    (category, product), not over events.
    """
    per_product = clean.filter(is_type(PURCHASE)).groupBy("main_category", "product_id").agg(
        F.sum("price").cast(MONEY_TYPE).alias("gmv"),
        F.count(F.lit(1)).alias("purchases"),
    )
    by_value = Window.partitionBy("main_category").orderBy(F.col("gmv").desc())
    ranked = per_product.withColumn("product_rank", F.rank().over(by_value).cast("int"))
    return ranked.filter(F.col("product_rank") <= top)


def category_tree(clean: DataFrame) -> DataFrame:
    """Products, events, purchases and purchase value per (main, sub) category node."""
    return clean.groupBy("main_category", "sub_category").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        _purchase_value().alias("gmv"),
    )


def user_purchase_cohorts(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers per first-purchase cohort and month offset, with cohort size and retention.

    ``users`` is the user dimension: a buyer's cohort is the month of their
    first purchase date. Purchases are reduced to distinct (user, month) pairs
    before the cohort is attached, and cohort sizes come from the dimension.
    """
    cohorts = users.filter(F.col("first_purchase_date").isNotNull()).select(
        "user_id", F.trunc("first_purchase_date", "month").alias("_cohort")
    )
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (
        clean.filter(is_type(PURCHASE))
        .select("user_id", F.trunc(date_key("event_time"), "month").alias("_m"))
        .distinct()
    )
    active = months.join(cohorts, "user_id").groupBy("_cohort", "_m").agg(F.count(F.lit(1)).alias("buyers"))
    return active.join(sizes, "_cohort").select(
        month_year("_cohort").alias("cohort_month"),
        F.months_between("_m", "_cohort").cast("int").alias("month_offset"),
        "buyers",
        "cohort_size",
        safe_ratio("buyers", "cohort_size").alias("retention"),
    )
