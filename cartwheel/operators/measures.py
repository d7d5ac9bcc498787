"""Dashboard measures over the gold tables.

Every ratio is a ratio of sums and is NULL when its denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import is_type, month_year, safe_ratio
from cartwheel.schema import MONEY_TYPE, PURCHASE


def average_order_value(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """sum(total_gmv) / sum(total_orders) of the daily fact at any grain (default: brand).

    A session that buys in several fact rows counts as an order in each, so
    this published measure can understate value per distinct order.
    """
    by = by or ["brand"]
    sums = daily.groupBy(*by).agg(
        F.sum("total_gmv").cast(MONEY_TYPE).alias("total_gmv"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
    )
    return sums.select(*by, "total_gmv", "total_orders", safe_ratio("total_gmv", "total_orders").alias("aov"))


def sales_drilldown(daily: DataFrame) -> DataFrame:
    """GMV, orders and AOV over main_category > brand > month, with subtotals and a grand total.

    A single ``rollup``; level counts the rolled-up columns (0 to 3).
    """
    with_month = daily.withColumn("month_year", month_year("date_key"))
    rolled = with_month.rollup("main_category", "brand", "month_year").agg(
        F.sum("total_gmv").cast(MONEY_TYPE).alias("gmv"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        (F.grouping("main_category") + F.grouping("brand") + F.grouping("month_year")).cast("int").alias("level"),
    )
    return rolled.select(
        "main_category", "brand", "month_year", "level", "gmv", "orders", safe_ratio("gmv", "orders").alias("aov")
    )


def star_slice(daily: DataFrame, dim_date: DataFrame, predicate: F.Column | None = None) -> DataFrame:
    """Filter the daily fact through the date dimension, then total GMV and orders per main category.

    The date dimension holds one row per calendar day, a size bounded by the
    calendar, so broadcasting it into a semi join is safe at any data volume.
    """
    predicate = F.col("is_weekend") if predicate is None else predicate
    days = F.broadcast(dim_date.filter(predicate).select("date_key"))
    kept = daily.join(days, "date_key", "left_semi")
    return kept.groupBy("main_category").agg(
        F.sum("total_gmv").cast(MONEY_TYPE).alias("gmv"),
        F.sum("total_orders").cast("bigint").alias("orders"),
    )


def funnel_conversion(funnel: DataFrame, clean: DataFrame) -> DataFrame:
    """Whole-shop funnel totals, distinct orders, and cart and order conversion rates (one row)."""
    orders = clean.filter(is_type(PURCHASE)).select(F.count_distinct("user_session")).scalar()
    totals = funnel.agg(
        F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(F.sum("total_add_to_carts"), F.lit(0)).cast("bigint").alias("total_carts"),
        F.coalesce(F.sum("total_purchases"), F.lit(0)).cast("bigint").alias("total_purchases"),
    )
    return totals.select(
        "total_views",
        "total_carts",
        "total_purchases",
        orders.alias("total_orders"),
        safe_ratio("total_carts", "total_views").alias("cart_rate"),
        safe_ratio(orders, "total_carts").alias("order_rate"),
    )


def segment_conversion(funnel: DataFrame, rfm: DataFrame, segment_col: str = "Customer_Segment") -> DataFrame:
    """Conversion per customer segment and for all users, with lift over the whole shop.

    Funnel rows are first summed per user (one row per user), then matched to
    the user's segment; ``rollup`` adds the 'All' row in the same pass.
    """
    per_user = funnel.groupBy("user_id").agg(
        F.sum("total_views").alias("views"),
        F.sum("total_add_to_carts").alias("carts"),
        F.sum("total_purchases").alias("purchases"),
    )
    seg = rfm.select("user_id", F.col(segment_col).alias("segment"))
    labelled = per_user.join(seg, "user_id", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("No purchase"))
    )
    rolled = labelled.rollup("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("views").cast("bigint").alias("views"),
        F.sum("carts").cast("bigint").alias("carts"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.grouping("segment").alias("_all"),
    )
    rates = rolled.select(
        F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col("segment")).alias("segment"),
        "users",
        "views",
        "carts",
        "purchases",
        safe_ratio("purchases", "carts").alias("purchase_to_cart"),
        safe_ratio("purchases", "views").alias("purchase_to_view"),
        "_all",
    )
    # One row per segment plus 'All': a window over this handful of rows is free.
    overall = F.max(F.when(F.col("_all") == 1, F.col("purchase_to_cart"))).over(Window.partitionBy())
    return rates.select(
        "segment", "users", "views", "carts", "purchases", "purchase_to_cart", "purchase_to_view",
        F.try_divide(F.col("purchase_to_cart"), overall).alias("lift"),
    )
