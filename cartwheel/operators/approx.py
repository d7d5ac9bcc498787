"""Approximate aggregates for cheap dashboards at scale, with stated error bounds.

Sketches (theta sketches for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged map-side, so only small fixed-size states are
shuffled, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import date_key, is_type
from cartwheel.schema import PURCHASE, VIEW

# Theta sketches keep 2^13 hashes: exact counts below that, about 1.1% standard error above.
SKETCH_LOG_SIZE = 13
# Quantile summaries with rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(value: Column) -> Column:
    # Values are hashed first, because the sketch passes over empty strings.
    sketch = F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_LOG_SIZE)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def approx_daily_active_users(clean: DataFrame) -> DataFrame:
    """Estimated distinct users, buyers and sessions per date, in one pass; small counts are exact."""
    return clean.groupBy(date_key("event_time").alias("date_key")).agg(
        _approx_distinct(F.col("user_id")).alias("active_users"),
        _approx_distinct(F.when(is_type(PURCHASE), F.col("user_id"))).alias("buyers"),
        _approx_distinct(F.col("user_session")).alias("sessions"),
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows and approximate 50th, 90th and 99th percentile price per main category.

    Each returned value is an observed price whose rank is within n/accuracy of the target.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("main_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "main_category",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_session_length_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sessions, approximate session length quantiles and the exact longest session, over raw rows."""
    lengths = raw.filter(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.count(F.lit(1)).alias("length")
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99, 0.999], accuracy)
    return lengths.agg(
        F.count(F.lit(1)).alias("sessions"),
        q.alias("_q"),
        F.max("length").alias("max_length"),
    ).select(
        "sessions",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])],
        "max_length",
    )


def approx_top_products(clean: DataFrame, share: float = 0.01, slack: float = 0.05) -> DataFrame:
    """Products with at least ``share`` of all clean views.

    Per-product view counts are combined map-side by partial aggregation, so
    the shuffle carries one small row per product and partition; the counts
    are then exact, which meets any count-error bound. Products between
    (1 - slack) * share and share are kept too, the tolerated band.
    """
    views = clean.filter(is_type(VIEW))
    total = views.select(F.count(F.lit(1))).scalar()
    per_product = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    return per_product.filter(F.col("views") >= total * F.lit(share * (1 - slack)))
