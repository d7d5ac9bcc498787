"""Consistency checks of a rebuilt star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import is_type
from cartwheel.plans.gold import refresh_star
from cartwheel.plans.silver import stored_clean
from cartwheel.schema import PURCHASE
from cartwheel.sources.lake import Lakehouse

CHECK_TYPE = "decimal(38,2)"


def star_invariants(lake: Lakehouse, clean: DataFrame) -> DataFrame:
    """Five checks: money, funnel purchases, buyers and both dimension keys agree with silver.

    Each side is a lazy scalar aggregate; the five rows are one small union.
    """
    def scalar(df: DataFrame, expr: F.Column) -> F.Column:
        return F.coalesce(df.select(expr.cast(CHECK_TYPE)).scalar(), F.lit(0).cast(CHECK_TYPE))

    count = F.count(F.lit(1))
    dim_user = lake.read("dim_user")
    checks = [
        ("gmv_equals_monetary",
         scalar(lake.read("fact_daily_performance"), F.sum("total_gmv")),
         scalar(lake.read("fact_rfm_segmentation"), F.sum("monetary"))),
        ("funnel_purchases",
         scalar(lake.read("fact_user_funnel"), F.sum("total_purchases")),
         scalar(clean.filter(is_type(PURCHASE)), count)),
        ("rfm_users_are_buyers",
         scalar(lake.read("fact_rfm_segmentation"), count),
         scalar(dim_user.filter(F.col("first_purchase_date").isNotNull()), count)),
        ("dim_product_keys",
         scalar(lake.read("dim_product"), count),
         scalar(clean, F.count_distinct("product_id"))),
        ("dim_user_keys",
         scalar(dim_user, count),
         scalar(clean.select("user_id").distinct(), count)),
    ]
    spark = clean.sparkSession
    rows = None
    for name, left, right in checks:
        row = spark.range(1).select(
            F.lit(name).alias("check_name"), left.alias("left_value"), right.alias("right_value")
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows.withColumn("passed", F.col("left_value") == F.col("right_value"))


def gold_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, then check it against the clean table."""
    lake, clean = Lakehouse.lasting(spark, data_dir), stored_clean(spark, data_dir)
    refresh_star(lake, clean)
    return star_invariants(lake, clean)
