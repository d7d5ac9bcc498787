"""Report and measure jobs over the clean table and the star schema.

Each job reads the stored clean table, which is rebuilt when the raw table's
files have changed, and returns a lazy DataFrame; Catalyst prunes the scan to the
columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import approx, audit, baskets, behaviour, buyers, history, marts, measures
from cartwheel.plans.silver import stored_clean
from cartwheel.session import cut_lineage, prepare
from cartwheel.sources.tables import arrivals, raw_events


# Measures over the star schema.


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value per brand: summed GMV over summed orders of the daily fact."""
    return measures.average_order_value(marts.fact_daily_performance(stored_clean(spark, data_dir)))


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV, orders and AOV by main category > brand > month with subtotals and grand total."""
    return measures.sales_drilldown(marts.fact_daily_performance(stored_clean(spark, data_dir)))


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend GMV and orders per main category, filtering the daily fact through dim_date."""
    clean = stored_clean(spark, data_dir)
    return measures.star_slice(marts.fact_daily_performance(clean), marts.dim_date(clean))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-shop funnel totals, distinct orders and conversion rates."""
    clean = stored_clean(spark, data_dir)
    return measures.funnel_conversion(marts.fact_user_funnel(clean), clean)


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per customer segment against the whole shop."""
    clean = stored_clean(spark, data_dir)
    return measures.segment_conversion(marts.fact_user_funnel(clean), marts.fact_rfm_segmentation(clean))


# Behaviour reports.


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, buyers and sessions per day."""
    return behaviour.daily_active_users(stored_clean(spark, data_dir))


def product_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases, buyers, revenue and view-to-purchase rate per product."""
    return behaviour.product_conversion_rates(stored_clean(spark, data_dir))


def cart_abandonment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cart sessions that never purchased, and their cart value."""
    return behaviour.cart_abandonment_daily(stored_clean(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per shopping session."""
    return behaviour.session_summary(stored_clean(spark, data_dir))


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per 5-unit value bucket with cumulative shares."""
    return behaviour.order_value_histogram(stored_clean(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users by weekday, hour and event type."""
    return behaviour.hourly_traffic_profile(stored_clean(spark, data_dir))


def daily_gmv_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily GMV with month-to-date and trailing seven-day totals."""
    return behaviour.daily_gmv_running_total(stored_clean(spark, data_dir))


def brand_rank_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands ranked by purchase value within each main category."""
    return behaviour.brand_rank_by_category(stored_clean(spark, data_dir))


def top_products_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by value per main category, ties at the cut included."""
    return behaviour.top_products_by_gmv(stored_clean(spark, data_dir))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-level category tree with products, events and purchase value per node."""
    return behaviour.category_tree(stored_clean(spark, data_dir))


def user_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many buy again in later months."""
    clean = stored_clean(spark, data_dir)
    return behaviour.user_purchase_cohorts(clean, marts.dim_user(clean))


# Baskets.


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two products bought in one order, with confidence and lift."""
    return baskets.products_bought_together(stored_clean(spark, data_dir))


def cart_item_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main category, how many carted products were bought, removed or left open, across sessions."""
    return baskets.cart_item_outcomes(stored_clean(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each shopper, learned from views and carts."""
    return baskets.product_recommendations(stored_clean(spark, data_dir))


def likely_next_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with a score for buying within the next 30 days, as a call list."""
    return buyers.likely_next_buyers(stored_clean(spark, data_dir))


# Histories.


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price validity intervals per product."""
    return history.product_price_history(stored_clean(spark, data_dir))


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing product dimension with validity intervals."""
    return history.dim_product_history(stored_clean(spark, data_dir))


def order_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive orders of repeat buyers."""
    return history.order_interval_stats(stored_clean(spark, data_dir))


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments as they stood at each month end."""
    return history.rfm_monthly_snapshots(stored_clean(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users moving between segments from one month end to the next."""
    clean = stored_clean(spark, data_dir)
    return history.segment_migration(history.rfm_monthly_snapshots(clean), history.month_ends(clean))


# Audits of the raw table.


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, empties, invalid and distinct values per month and raw column."""
    prepare(spark)
    return audit.bronze_quality_profile(raw_events(spark, data_dir))


def brand_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw brand spelling with its cleaned brand and row count."""
    prepare(spark)
    return audit.brand_alias_map(raw_events(spark, data_dir))


def redelivery_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, valid raw rows that collapse into an already counted clean row."""
    prepare(spark)
    return audit.redelivery_duplicates(raw_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, arriving events older than what was already loaded."""
    prepare(spark)
    initial = raw_events(spark, data_dir).select(F.lit(0).alias("run_no"), "*")
    return audit.late_arrivals(initial.unionByName(arrivals(spark, data_dir)))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly raw against clean row counts, printed and returned.

    The report is computed once into a written table (one row per month);
    printing and the returned frame both read it, sorted by month, NULL first.
    """
    raw = raw_events(spark, data_dir)
    stored = cut_lineage(audit.monthly_reconciliation(raw, stored_clean(spark, data_dir)))
    report = stored.orderBy(F.col("month_year").asc_nulls_first())
    print_report(report)
    return report


def print_report(report: DataFrame) -> None:
    """Print every row of a small report (one row per month), not just the first 20."""
    rows = report.collect()
    header = report.columns
    print(" | ".join(header))
    for r in rows:
        print(" | ".join("NULL" if v is None else str(v) for v in r))


# Approximate aggregates.


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily distinct users, buyers and sessions (within 5%, exact when small)."""
    return approx.approx_daily_active_users(stored_clean(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price median, p90 and p99 per main category."""
    return approx.approx_price_quantiles(stored_clean(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of raw events per session."""
    prepare(spark)
    return approx.approx_session_length_quantiles(raw_events(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of clean views."""
    return approx.approx_top_products(stored_clean(spark, data_dir))
