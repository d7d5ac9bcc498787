"""Audits of the raw and clean tables: reconciliation, data quality and duplicate accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.config import DEFAULT_RULES, Rules
from cartwheel.functions import cast_price, month_year, normalize_brand, parse_event_time
from cartwheel.operators.abuse import abuse_filtered, bot_users, spam_sessions
from cartwheel.operators.cleaning import is_valid, typed_columns
from cartwheel.schema import DEDUP_KEYS, RAW_FIELDS


def monthly_counts(df: DataFrame, month: F.Column, name: str) -> DataFrame:
    """Rows per month_year; rows without a month form one NULL group."""
    return df.groupBy(month.alias("month_year")).agg(F.count(F.lit(1)).alias(name))


def monthly_reconciliation(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw against clean row counts per month, full outer matched, sorted by month (NULL first).

    rows_filtered_out covers everything cleaning removed: bots, spam, invalid
    rows and duplicates. A month missing on either side gives NULL.
    """
    bronze = monthly_counts(raw, month_year(parse_event_time("event_time")), "bronze_total_rows")
    silver = monthly_counts(clean, month_year("event_time"), "silver_total_rows")
    joined = bronze.join(silver, "month_year", "full")
    return joined.select(
        "month_year",
        "bronze_total_rows",
        "silver_total_rows",
        (F.col("bronze_total_rows") - F.col("silver_total_rows")).alias("rows_filtered_out"),
    ).orderBy(F.col("month_year").asc_nulls_first())


# Exact raw event types the quality profile accepts.
KNOWN_EVENT_TYPES = ["view", "cart", "purchase", "remove_from_cart"]


def _invalid_rule(field: str) -> F.Column | None:
    c = F.col(field)
    if field == "event_time":
        return parse_event_time(c).isNull()
    if field == "event_type":
        return ~c.isin(*KNOWN_EVENT_TYPES)
    if field == "price":
        p = cast_price(c)
        return p.isNull() | (p <= 0)
    if field in ("product_id", "category_id", "user_id"):
        return ~c.rlike(r"^[0-9]+\z")
    if field == "user_session":
        return F.length(c) != 36
    return None


def bronze_quality_profile(raw: DataFrame) -> DataFrame:
    """NULLs, empties, rule failures and distinct values per month and raw column.

    The nine columns are unpivoted into (column_name, value) rows and profiled
    in one grouped aggregate; the distinct count is planned by Spark as a
    two-level aggregate over (month, column, value), so it stays distributed.
    """
    month = month_year(parse_event_time("event_time")).alias("month_year")
    cells = []
    for field in RAW_FIELDS:
        rule = _invalid_rule(field)
        bad = F.lit(False) if rule is None else (F.col(field).isNotNull() & (F.col(field) != "") & rule)
        cells.append(F.struct(F.lit(field).alias("column_name"), F.col(field).alias("value"), bad.alias("bad")))
    long = raw.select(month, F.explode(F.array(*cells)).alias("cell")).select("month_year", "cell.*")
    return long.groupBy("month_year", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"),
        F.count_if(F.col("bad")).alias("invalid"),
        F.count_distinct("value").alias("distinct_values"),
    )


def brand_alias_map(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each raw brand spelling (NULL included) with its cleaned brand and raw row count."""
    return raw.groupBy(F.col("brand").alias("raw_brand")).agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_brand", normalize_brand("raw_brand", rules.default_brand).alias("clean_brand"), "raw_rows"
    )


def redelivery_duplicates(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month: valid rows, clean rows, and duplicates split into exact and near copies.

    Three shrinking aggregates: (raw tuple) then (dedup key) then month, with
    NULLs compared equal at each grain because they are grouping keys. Equal raw
    tuples have equal typed columns, so these are made after the first and not shuffled with it.
    """
    raw = raw.select(*RAW_FIELDS)
    kept = abuse_filtered(raw, bot_users(raw, rules), spam_sessions(raw, rules))
    per_tuple = kept.groupBy(*RAW_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    valid = per_tuple.select("n", *typed_columns(rules, prefix="_t_")).filter(is_valid("_t_"))
    keys = [f"_t_{k}" for k in DEDUP_KEYS]
    per_key = valid.groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("tuples"))
    per_month = per_key.groupBy(month_year("_t_event_time").alias("month_year")).agg(
        F.sum("n").cast("bigint").alias("valid_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum("tuples").cast("bigint").alias("tuples"),
    )
    return per_month.select(
        "month_year",
        "valid_rows",
        "clean_rows",
        (F.col("valid_rows") - F.col("clean_rows")).alias("duplicate_rows"),
        (F.col("valid_rows") - F.col("tuples")).alias("exact_copies"),
        (F.col("tuples") - F.col("clean_rows")).alias("near_copies"),
    )


def late_arrivals(loads: DataFrame) -> DataFrame:
    """Per load run r >= 1: rows, rows older than the latest time loaded before r, and the worst lag.

    ``loads`` holds run_no and the raw fields, run 0 being the initial load.
    The watermark comes from a per-run summary (one row per run), so the
    event rows are scanned twice but never sorted or windowed.
    """
    ts = parse_event_time("event_time")
    per_run = loads.groupBy("run_no").agg(F.max(ts).alias("_max_ts"))
    # One row per load run: a single ordered window over it is tiny.
    earlier = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select(F.col("run_no").alias("_r"), F.max("_max_ts").over(earlier).alias("watermark"))
    rows = loads.filter(F.col("run_no") >= 1).select("run_no", ts.alias("_ts"))
    joined = rows.join(F.broadcast(marks), rows.run_no == marks._r, "left")
    lag_hours = (F.unix_micros("watermark") - F.unix_micros("_ts")) / F.lit(3_600_000_000.0)
    late = F.col("_ts") < F.col("watermark")
    return joined.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag_hours)).alias("max_lateness_hours"),
    ).select(F.col("run_no").cast("int"), "rows", "late_rows", "max_lateness_hours")
