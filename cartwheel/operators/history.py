"""Histories: price stretches, product versions, RFM snapshots and order gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.config import DEFAULT_RULES, Rules
from cartwheel.functions import date_key, is_type, rfm_segment
from cartwheel.operators.sequences import hour_chunk, sequence_positions
from cartwheel.schema import MONEY_TYPE, PURCHASE


def _runs(df: DataFrame, key: str, order: list[str], attrs: list[str]) -> DataFrame:
    """Maximal runs of equal ``attrs`` (NULLs equal) per key in ``order``.

    Returns key, attrs, valid_from (first row's order[0]), valid_to (next run's
    valid_from or NULL) and rows. Boundaries come from the chunked previous-row
    lookup; the next boundary from the same lookup in reverse over the few
    boundary rows, so no step sorts a whole key in one task.
    """
    seq = sequence_positions(df, [key], order, hour_chunk(order[0]), attrs)
    changed = F.col("_prev").isNull()
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    starts = seq.filter(changed).select(key, *attrs, F.col(order[0]).alias("valid_from"), F.col("_pos").alias("_start"))
    nxt = sequence_positions(
        starts, [key], ["valid_from", "_start"], hour_chunk("valid_from"), ["valid_from", "_start"], descending=True
    )
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("_total"))
    with_next = nxt.join(totals, key)
    next_pos = F.coalesce(F.col("_prev._start"), F.col("_total") + 1)
    return with_next.select(
        key,
        *attrs,
        "valid_from",
        F.col("_prev.valid_from").alias("valid_to"),
        (next_pos - F.col("_start")).cast("bigint").alias("rows"),
    )


def product_price_history(clean: DataFrame) -> DataFrame:
    """Per product, each stretch of consecutive events (by time, then price) at one price."""
    runs = _runs(clean.select("product_id", "event_time", "price"), "product_id", ["event_time", "price"], ["price"])
    return runs.select("product_id", "valid_from", "valid_to", "price", F.col("rows").alias("events"))


def dim_product_history(clean: DataFrame) -> DataFrame:
    """Slowly changing product dimension: brand and category versions with validity and a current flag."""
    attrs = ["brand", "main_category", "sub_category"]
    runs = _runs(
        clean.select("product_id", "event_time", *attrs),
        "product_id",
        ["event_time", *attrs],
        attrs,
    )
    return runs.select(
        "product_id", *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def order_interval_stats(clean: DataFrame) -> DataFrame:
    """Count and mean, shortest and longest gap in days between consecutive orders of repeat buyers.

    An order is a (user, non-NULL session) with purchases, timed by its first purchase.
    """
    orders = (
        clean.filter(is_type(PURCHASE) & F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(F.min("event_time").alias("order_time"))
    )
    seq = sequence_positions(orders, ["user_id"], ["order_time"], hour_chunk("order_time"), ["order_time"])
    gap = (F.unix_micros("order_time") - F.unix_micros("_prev.order_time")) / F.lit(86_400_000_000.0)
    stats = seq.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(gap).alias("avg_gap_days"),
        F.min(gap).alias("min_gap_days"),
        F.max(gap).alias("max_gap_days"),
    )
    return stats.filter(F.col("orders") >= 2)


def month_ends(clean: DataFrame) -> DataFrame:
    """as_of: the last day of every calendar month from the first to the last clean month."""
    bounds = clean.agg(
        F.trunc(F.min(date_key("event_time")), "month").alias("_lo"),
        F.trunc(F.max(date_key("event_time")), "month").alias("_hi"),
    )
    firsts = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    return firsts.select(F.last_day("_m").alias("as_of"))


def rfm_monthly_snapshots(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """RFM scores and segment of every purchasing user as of each month end, from events known by then.

    Purchases are first reduced to per (user, month) increments: value, last
    purchase date, and sessions whose first purchase falls in the month. Each
    user's months from the first purchase on are then filled in and summed with
    a window over that user's months, so no purchase row is replicated per
    snapshot and no window spans more than one user's month list.
    """
    purchases = clean.filter(is_type(PURCHASE)).select(
        "user_id", "user_session", "price", date_key("event_time").alias("_d")
    )
    first_in_session = purchases.filter(F.col("user_session").isNotNull()).groupBy("user_id", "user_session").agg(
        F.min("_d").alias("_d")
    )
    new_sessions = first_in_session.groupBy("user_id", F.last_day("_d").alias("as_of")).agg(
        F.count(F.lit(1)).alias("_new_sessions")
    )
    monthly = purchases.groupBy("user_id", F.last_day("_d").alias("as_of")).agg(
        F.sum("price").alias("_value"), F.max("_d").alias("_last")
    )
    increments = monthly.join(new_sessions, ["user_id", "as_of"], "left")
    ends = month_ends(clean)
    last_end = ends.select(F.max("as_of")).scalar()
    first_end = increments.groupBy("user_id").agg(F.min("as_of").alias("_first"))
    calendar = first_end.select(
        "user_id",
        F.explode(F.sequence(F.trunc("_first", "month"), F.trunc(last_end, "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    ).select("user_id", F.last_day("_m").alias("as_of"))
    filled = calendar.join(increments, ["user_id", "as_of"], "left")
    upto = Window.partitionBy("user_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.select(
        "as_of",
        "user_id",
        F.max("_last").over(upto).alias("_last"),
        F.coalesce(F.sum("_new_sessions").over(upto), F.lit(0)).cast("bigint").alias("frequency"),
        F.sum("_value").over(upto).cast(MONEY_TYPE).alias("monetary"),
    )
    scored = running.withColumn("recency", F.datediff("as_of", "_last"))
    return scored.select(
        "as_of",
        "user_id",
        "recency",
        "frequency",
        "monetary",
        rfm_segment("recency", "frequency", "monetary", rules).alias("segment"),
    )


def segment_migration(snapshots: DataFrame, ends: DataFrame) -> DataFrame:
    """Users moving between segments from each month end to the next ('No purchase' when absent).

    ``ends`` lists every month end (see ``month_ends``). Buyers stay in every
    later snapshot, so a user absent at the earlier month end is one whose
    first purchase came after it; the lag over each user's own snapshots finds
    the earlier segment without pairing snapshot tables.
    """
    first_as_of = ends.select(F.min("as_of")).scalar()
    per_user = Window.partitionBy("user_id").orderBy("as_of")
    prev = snapshots.select(
        "user_id",
        "as_of",
        "segment",
        F.lag("segment").over(per_user).alias("_prev_segment"),
    )
    moves = prev.filter(F.col("as_of") > first_as_of).select(
        F.last_day(F.add_months("as_of", -1)).alias("from_as_of"),
        F.col("as_of").alias("to_as_of"),
        F.coalesce("_prev_segment", F.lit("No purchase")).alias("from_segment"),
        F.col("segment").alias("to_segment"),
    )
    return moves.groupBy("from_as_of", "to_as_of", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("users")
    )
