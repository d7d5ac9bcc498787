"""Replacing one month of the warehouse by a corrected export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import date_key, parse_event_time
from cartwheel.operators.abuse import bot_users, drop_bot_users, drop_spam_sessions, spam_sessions
from cartwheel.operators.cleaning import clean_without_dedup, dedup_events
from cartwheel.plans.gold import refresh_star
from cartwheel.plans.silver import CLEAN_TABLE
from cartwheel.plans.warehouse import RAW_TABLE
from cartwheel.schema import CLEAN_COLUMNS, MONEY_TYPE, RAW_FIELDS
from cartwheel.session import cut_lineage, few
from cartwheel.sources.csv_files import csv_event_scan, csv_rejects
from cartwheel.sources.lake import Lakehouse

REJECTED_LINES, OTHER_MONTHS = "backfill_rejected_lines", "backfill_other_months"


def _lists(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return cut_lineage(bot_users(raw).select("user_id")), cut_lineage(spam_sessions(raw).select("user_session"))


def _cleaned(raw: DataFrame, bots: DataFrame, spam: DataFrame) -> DataFrame:
    """The clean rows of raw rows. A shopper's day is gathered in one task: its rows are alike, so they take little room when moved and stored."""
    rows = clean_without_dedup(raw, bots, spam).withColumn("_day", F.xxhash64("user_id", date_key("event_time")))
    return dedup_events(rows.repartition("_day"), "_day").select(*CLEAN_COLUMNS)


def _replace_tables(lake: Lakehouse, clean: DataFrame, raw: DataFrame) -> None:
    """Replace clean table, star schema and raw table.

    The raw table comes last: a run that breaks off before leaves it as it was, and the next run does everything again.
    """
    refresh_star(lake, lake.overwrite(clean, CLEAN_TABLE))
    lake.overwrite(raw, RAW_TABLE)


def build_tables(lake: Lakehouse, raw: DataFrame) -> None:
    """Replace clean table, star schema and raw table by what the raw rows lead to."""
    _replace_tables(lake, _cleaned(raw, *_lists(raw)), raw)


def _corrected_clean(clean: DataFrame, before: DataFrame, others: DataFrame, corrected: DataFrame, month: str) -> DataFrame:
    """The clean table after ``corrected`` took the place of the month's rows among the raw rows ``before``; ``others`` stay.

    Copies of an event share its time, user and session. So only the month and the
    events of users and sessions listed before or now are cleaned again; all other clean rows stay.
    """
    (old_bots, old_spam), (bots, spam) = _lists(before), _lists(others.union(corrected))
    any_bots, any_spam = few(cut_lineage(old_bots.union(bots).distinct())), few(cut_lineage(old_spam.union(spam).distinct()))
    kept = drop_spam_sessions(drop_bot_users(clean.filter(F.date_format("event_time", "yyyy-MM") != month), any_bots), any_spam)
    flagged = others.join(any_bots.withColumn("_bot", F.lit(True)), "user_id", "left").join(any_spam.withColumn("_spam", F.lit(True)), "user_session", "left")
    again = flagged.filter("_bot OR _spam").select(*RAW_FIELDS).union(corrected)
    return kept.select(*CLEAN_COLUMNS).union(_cleaned(again, bots, spam))


def _daily_sales(lake: Lakehouse, side: str) -> DataFrame:
    return lake.read("fact_daily_performance").groupBy("date_key").agg(
        F.sum("total_gmv").cast(MONEY_TYPE).alias(f"gmv_{side}"), F.sum("total_orders").alias(f"orders_{side}"))


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether both hold the same rows equally often. Rows are moved and compared only if their number and checksum agree."""
    mark = lambda rows: rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first()
    if mark(one) != mark(other):
        return False
    signed = one.withColumn("_n", F.lit(1)).union(other.withColumn("_n", F.lit(-1)))
    return signed.groupBy(*one.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").isEmpty()


def replace_month(lake: Lakehouse, export_dir: str, month: str) -> DataFrame:
    """Put the export's events of ``month`` (like 2025-03) in place of the raw table's; the other tables follow.

    Raw rows of other months or without a valid time stay. The export's own rows
    of that kind and its malformed lines are set aside in tables. An export without
    files, or one that the raw table already holds, changes nothing. Returns sales and orders per date before and after.
    """
    spark = lake.spark
    in_month = F.coalesce(F.date_format(parse_event_time("event_time"), "yyyy-MM") == month, F.lit(False))
    before = cut_lineage(_daily_sales(lake, "before"))
    if not spark.read.format("binaryFile").load(export_dir).select("path").isEmpty():
        lake.overwrite(csv_rejects(spark, export_dir), REJECTED_LINES)
        export = cut_lineage(csv_event_scan(spark, export_dir).select(*RAW_FIELDS))
        lake.overwrite(export.filter(~in_month), OTHER_MONTHS)
        raw, corrected = lake.read(RAW_TABLE), export.filter(in_month)
        others = raw.filter(~in_month)
        if not _same_rows(raw.filter(in_month), corrected):
            _replace_tables(lake, _corrected_clean(lake.read(CLEAN_TABLE), raw, others, corrected, month), others.union(corrected))
    both = before.join(_daily_sales(lake, "after"), "date_key", "full")
    return both.select("date_key", *(
        F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in (
            ("gmv_before", MONEY_TYPE), ("gmv_after", MONEY_TYPE), ("orders_before", "bigint"), ("orders_after", "bigint"))))
