"""Jobs over the raw event table: abuse lists, the clean table and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import abuse, cleaning
from cartwheel.session import prepare
from cartwheel.sources.lake import Lakehouse
from cartwheel.sources.tables import files_mark, raw_events


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy clean events rebuilt from the whole raw table; other jobs build on it."""
    prepare(spark)
    return cleaning.clean_events(raw_events(spark, data_dir))


CLEAN_TABLE = "silver_events"


def rebuild_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored clean table from all raw events."""
    frame = clean_frame(spark, data_dir)
    return Lakehouse.lasting(spark, data_dir).overwrite(frame, CLEAN_TABLE, files_mark(spark, data_dir))


def stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean table, rebuilt first if it is missing or the raw table's files have changed since.

    Gold tables and reports read this, each only the columns it needs, so the
    raw rows are cleaned once and not again by every job.
    """
    prepare(spark)
    lake = Lakehouse.lasting(spark, data_dir)
    if lake.exists(CLEAN_TABLE) and f"/{files_mark(spark, data_dir)}-" in lake.location(CLEAN_TABLE):
        return lake.read(CLEAN_TABLE)
    return rebuild_clean(spark, data_dir)


def bot_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose lifetime events per session exceed the bot threshold."""
    prepare(spark)
    return abuse.bot_users(raw_events(spark, data_dir))


def spam_session_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-only spam sessions: more than 50 carts and no view or purchase."""
    prepare(spark)
    return abuse.spam_sessions(raw_events(spark, data_dir))


def abuse_filtered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows left after removing listed bot users and spam sessions, unchanged."""
    prepare(spark)
    raw = raw_events(spark, data_dir)
    return abuse.abuse_filtered(raw, abuse.bot_users(raw), abuse.spam_sessions(raw))


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean event table from all raw events and replace the stored table."""
    return rebuild_clean(spark, data_dir)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows kept out of the clean table, with the first rule they failed, written for audit."""
    prepare(spark)
    lake = Lakehouse.lasting(spark, data_dir)
    return lake.overwrite(cleaning.quarantine(raw_events(spark, data_dir)), "silver_quarantine")
