"""Bronze to silver: type, impute, validate and deduplicate raw events.

``clean_events`` is shared by the batch rebuild and the streaming refresh; the
only difference is how duplicates are removed (an aggregate in batch, a
stateful ``dropDuplicates`` in a stream).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.config import DEFAULT_RULES, Rules
from cartwheel.functions import (
    cast_price,
    default_category,
    main_category,
    normalize_brand,
    parse_event_time,
    sub_category,
)
from cartwheel.operators.abuse import abuse_filtered, bot_users, counted_list, spam_sessions
from cartwheel.schema import CLEAN_COLUMNS, DEDUP_KEYS, RAW_FIELDS


def typed_columns(rules: Rules = DEFAULT_RULES, prefix: str = "") -> list[Column]:
    """Typed and imputed event columns in silver order, each aliased ``prefix + name``."""
    path = default_category("category_code", rules.default_category)
    exprs = {
        "event_time": parse_event_time("event_time"),
        "event_type": F.col("event_type"),
        "product_id": F.col("product_id"),
        "category_id": F.col("category_id"),
        "main_category": main_category(path),
        "sub_category": sub_category(path),
        "brand": normalize_brand("brand", rules.default_brand),
        "price": cast_price("price"),
        "user_id": F.col("user_id"),
        "user_session": F.col("user_session"),
    }
    return [exprs[c].alias(prefix + c) for c in CLEAN_COLUMNS]


def type_events(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed and imputed event columns in silver order; invalid values become NULL."""
    return raw.select(*typed_columns(rules))


def is_valid(prefix: str = "") -> Column:
    """A typed row is kept when its time parsed, its price is above 0 and both ids exist."""
    return (
        F.col(prefix + "event_time").isNotNull()
        & F.col(prefix + "user_id").isNotNull()
        & F.col(prefix + "product_id").isNotNull()
        & (F.col(prefix + "price") > 0)
    )


def dedup_events(typed: DataFrame, *places: str) -> DataFrame:
    """One row per dedup key (NULLs equal), keeping the smallest (main, sub) category pair.

    A single aggregate: exact copies collapse in the map-side partial
    aggregate, so a heavily repeated row never lands whole in one reducer.
    ``places`` are columns that follow from the key. Rows already partitioned by them are not moved again.
    """
    return (
        typed.groupBy(*places, *DEDUP_KEYS)
        .agg(F.min(F.struct("main_category", "sub_category")).alias("_category"))
        .select(
            *[
                F.col(f"_category.{c}").alias(c) if c in ("main_category", "sub_category") else F.col(c)
                for c in CLEAN_COLUMNS
            ],
            *places,
        )
    )


def clean_without_dedup(
    raw: DataFrame, bots: DataFrame, spam: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Abuse-filtered, typed and validated rows, before deduplication."""
    return type_events(abuse_filtered(raw.select(*RAW_FIELDS), bots, spam), rules).filter(is_valid())


def clean_events(raw: DataFrame, history: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The silver table from raw rows.

    ``history`` is the raw table the abuse lists are counted over; it defaults
    to ``raw`` itself (a full rebuild).
    """
    history = raw if history is None else history
    bots, spam = bot_users(history, rules), spam_sessions(history, rules)
    return dedup_events(clean_without_dedup(raw, bots, spam, rules))


# Reasons a raw row is kept out of silver, in the order they are checked.
QUARANTINE_REASONS = ["bot_user", "spam_session", "bad_time", "bad_price", "missing_user", "missing_product"]


def quarantine(raw: DataFrame, history: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw rows that cleaning drops (duplicates aside), unchanged, with the first failed rule."""
    history = raw if history is None else history
    bots = counted_list(bot_users(history, rules).select("user_id", F.lit(True).alias("_bot")))
    spam = counted_list(spam_sessions(history, rules).select("user_session", F.lit(True).alias("_spam")))
    flagged = raw.select(*RAW_FIELDS).join(bots, "user_id", "left").join(spam, "user_session", "left")
    price = cast_price("price")
    reason = (
        F.when(F.col("_bot"), "bot_user")
        .when(F.col("_spam"), "spam_session")
        .when(parse_event_time("event_time").isNull(), "bad_time")
        .when(price.isNull() | (price <= 0), "bad_price")
        .when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("product_id").isNull(), "missing_product")
    )
    return flagged.select(*RAW_FIELDS, reason.alias("reason")).filter(F.col("reason").isNotNull())
