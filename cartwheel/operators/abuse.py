"""Bot users and spam sessions, and the anti joins that remove them.

Both lists count raw rows over the whole raw history: repeats and invalid rows
count toward the thresholds. They are aggregates of the raw table, so their
size is bounded by the number of users or sessions, never known up front. So they
are written first, and a list that turns out short is broadcast: the events, which are
many, then stay where they are. A hot user or session
is pre-combined by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import DEFAULT_RULES, Rules
from cartwheel.functions import is_type
from cartwheel.schema import CART, PURCHASE, VIEW
from cartwheel.session import cut_lineage, few


def session_activity(raw: DataFrame) -> DataFrame:
    """Raw rows with a non-NULL event_time per (user_id, user_session), both kept even when NULL.

    This is the mergeable partial state of the bot rule: summing it per user gives
    the lifetime counts, and two snapshots can be added together.
    """
    return raw.groupBy("user_id", "user_session").agg(F.count("event_time").alias("events"))


def bot_users_from_activity(activity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Users whose events per distinct non-NULL session exceed the bot threshold."""
    per_user = (
        activity.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("events").cast("bigint").alias("events"),
            F.count("user_session").alias("sessions"),
        )
    )
    ratio = F.col("events").cast("double") / F.col("sessions").cast("double")
    return (
        per_user.filter((F.col("sessions") > 0) & (ratio > F.lit(float(rules.bot_events_per_session))))
        .select("user_id", "events", "sessions", ratio.alias("events_per_session"))
    )


def bot_users(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """user_id, events, sessions, events_per_session of every bot user.

    Counted in two combinable steps, (user, session) then user, instead of a
    distinct count, so a user with huge sessions is collapsed map-side.
    """
    return bot_users_from_activity(session_activity(raw), rules)


def session_cart_counts(raw: DataFrame) -> DataFrame:
    """Mergeable per-session counts of carts, views and purchases (exact type match)."""
    return (
        raw.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.count_if(is_type(CART)).alias("carts"),
            F.count_if(is_type(VIEW)).alias("views"),
            F.count_if(is_type(PURCHASE)).alias("purchases"),
        )
    )


def spam_sessions_from_counts(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return counts.filter(
        (F.col("carts") > rules.spam_min_carts) & (F.col("views") == 0) & (F.col("purchases") == 0)
    ).select("user_session", "carts")


def spam_sessions(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """user_session, carts of every cart-only spam session, grouped by session alone."""
    return spam_sessions_from_counts(session_cart_counts(raw), rules)


def drop_bot_users(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Remove every event of a listed user; NULL users never match and stay."""
    return events.join(bots.select("user_id"), on="user_id", how="left_anti")


def drop_spam_sessions(events: DataFrame, spam: DataFrame) -> DataFrame:
    """Remove every event of a listed session; the user's other sessions stay."""
    return events.join(spam.select("user_session"), on="user_session", how="left_anti")


def counted_list(listed: DataFrame) -> DataFrame:
    """The list, counted once and ready to be joined to all events."""
    return few(cut_lineage(listed))


def abuse_filtered(events: DataFrame, bots: DataFrame, spam: DataFrame) -> DataFrame:
    """Events left after both anti joins, columns in their original order."""
    cols = events.columns
    bots, spam = counted_list(bots.select("user_id")), counted_list(spam.select("user_session"))
    return drop_spam_sessions(drop_bot_users(events, bots), spam).select(*cols)
