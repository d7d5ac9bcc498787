"""Scalar rules for typing and imputing raw event fields.

Each function returns a Column so the rule stays inside whole-stage codegen.
Parsing uses the ``try_*`` family: a malformed value becomes NULL instead of
failing the job under ANSI mode, and the validity filter then drops it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.config import DEFAULT_RULES, Rules
from cartwheel.schema import PRICE_TYPE

# Raw event times look like '2025-01-31 23:59:59 UTC'; the zone is literal text,
# so callers run with spark.sql.session.timeZone=UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
EVENT_TIME_LENGTH = 23


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Timestamp of a raw event time, NULL unless it is a real instant in the fixed form.

    Equal to ``try_to_timestamp(c, EVENT_TIME_FORMAT)`` but several times
    cheaper: a fixed-shape check, then Spark's native string-to-timestamp cast
    of the first 19 characters, which rejects impossible dates and times.
    """
    c = _col(c)
    shaped = (F.length(c) == EVENT_TIME_LENGTH) & c.rlike(EVENT_TIME_SHAPE)
    return F.when(shaped, F.substring(c, 1, 19).try_cast("timestamp"))


def cast_price(c: Column | str) -> Column:
    """Price text as decimal(18,2): outer white space and exponents allowed, rounded half-up."""
    return _col(c).try_cast(PRICE_TYPE)


def normalize_brand(c: Column | str, default: str = DEFAULT_RULES.default_brand) -> Column:
    """Lower-cased brand, or the default for NULL and ''. White space is kept."""
    return F.coalesce(F.lower(F.nullif(_col(c), F.lit(""))), F.lit(default))


def default_category(c: Column | str, default: str = DEFAULT_RULES.default_category) -> Column:
    """Category path, or the default for NULL and ''. Case is kept."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def main_category(path: Column | str) -> Column:
    """Text before the first dot of a category path."""
    return F.substring_index(_col(path), ".", 1)


def sub_category(path: Column | str) -> Column:
    """Text between the first and second dots; NULL when the path has no dot."""
    p = _col(path)
    return F.when(F.instr(p, ".") > 0, F.substring_index(F.substring_index(p, ".", 2), ".", -1))


def date_key(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(_col(ts))


def month_year(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def is_type(event_type: str, c: Column | str = "event_type") -> Column:
    """Exact, case-sensitive match of the event type."""
    return _col(c) == F.lit(event_type)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rfm_segment(
    recency: Column | str,
    frequency: Column | str,
    monetary: Column | str,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Rule-based customer segment; the first matching rule wins."""
    r, f, m = _col(recency), _col(frequency), _col(monetary)
    return (
        F.when(
            (r <= rules.vip_max_recency)
            & (f >= rules.vip_min_frequency)
            & (m > F.lit(rules.vip_min_monetary).cast(PRICE_TYPE)),
            "VIP",
        )
        .when((r <= rules.newbie_max_recency) & (f == rules.newbie_frequency), "Newbie")
        .when(r > rules.churn_min_recency, "Churning")
        .otherwise("Regular")
    )
