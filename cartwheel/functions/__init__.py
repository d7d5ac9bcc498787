"""Column expressions shared by the operators; all are built-in Spark functions."""

from cartwheel.functions.events import (
    cast_price,
    date_key,
    default_category,
    is_type,
    main_category,
    month_year,
    normalize_brand,
    parse_event_time,
    rfm_segment,
    safe_ratio,
    sub_category,
)

__all__ = [
    "cast_price",
    "date_key",
    "default_category",
    "is_type",
    "main_category",
    "month_year",
    "normalize_brand",
    "parse_event_time",
    "rfm_segment",
    "safe_ratio",
    "sub_category",
]
