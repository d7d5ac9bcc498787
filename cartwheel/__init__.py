"""cartwheel: a PySpark clickstream pipeline for an online shop.

Raw shopper events (bronze) are filtered for bots and spam, typed, cleaned and
deduplicated (silver), then shaped into a star schema and reports (gold).
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can prune, push down and plan it.
"""

from cartwheel.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
