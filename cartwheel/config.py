"""Business rules of the pipeline, kept in one frozen object.

The defaults are the shop's published rules: a user averaging more than 100
events per session is a bot, a session with more than 50 add-to-carts and no
view or purchase is spam, and the RFM segment thresholds below.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Abuse lists.
    bot_events_per_session: float = 100.0
    spam_min_carts: int = 50
    # Imputation defaults for missing brand and category path.
    default_brand: str = "unbranded"
    default_category: str = "accessories.other"
    # RFM segments, first match wins: VIP, Newbie, Churning, else Regular.
    vip_max_recency: int = 30
    vip_min_frequency: int = 3
    vip_min_monetary: float = 50.0
    newbie_max_recency: int = 30
    newbie_frequency: int = 1
    churn_min_recency: int = 60


DEFAULT_RULES = Rules()
