"""Basket reports against plain loops over small made-up events, with one very large order and one very busy shopper."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from cartwheel.operators import baskets
from cartwheel.schema import CLEAN_SCHEMA

START = dt.datetime(2025, 1, 6, 10, 59, 50)


def event(second, kind, product, user, session, category="a", price="2.50"):
    return (START + dt.timedelta(seconds=second), kind, product, "1", category, None, "x", Decimal(price), user, session)


def test_all_pairs_of_a_large_order_are_found_in_parts(spark):
    orders = {"": [f"p{i:03}" for i in range(150)], "s1": ["p001", "p002", ""], "s2": ["p001"], None: ["p001", "p009"]}
    rows = [event(i, "purchase", p, "u", s) for s, items in orders.items() for i, p in enumerate(items + items[:1])]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    known = [set(items) for s, items in orders.items() if s is not None]
    want = Counter(pair for items in known for pair in combinations(sorted(items), 2))
    sold = Counter(p for items in known for p in items)
    got = baskets.products_bought_together(clean).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == want and len(got) == len(want)
    for r in got:
        a, b = sold[r.product_a], sold[r.product_b]
        assert (r.orders_a, r.orders_b, r.confidence_ab, r.confidence_ba) == (a, b, r.orders_together / a, r.orders_together / b)
        assert abs(r.lift - r.orders_together * len(known) / (a * b)) < 1e-9
    items = clean.select(F.coalesce("user_session", F.lit("-")).alias("basket"), F.col("product_id").alias("item")).distinct()
    in_parts = {tuple(r) for r in baskets.item_pairs(items, part_items=7).collect()}
    assert in_parts == {tuple(r) for r in baskets.item_pairs(items).collect()}


def test_cart_outcomes_equal_a_plain_search(spark):
    pick = random.Random(3)
    kinds = ["cart", "cart", "purchase", "remove_from_cart", "view", "Purchase"]
    rows = {event(pick.randrange(0, 9000, 3), pick.choice(kinds), pick.choice("ab"), user, pick.choice(["s1", "s2", None]), pick.choice("xy"))
            for user in ["busy"] * 300 + ["u1", "u2", "u3"] * 8 for _ in range(1)}
    want = defaultdict(Counter)
    for time, kind, product, _, category, _, _, price, user, session in rows:
        if kind != "cart":
            continue
        later = sorted((r[0], r[1] != "purchase", r[1]) for r in rows
                       if (r[2], r[8]) == (product, user) and r[0] >= time and r[1] in ("purchase", "remove_from_cart"))
        here = later and session is not None and any((r[0], r[1], r[2], r[8], r[9]) == (later[0][0], "purchase", product, user, session) for r in rows)
        fate = "left_open" if not later else "removed" if later[0][1] else "bought_in_session" if here else "bought_elsewhere"
        want[category].update({"carts": 1, fate: 1, "left_value": price * (not later)})
        if later and not later[0][1]:
            want[category]["seconds"] += (later[0][0] - time).total_seconds()
    got = {r.main_category: r for r in baskets.cart_item_outcomes(spark.createDataFrame(list(rows), CLEAN_SCHEMA)).collect()}
    assert set(got) == set(want)
    for category, r in got.items():
        counts = want[category]
        fates = ("bought_in_session", "bought_elsewhere", "removed", "left_open")
        assert all(r[name] == counts[name] for name in ("carts", "left_value", *fates)) and sum(r[f] for f in fates) == r.carts
        assert abs(r.avg_hours_to_purchase - counts["seconds"] / 3600 / (r.bought_in_session + r.bought_elsewhere)) < 1e-9


def test_recommendations_prefer_carts_then_what_others_carted_with_them(spark):
    rows = [event(i, "cart", p, f"other{i}", f"o{i}") for i in range(5) for p in ("lamp", "bulb")]
    rows += [event(i, "view", f"top{i % 12:02}", f"crowd{i}", f"c{i}") for i in range(60)]
    rows += [event(1, "cart", "lamp", "me", "m"), event(2, "view", "vase", "me", "m"), event(3, "purchase", "secret", "me", "m"), event(3, "purchase", "x", "buyer", "b")]
    got = baskets.product_recommendations(spark.createDataFrame(rows, CLEAN_SCHEMA)).orderBy("user_id", "product_rank").collect()
    mine = [r.product_id for r in got if r.user_id == "me"]
    assert mine[:3] == ["lamp", "vase", "bulb"] and len(set(mine)) == 10 and "secret" not in mine
    assert "buyer" not in {r.user_id for r in got}
    for one, other in zip(got, got[1:]):
        assert one.user_id != other.user_id or (one.score >= other.score and one.product_rank + 1 == other.product_rank)
