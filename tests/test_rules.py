"""Hand-built boundary cases for every threshold and NULL rule of the cleaning and gold layers.

All ids, sessions and prices below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import (
    cast_price,
    main_category,
    normalize_brand,
    parse_event_time,
    rfm_segment,
    sub_category,
)
from cartwheel.operators import abuse, cleaning, marts
from cartwheel.schema import RAW_SCHEMA

T0 = "2025-01-06 10:00:00 UTC"


def raw(spark, rows):
    """Rows as dicts of raw fields; missing fields default to a valid event."""
    base = dict(event_time=T0, event_type="view", product_id="1", category_id="10", category_code="a.b",
                brand="Acme", price="1.00", user_id="u1", user_session="s1")
    full = [tuple({**base, **r}[f.name] for f in RAW_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def t(i):
    return (dt.datetime(2025, 1, 6, 10) + dt.timedelta(seconds=i)).strftime("%Y-%m-%d %H:%M:%S UTC")


def test_bot_threshold_is_strictly_above_100_per_session(spark):
    rows = [dict(user_id="edge", user_session="e1", event_time=t(i)) for i in range(100)]
    rows += [dict(user_id="bot", user_session="b1", event_time=t(i)) for i in range(101)]
    bots = {r.user_id for r in abuse.bot_users(raw(spark, rows)).collect()}
    assert bots == {"bot"}


def test_bot_rule_is_a_lifetime_average_and_counts_repeats(spark):
    rows = [dict(user_id="avg", user_session="a1", event_time=t(i)) for i in range(150)]
    rows += [dict(user_id="avg", user_session="a2", event_time=t(i)) for i in range(10)]
    rows += [dict(user_id="copies", user_session="c1")] * 101
    rows += [dict(user_id="nosession", user_session=None, event_time=t(i)) for i in range(200)]
    rows += [dict(user_id="nulltimes", user_session="n1", event_time=None)] * 150
    got = {r.user_id: r for r in abuse.bot_users(raw(spark, rows)).collect()}
    assert set(got) == {"copies"}
    assert got["copies"].events == 101 and got["copies"].sessions == 1


def test_spam_needs_more_than_50_carts_and_no_view_or_purchase(spark):
    rows = [dict(user_session="fifty", event_type="cart")] * 50
    rows += [dict(user_session="fiftyone", event_type="cart")] * 51
    rows += [dict(user_session="viewed", event_type="cart")] * 51 + [dict(user_session="viewed", event_type="view")]
    rows += [dict(user_session="removed", event_type="cart")] * 51 + [dict(user_session="removed", event_type="remove_from_cart")]
    rows += [dict(user_session=None, event_type="cart")] * 51
    rows += [dict(user_session="upper", event_type="CART")] * 60
    spam = {r.user_session: r.carts for r in abuse.spam_sessions(raw(spark, rows)).collect()}
    assert spam == {"fiftyone": 51, "removed": 51}


def test_anti_joins_keep_null_keys_and_other_sessions(spark):
    rows = [dict(user_session="spam", event_type="cart", user_id="u9")] * 51
    rows += [dict(user_session="other", user_id="u9"), dict(user_session=None, user_id=None)]
    events = raw(spark, rows)
    kept = abuse.abuse_filtered(events, abuse.bot_users(events), abuse.spam_sessions(events)).collect()
    assert sorted((str(r.user_session), str(r.user_id)) for r in kept) == [("None", "None"), ("other", "u9")]


@pytest.mark.parametrize(
    "text,ok",
    [
        (T0, True),
        ("bad-time", False),
        ("2025-02-30 10:00:00 UTC", False),
        ("2025-01-06T10:00:00Z", False),
        ("2025-01-06 10:00:00", False),
        ("2025-1-6 10:00:00 UTC", False),
        ("2025-01-06 24:00:00 UTC", False),
        ("", False),
        (None, False),
        ("1970-01-01 00:00:00 UTC", True),
        ("2025-01-06 10:00:00 UTC ", False),
        ("2025-01-06 10:00:00 UTC\n", False),
    ],
)
def test_event_time_parsing(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_event_time("s").alias("t")).first().t
    assert (got is not None) == ok
    reference = spark.createDataFrame([(text,)], "s string").select(
        F.try_to_timestamp("s", F.lit("yyyy-MM-dd HH:mm:ss 'UTC'")).alias("t")
    ).first().t
    assert got == reference


@pytest.mark.parametrize(
    "text,value",
    [
        ("0", Decimal("0.00")), ("-1.00", Decimal("-1.00")), ("", None), ("abc", None), ("NaN", None),
        ("1e2", Decimal("100.00")), (" 3.20", Decimal("3.20")), ("0.004", Decimal("0.00")),
        ("0.005", Decimal("0.01")), ("12,50", None), ("Infinity", None), (None, None), ("12.5", Decimal("12.50")),
    ],
)
def test_price_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(cast_price("s").alias("p")).first().p
    assert got == value


def test_brand_and_category_imputation(spark):
    df = spark.createDataFrame(
        [(None, None), ("", ""), ("ACME", "A.b.c"), (" ", "a"), ("ÉLAN", "a.")], "brand string, code string"
    )
    from cartwheel.functions import default_category

    path = default_category("code")
    got = df.select(normalize_brand("brand").alias("b"), main_category(path).alias("m"), sub_category(path).alias("s")).collect()
    assert [tuple(r) for r in got] == [
        ("unbranded", "accessories", "other"),
        ("unbranded", "accessories", "other"),
        ("acme", "A", "b"),
        (" ", "a", None),
        ("élan", "a", ""),
    ]


def test_validity_filter_and_ids(spark):
    rows = [
        dict(user_id=None), dict(product_id=None), dict(user_id="", user_session="x1"), dict(product_id="", user_session="x2"),
        dict(price="0"), dict(price="-1"), dict(price=""), dict(price="abc"), dict(price="NaN"), dict(price=None),
        dict(event_time="bad-time"),
    ]
    clean = cleaning.clean_events(raw(spark, rows)).collect()
    assert sorted(r.user_session for r in clean) == ["x1", "x2"]


def test_dedup_collapses_brand_case_and_price_text_and_keeps_smallest_category(spark):
    rows = [dict(brand="Acme", price="1.5"), dict(brand="ACME", price="1.50")]
    rows += [dict(user_session="s2", category_code="b.x"), dict(user_session="s2", category_code="a.y")]
    rows += [dict(user_session="s3", category_code="a"), dict(user_session="s3", category_code="a.z")]
    clean = {r.user_session: r for r in cleaning.clean_events(raw(spark, rows)).collect()}
    assert len(clean) == 3
    assert (clean["s2"].main_category, clean["s2"].sub_category) == ("a", "y")
    assert (clean["s3"].main_category, clean["s3"].sub_category) == ("a", None)


def test_quarantine_reasons_in_order(spark):
    rows = [dict(user_id="bot", user_session="b", event_time=t(i)) for i in range(101)]
    rows += [dict(user_session="spam", event_type="cart", user_id="u2")] * 51
    rows += [dict(event_time="bad-time", price="0", user_session="q1")]
    rows += [dict(price="0", user_id=None, user_session="q2")]
    rows += [dict(user_id=None, product_id=None, user_session="q3")]
    rows += [dict(product_id=None, user_session="q4")]
    rows += [dict(user_session="ok")] * 2
    reasons = {}
    for r in cleaning.quarantine(raw(spark, rows)).collect():
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons == {"bot_user": 101, "spam_session": 51, "bad_time": 1, "bad_price": 1, "missing_user": 1, "missing_product": 1}


def test_dim_product_takes_latest_brand_and_dim_user_first_purchase(spark):
    rows = [
        dict(event_time="2025-01-01 00:00:00 UTC", brand="Old", user_session="a"),
        dict(event_time="2025-02-01 00:00:00 UTC", brand="New", user_session="b"),
        dict(user_id="viewer", user_session="c"),
        dict(user_id="buyer", event_type="purchase", event_time="2025-01-07 00:00:00 UTC", user_session="d"),
        dict(user_id="buyer", event_type="purchase", event_time="2025-01-05 23:59:59 UTC", user_session="e"),
    ]
    clean = cleaning.clean_events(raw(spark, rows))
    assert [r.brand for r in marts.dim_product(clean).collect()] == ["new"]
    users = {r.user_id: r.first_purchase_date for r in marts.dim_user(clean).collect()}
    assert users["viewer"] is None and users["buyer"] == dt.date(2025, 1, 5)


def test_dim_date_weekend_flags(spark):
    rows = [dict(event_time=f"2024-01-0{d} 12:00:00 UTC", user_session=f"s{d}") for d in (6, 7, 8)]
    got = {r.date_key.day: (r.day_of_week, r.is_weekend) for r in marts.dim_date(cleaning.clean_events(raw(spark, rows))).collect()}
    assert got == {6: (7, True), 7: (1, True), 8: (2, False)}


def test_daily_fact_counts_orders_per_row_and_null_sessions_add_value_only(spark):
    rows = [
        dict(event_type="purchase", brand="a", user_session="s1", price="2.00"),
        dict(event_type="purchase", brand="b", user_session="s1", price="3.00", product_id="2"),
        dict(event_type="purchase", brand="a", user_session=None, price="4.00", product_id="3"),
    ]
    fact = {r.brand: (r.total_gmv, r.total_orders) for r in marts.fact_daily_performance(cleaning.clean_events(raw(spark, rows))).collect()}
    assert fact == {"a": (Decimal("6.00"), 1), "b": (Decimal("3.00"), 1)}


def test_funnel_keeps_groups_with_only_unlisted_types(spark):
    rows = [dict(event_type="remove_from_cart"), dict(event_type="view", product_id="2", user_session="s2")]
    funnel = {r.product_id: (r.total_views, r.total_add_to_carts, r.total_purchases)
              for r in marts.fact_user_funnel(cleaning.clean_events(raw(spark, rows))).collect()}
    assert funnel == {"1": (0, 0, 0), "2": (1, 0, 0)}


@pytest.mark.parametrize(
    "r,f,m,segment",
    [
        (30, 3, "50.01", "VIP"), (30, 3, "50.00", "Regular"), (30, 2, "999", "Regular"), (31, 1, "5", "Regular"),
        (60, 9, "999", "Regular"), (0, 0, "5", "Regular"), (30, 1, "999", "Newbie"), (61, 9, "999", "Churning"),
    ],
)
def test_rfm_segment_rules(spark, r, f, m, segment):
    df = spark.createDataFrame([(r, f, Decimal(m))], "r int, f bigint, m decimal(28,2)")
    assert df.select(rfm_segment("r", "f", "m").alias("s")).first().s == segment


def test_rfm_anchor_is_latest_event_of_any_type_and_empty_input_gives_no_rows(spark):
    rows = [
        dict(event_type="purchase", user_id="b", event_time="2025-01-01 00:00:00 UTC", user_session="p"),
        dict(event_type="view", user_id="v", event_time="2025-01-31 00:00:00 UTC", user_session="q"),
    ]
    rfm = marts.fact_rfm_segmentation(cleaning.clean_events(raw(spark, rows))).collect()
    assert [(r.user_id, r.recency, str(r.calc_date)) for r in rfm] == [("b", 30, "2025-01-31")]
    empty = cleaning.clean_events(raw(spark, [dict(price="0")]))
    assert marts.fact_rfm_segmentation(empty).count() == 0


def test_short_lists_leave_the_events_where_they_are(spark):
    from cartwheel.operators import abuse

    row = ("2025-01-06 10:00:00 UTC", "view", "1", "10", "a.b", "acme", "1.00", None, None)
    raw = spark.createDataFrame([row] * 3, RAW_SCHEMA)
    kept = abuse.abuse_filtered(raw, abuse.bot_users(raw), abuse.spam_sessions(raw))
    assert kept.count() == 3
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_files_are_read_in_small_parts_unless_chosen_otherwise(spark):
    from cartwheel.session import SPLIT_BYTES, prepare

    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.unset(key)
    assert prepare(spark).conf.get(key) == str(SPLIT_BYTES)
    spark.conf.set(key, "16m")
    assert prepare(spark).conf.get(key) == "16m"
    spark.conf.unset(key)


def test_tasks_follow_the_size_of_shuffled_rows(spark):
    from cartwheel.session import prepare

    session = prepare(spark.newSession())
    # Stands for a table far larger than the shuffle partitions of the session were chosen for.
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    grouped = session.range(200_000).selectExpr("uuid() AS name").groupBy("name").count()
    assert grouped.rdd.getNumPartitions() > 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
