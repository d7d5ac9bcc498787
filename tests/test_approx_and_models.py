"""Approximate aggregates against exact brute force; clustering and compaction against their laws."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import approx, behaviour
from cartwheel.operators.clusters import rfm_kmeans
from cartwheel.plans import maintenance
from cartwheel.plans.silver import clean_frame
from cartwheel.sources.tables import arrivals, raw_events
from tests.compare import normalize
from tests.conftest import data_root


@pytest.fixture(scope="module")
def clean(spark):
    return clean_frame(spark, os.path.join(data_root(), "sf0.01")).cache()


def test_approx_daily_users_within_5_percent_and_exact_when_small(clean):
    exact = {r.date_key: r for r in behaviour.daily_active_users(clean).collect()}
    est = {r.date_key: r for r in approx.approx_daily_active_users(clean).collect()}
    assert set(exact) == set(est)
    for d, e in exact.items():
        for col in ("active_users", "buyers", "sessions"):
            want, got = e[col], est[d][col]
            if want < 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want


def _rank_range(sorted_values, v):
    first = sorted_values.index(v) + 1
    last = len(sorted_values) - sorted_values[::-1].index(v)
    return first, last


def test_approx_price_quantiles_hit_the_rank_window(clean):
    prices = {}
    for r in clean.select("main_category", "price").collect():
        prices.setdefault(r.main_category, []).append(r.price)
    for r in approx.approx_price_quantiles(clean).collect():
        values = sorted(prices[r.main_category])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = _rank_range(values, v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_approx_session_length_quantiles(spark):
    raw = raw_events(spark, os.path.join(data_root(), "sf0.01"))
    lengths = sorted(r["count"] for r in raw.filter(F.col("user_session").isNotNull()).groupBy("user_session").count().collect())
    got = approx.approx_session_length_quantiles(raw).first()
    n = len(lengths)
    assert got.sessions == n and got.max_length == lengths[-1]
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99), (0.999, got.p999)):
        lo, hi = _rank_range(lengths, v)
        assert lo <= q * n + 0.001 * n and hi >= q * n - 0.001 * n


def test_approx_top_products_includes_heavy_and_excludes_light(clean):
    views = clean.filter(F.col("event_type") == "view")
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.views for r in approx.approx_top_products(clean).collect()}
    for p, v in exact.items():
        if v >= 0.01 * total:
            assert p in got
        if v < 0.009 * total:
            assert p not in got
    for p, v in got.items():
        assert abs(v - exact[p]) <= 0.001 * total


def test_kmeans_recovers_planted_groups(spark):
    # Three made-up groups of buyers: recent light, lapsed light, and recent heavy (wholesale-like).
    rows = []
    for i in range(30):
        rows.append((f"r{i}", 2 + i % 5, 1, Decimal("10.00") + i % 3))
        rows.append((f"l{i}", 80 + i % 7, 1, Decimal("12.00") + i % 4))
        rows.append((f"w{i}", 3 + i % 4, 12 + i % 3, Decimal("900.00") + 10 * (i % 5)))
    rfm = spark.createDataFrame(rows, "user_id string, recency int, frequency bigint, monetary decimal(28,2)")
    got = {r.user_id: r.cluster for r in rfm_kmeans(rfm, k=3).collect()}
    groups = [{got[f"{p}{i}"] for i in range(30)} for p in "rlw"]
    assert all(len(g) == 1 for g in groups)
    assert len(set.union(*groups)) == 3


def test_compaction_keeps_rows_and_reduces_files(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = maintenance.bronze_compaction(spark, folder, target_file_bytes=64 * 1024 * 1024)
    want = raw_events(spark, folder).unionByName(arrivals(spark, folder).drop("run_no"))
    assert normalize(out.collect()) == normalize(want.collect())
    assert out.select(F.col("_metadata.file_path")).distinct().count() == 1
