import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm.mixing import calibrate, mix, rake


def cells(spark):
    pick = np.random.default_rng(5)
    return [(f"s{s}", f"l{v}", f"t{t}", int(pick.integers(1, 10_000))) for s in range(5) for v in range(3) for t in range(4)]


def test_raked_weights_equal_plain_iterative_fitting(spark):
    rows = cells(spark)
    shares = {"source": {f"s{i}": 0.2 for i in range(5)}, "lang": {"l0": 0.5, "l1": 0.25, "l2": 0.25}}
    got = rake(spark.createDataFrame(rows, "source string, lang string, topic string, tokens long"), shares, temper=1.0)
    cube = np.array([r[3] for r in rows], dtype=float).reshape(5, 3, 4)
    topics = cube.sum(axis=(0, 1)) / cube.sum()
    for _ in range(500):
        cube *= 0.2 / cube.sum(axis=(1, 2), keepdims=True)
        cube *= np.array([0.5, 0.25, 0.25])[None, :, None] / cube.sum(axis=(0, 2), keepdims=True)
        cube *= topics / cube.sum(axis=(0, 1), keepdims=True)
    found = {(r.source, r.lang, r.topic): r.weight for r in got.collect()}
    assert np.allclose([found[r[:3]] for r in rows], cube.ravel(), atol=1e-5)
    for fraction in (0.1, 0.5, 0.9, 1.0):
        rates = calibrate(got, fraction).collect()
        assert sum(r.probability * r.tokens for r in rates) == pytest.approx(fraction * sum(r[3] for r in rows), rel=1e-6)
        free = [r.probability * r.tokens / r.weight for r in rates if r.probability < 1]
        assert not free or max(free) == pytest.approx(min(free))


def test_sampled_shares_follow_the_targets(spark):
    sources = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some words of text").alias("text"), F.lit("en").alias("lang"),
                                         F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"), F.lit(1).alias("probability"))
    got = {r.source: r["count"] for r in mix(sources, fraction=0.3, targets={"source": {"big": 0.5, "small": 0.5}}).groupBy("source").count().collect()}
    assert abs(got["big"] - 3000) < 200 and abs(got["small"] - 3000) < 200


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "x", None, None), (3, "x", None, None), (4, "word " * 200_000, "en", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in mix(frame, fraction=1.0).collect()) == [3, 3, 4]
    assert mix(frame.limit(0)).count() == 0


def test_contradicting_targets_end_with_a_warning(spark):
    # Every token of source a is in English, so the two targets cannot both hold.
    rows = [("a", "en", "t", 10), ("b", "de", "t", 10)]
    frame = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    with pytest.warns(UserWarning, match="contradict"):
        got = rake(frame, {"source": {"a": 0.9, "b": 0.1}, "lang": {"en": 0.5, "de": 0.5}})
    assert got.agg(F.sum("weight")).first()[0] == pytest.approx(1)
