import random

from pyspark.sql import functions as F

from cartwheel.llm.fingerprints import BINS, add_fingerprints, as_text, likeness


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_is_near_the_true_similarity(spark):
    pick, rows = random.Random(5), []
    for size in (1, 3, 6, 12, 40, 150, 600, 5000):
        for changed in (0, 0.01, 0.05, 0.2, 0.6):
            for _ in range(12):
                one = [f"w{pick.randrange(9999)}" for _ in range(size)]
                other = one[: round(size * (1 - changed))] + [f"v{pick.randrange(9999)}" for _ in range(round(size * changed))]
                rows.append((" ".join(one), "\n\t".join(other).upper() + " "))
    prints = add_fingerprints(spark.createDataFrame(rows, "a string, b string").repartition(8), {"a": "x", "b": "y"})
    errors = {}
    for r in prints.select("a", "b", "x", "y", likeness(F.col("x"), F.col("y")).alias("likeness")).collect():
        one, other = shingles(r.a), shingles(r.b)
        true = len(one & other) / len(one | other)
        assert len(r.x) == BINS // 16 and 0 <= r.likeness <= 1 and abs(r.likeness - true) < 0.2
        assert r.likeness == 1 or true < 1
        errors.setdefault(len(one) > 100, []).append(r.likeness - true)
    for found in errors.values():
        assert abs(sum(found) / len(found)) < 0.01
    assert sum(abs(e) for e in errors[True]) / len(errors[True]) < 0.02


def test_texts_without_words_and_repeated_rows(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \n",), ("one",), ("One ",), ("x " * 300000,)], "text string")
    got = [tuple(r) for r in add_fingerprints(texts, {"text": "mark"}).select(as_text(F.col("mark")), likeness(F.col("mark"), F.array().cast("array<bigint>"))).collect()]
    assert got[:3] == [("", 1.0)] * 3 and got[3] == got[4] and [len(mark) for mark, _ in got[3:]] == [BINS] * 3
    assert [same for _, same in got[3:]] == [0.0] * 3
    assert add_fingerprints(texts.limit(0), {"text": "mark"}).count() == 0
