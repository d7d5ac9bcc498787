import os

import numpy as np
import pytest

import cartwheel.llm.kdtrees as kdtrees
import cartwheel.llm.nearest as nearest
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def plainly(ids, rows, k):
    """Best k rows of every twentieth id by comparing all."""
    out = {}
    for own, query in zip(ids, rows):
        if own % 20 == 0:
            scores = rows @ query
            out[own] = [(i, s) for s, i in sorted((-s, i) for s, i in zip(scores, ids) if i != own)[:k]]
    return {q: [(i, -s) for i, s in found] for q, found in out.items()}


def grouped(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def made_rows():
    """Clustered vectors with repeats, and odd ones that take no part."""
    pick = np.random.default_rng(8)
    rows = (pick.standard_normal((40, 12))[pick.integers(0, 40, 3000)] + 0.3 * pick.standard_normal((3000, 12))).astype(np.float32)
    rows[1000:2000] = rows[7]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    return rows, [(i, r.tolist(), 1, 2) for i, r in enumerate(rows)] + [(20 * (500 + i), x, 1, 2) for i, x in enumerate(odd)]


@pytest.mark.parametrize("shard_rows", [400, 10_000])
def test_tree_search_equals_comparing_all(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(kdtrees, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(kdtrees, "BLOCK_QUERIES", 100)
    rows, table = made_rows()
    frame = spark.createDataFrame(table, SCHEMA)
    want = plainly(np.arange(len(rows)), np.floor(rows.astype(np.float64) * 64).astype(np.int64), 20)
    assert grouped(kdtrees.exact_top(frame, frame.filter("vec_id % 20 = 0"))) == want
    few = frame.filter("vec_id < 5")
    assert len(grouped(kdtrees.exact_top(few, few.filter("vec_id % 20 = 0")))[0]) == 4
    assert kdtrees.exact_top(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("search", [kdtrees.exact_top, nearest.nearest_neighbours])
@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_repeated_rows_count_once(spark, monkeypatch, search, shard_rows):
    for module in (kdtrees, nearest):
        monkeypatch.setattr(module, "SHARD_ROWS", shard_rows)
    rows = np.random.default_rng(3).standard_normal((100, 6)).astype(np.float32)
    table = [(i, r.tolist(), 1, 2) for i, r in enumerate(rows)]
    frame = spark.createDataFrame(table + table[:50] + table[:30], SCHEMA)
    got = grouped(search(frame, frame.filter("vec_id % 20 = 0")))
    assert got.keys() == {0, 20, 40, 60, 80}
    assert all(len({i for i, _ in found}) == len(found) == 20 for found in got.values())


def recall(got, want):
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in found}) / len(found) for q, found in want.items()])


def test_neighbours_reach_recall_on_clustered_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 1000)
    rows, table = made_rows()
    frame = spark.createDataFrame([*table, (20_000, [0.0] * 12, 1, 2)], SCHEMA)
    got = grouped(nearest.nearest_neighbours(frame, frame.filter("vec_id % 20 = 0")))
    want = plainly(np.arange(len(rows)), rows.astype(np.float64), 20)
    assert got.keys() == want.keys() and recall(got, want) >= 0.9
    for query, found in got.items():
        assert query not in [i for i, _ in found] and len(found) == 20
        assert np.allclose([s for _, s in found], [rows[i].astype(float) @ rows[query].astype(float) for i, _ in found])
    few = frame.filter("vec_id < 5")
    assert len(grouped(nearest.nearest_neighbours(few, few.filter("vec_id % 20 = 0")))[0]) == 4
    assert nearest.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_neighbours_reach_recall_on_the_embeddings(spark, size):
    folder = os.path.join(data_root(), size)
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = plainly(np.array([r.vec_id for r in table]), np.array([r.embedding for r in table]), 20)
    assert recall(grouped(nearest.embedding_neighbours(spark, folder)), want) >= 0.93
