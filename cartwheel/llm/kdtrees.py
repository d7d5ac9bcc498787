"""Exact top-k search by inner product with a KD-tree per shard.

Nodes split at the median of their widest dimension and keep the tight box of
their rows. The largest inner product that a box can hold bounds what its rows
can score, so a query opens nodes best first and stops when the next bound
lies below its k-th score. Each query first searches the shard of its own row;
the k-th score found there is handed on to all other shards, which only return
rows that can still enter the result.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.batches import table
from cartwheel.llm.vectors import BLOCK_QUERIES, SHARD_ROWS, best, deal, everywhere, search_groups, top, usable
from cartwheel.session import cut_lineage

LEAF_ROWS = 512


class Tree:
    """Boxes and children of all nodes; a leaf has the positions of its rows instead of children."""

    def __init__(self, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.low, self.high, self.below = [], [], []
        self._grow(rows, np.arange(len(rows)), leaf_rows)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, rows: np.ndarray, at: np.ndarray, leaf_rows: int) -> int:
        inside = rows[at]
        low, high = inside.min(axis=0), inside.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.below.append(None)
        node, widest = len(self.below) - 1, int(np.argmax(high - low))
        if len(at) <= leaf_rows or low[widest] == high[widest]:
            self.below[node] = at
        else:
            middle = len(at) // 2
            order = np.argpartition(inside[:, widest], middle)
            self.below[node] = (self._grow(rows, at[order[:middle]], leaf_rows), self._grow(rows, at[order[middle:]], leaf_rows))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product that each query could have with a point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search_tree(k: int):
    """A search for the k highest inner products other than the query's own row, ties to the smaller id."""

    def search(ids, rows, asked, queries, bounds):
        # Sums of integers below 2^53 are exact in doubles; larger ones are summed as integers.
        largest = max(np.abs(rows).max(), np.abs(queries).max())
        if largest**2 * rows.shape[1] >= 2**53:
            rows, queries = rows.astype(np.int64), queries.astype(np.int64)
        tree = Tree(rows)
        leaves = {node: (rows[at], ids[at], at) for node, at in enumerate(tree.below) if isinstance(at, np.ndarray)}
        out = ([], [], [])
        for number, (own, query, bound, boxes) in enumerate(zip(asked, queries, bounds, tree.bounds(queries))):
            heap, found, places, scores = [(-boxes[0], 0)], *(np.zeros(0, dtype=t) for t in (np.int64, np.int64, rows.dtype))
            while heap and -heap[0][0] >= bound:
                node = heappop(heap)[1]
                if node in leaves:
                    inside, names, at = leaves[node]
                    products = inside @ query
                    good = np.flatnonzero((products >= bound) & (names != own))
                    found, places = np.concatenate((found, names[good])), np.concatenate((places, at[good]))
                    scores = np.concatenate((scores, products[good]))
                    if len(found) >= k:
                        chosen = top(found, scores, k)
                        found, places, scores = found[chosen], places[chosen], scores[chosen]
                        bound = max(bound, scores[-1])
                else:
                    for child in tree.below[node]:
                        heappush(heap, (-boxes[child], child))
            out[0].append(np.full(len(places), number))
            out[1].append(places)
            out[2].append(scores)
        return tuple(np.concatenate(x) for x in out)

    return search


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows with the highest integer inner product for each query.

    Components become floor(scale * x). ``queries`` are rows of ``vectors``; a
    query never finds its own row, and all rows are returned if fewer than k
    remain. Repeated rows count once, as queries and as results. Null vectors and those with null or non-finite components take no
    part. Scores beyond 2^53 are rounded to doubles.
    """
    whole = lambda rows: usable(rows).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    rows, shards = deal(whole(vectors), "shard", vectors.count(), SHARD_ROWS)
    asked, blocks = deal(whole(queries).distinct(), "block", queries.count(), BLOCK_QUERIES)
    home = deal(asked, "home", shards * SHARD_ROWS, SHARD_ROWS)[0]
    rows, search = everywhere(rows, "block", blocks), search_tree(k)

    first = cut_lineage(search_groups(rows, home.withColumnRenamed("home", "shard").withColumn("bound", F.lit(None).cast("double")), search))
    if shards > 1:
        kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
        bounded = home.join(kth.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        others = everywhere(bounded, "shard", shards).filter("shard != home").drop("home")
        first = first.union(search_groups(rows, others, search))
    return best(first, k).withColumn("score", F.col("score").cast("long"))


def embedding_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring ``embeddings``, in whole numbers, of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return exact_top(vectors, vectors.filter("vec_id % 20 = 0"))
