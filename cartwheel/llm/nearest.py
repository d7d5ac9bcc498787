"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts the space into buckets by a few random projections of equal
step width. A query visits buckets in the order of their estimated chance to
hold a neighbour: how likely a vector at the distance of the k-th neighbour
found so far falls into the bucket. It stops when a neighbour at that distance
is missed with a chance of at most ``MISS`` in the best table, so near and far
neighbours alike are found, at more or less cost. Candidates of all
tables are merged and ranked by their exact inner product.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.batches import table
from cartwheel.llm.vectors import BLOCK_QUERIES, SHARD_ROWS, best, deal, everywhere, search_groups, usable

TABLES, PROJECTIONS, STEP = 2, 4, 1.5
MISS = 0.1


class Buckets:
    """Hash tables over the rows of one shard."""

    def __init__(self, rows: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP):
        self.rows = rows
        lengths = np.einsum("ij,ij->i", rows, rows)
        # One more component makes all rows equally long; then the largest inner product is the smallest distance.
        self.longest = float(lengths.max())
        even = np.column_stack((rows, np.sqrt(np.maximum(self.longest - lengths, 0))))
        draw = np.random.default_rng(11)
        self.step = step * np.sqrt(self.longest) or 1.0
        self.tables = []
        for _ in range(tables):
            directions, offset = draw.standard_normal((even.shape[1], projections)), draw.random(projections)
            cells = np.floor(even @ directions / self.step + offset).astype(np.int64)
            buckets, bucket_of = np.unique(cells, axis=0, return_inverse=True)
            order = np.argsort(bucket_of.ravel(), kind="stable")
            edges = np.concatenate(([0], np.cumsum(np.bincount(bucket_of.ravel(), minlength=len(buckets)))))
            self.tables.append((directions[:-1], offset, buckets, order, edges))
        self.sizes = np.concatenate([np.diff(edges) for _, _, _, _, edges in self.tables])

    def chances(self, query: np.ndarray, distance: float) -> list[np.ndarray]:
        """Per table: each bucket's chance to hold a vector at the distance from the query."""
        out = []
        for directions, offset, buckets, _, _ in self.tables:
            low = (buckets - offset) * self.step - query @ directions
            normal = 1 / (1 + np.exp(np.clip(np.stack((low, low + self.step)) * (-1.702 / distance), -60, 60)))
            chance = np.prod(np.maximum(normal[1] - normal[0], 1e-12), axis=1)
            out.append(chance / chance.sum())
        return out

    def visits(self, query: np.ndarray, distance: float, miss: float, least: int) -> list[np.ndarray]:
        """Per table, the buckets to visit until the chance to miss a neighbour is small and ``least`` rows are seen."""
        chances = self.chances(query, distance)
        edges = np.cumsum([0, *(len(c) for c in chances)])
        chance = np.concatenate(chances)
        order = np.argsort(-chance)
        missed, seen = np.ones(len(order)), np.cumsum(self.sizes[order])
        for start, end in pairwise(edges):
            # Projections of one neighbour are alike in all tables, so the best table's chance counts.
            missed = np.minimum(missed, 1 - np.cumsum(np.where((order >= start) & (order < end), chance[order], 0)))
        enough = (missed <= miss) & (seen >= least)
        order = np.sort(order[: int(np.argmax(enough)) + 1] if enough.any() else order)
        return [order[(order >= start) & (order < end)] - start for start, end in pairwise(edges)]

    def distance(self, query: np.ndarray, score: float) -> float:
        return float(np.sqrt(max(query @ query + self.longest - 2 * score, 1e-12)))


def search_buckets(k: int, miss: float = MISS):
    """A search for the k largest inner products other than the query's own row."""

    def search(ids, rows, asked, queries, bounds):
        buckets = Buckets(rows)
        visited = [np.zeros((len(queries), len(t[2])), dtype=bool) for t in buckets.tables]
        bounds = bounds.copy()
        for number, (own, query) in enumerate(zip(asked, queries)):
            # A first look at the likeliest buckets tells how far the k-th neighbour is at most.
            halfway = buckets.distance(query, 0.5 * np.sqrt(buckets.longest * (query @ query)))
            first = buckets.visits(query, halfway, 1.0, 5 * k)
            seen = np.unique(np.concatenate([members[edges[b] : edges[b + 1]] for (_, _, _, members, edges), some in
                                             zip(buckets.tables, first) for b in some]))
            scores = rows[seen[ids[seen] != own]] @ query
            if len(scores) >= k:
                bounds[number] = max(bounds[number], np.partition(scores, len(scores) - k)[len(scores) - k])
                some = buckets.visits(query, buckets.distance(query, bounds[number]), miss, 5 * k)
            else:
                some = [slice(None)] * len(visited)
            for mark, chosen in zip(visited, some):
                mark[number, chosen] = True
        # Each bucket meets all queries that visit it at once; what a bound rules out is dropped there.
        found = ([], [], [])
        slack = bounds - 1e-9 * np.abs(bounds)
        for mark, (_, _, _, members, edges) in zip(visited, buckets.tables):
            for bucket in range(mark.shape[1]):
                who, inside = np.flatnonzero(mark[:, bucket]), members[edges[bucket] : edges[bucket + 1]]
                scores = queries[who] @ rows[inside].T
                at, row = np.nonzero(scores >= slack[who, None])
                for part, values in zip(found, (who[at], inside[row], scores[at, row])):
                    part.append(values)
        number, row, score = (np.concatenate(x) for x in found)
        pair = np.unique(number * len(rows) + row, return_index=True)[1]
        pair = pair[ids[row[pair]] != asked[number[pair]]]
        pair = pair[np.lexsort((ids[row[pair]], -score[pair], number[pair]))]
        place = np.arange(len(pair)) - np.searchsorted(number[pair], number[pair])
        pair = pair[place < k]
        return number[pair], row[pair], np.einsum("ij,ij->i", queries[number[pair]], rows[row[pair]])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows with the largest inner product found for each query.

    Both tables have vec_id and embedding; a query never finds the row of its
    own vec_id. Null and zero vectors, and those with null or non-finite
    components, take no part. Repeated rows count once, as queries and as
    results. With at most k candidates all are returned.
    """
    rows, asked = usable(vectors, zero_too=False), usable(queries, zero_too=False).distinct()
    rows, shards = deal(rows, "shard", vectors.count(), SHARD_ROWS)
    asked, blocks = deal(asked.withColumn("bound", F.lit(None).cast("double")), "block", queries.count(), BLOCK_QUERIES)
    return best(search_groups(everywhere(rows, "block", blocks), everywhere(asked, "shard", shards), search_buckets(k)), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
