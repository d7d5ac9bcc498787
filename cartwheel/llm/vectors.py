"""Searching every row of a vector table for a set of query rows, in blocks.

Rows are dealt over shards and queries over blocks, both of bounded size, and
each pair of shard and block is one group. A group finds its queries' best
rows with an index built over the shard; the best of all shards are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16384
BLOCK_QUERIES = 8192

# (row ids, row vectors, query ids, query vectors, query bounds) to (query number, row number, score) arrays.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, zero_too: bool = True) -> DataFrame:
    """vec_id, vector (doubles) and dims of the rows without null or non-finite components, or all zeros if unwanted."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    if not zero_too:
        kept = kept.filter(F.exists("embedding", lambda x: x != 0))
    return kept.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("dims"))


def deal(rows: DataFrame, column: str, total: int, size: int) -> tuple[DataFrame, int]:
    """Add ``column``, the row's part by hash of its id, with about ``size`` rows a part; also the number of parts."""
    parts = max(1, -(-total // size))
    return rows.withColumn(column, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")), parts


def everywhere(rows: DataFrame, column: str, parts: int) -> DataFrame:
    """Repeat each row for every part."""
    return rows.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def _matrix(group: pa.Table) -> np.ndarray:
    flat = group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(group.num_rows, -1)


def _without_repeats(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each repeated row once. Equal rows have one id, so they are always in one group."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    kept = np.unique(np.column_stack((ids, vectors.view(np.int64))), axis=0, return_index=True)[1]
    return ids[kept], vectors[kept]


def search_groups(rows: DataFrame, queries: DataFrame, search: Search) -> DataFrame:
    """query_id, vec_id and score of what ``search`` finds in each group of (dims, shard, block).

    Queries only meet rows of their own length. ``queries`` has a column
    ``bound``: the score that a row must reach to matter, or null. A repeated
    row is found once; queries must not repeat.
    """

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not one.num_rows or not other.num_rows:
            return pa.Table.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        ids, asked = (t.column("vec_id").to_numpy() for t in (one, other))
        ids, vectors = _without_repeats(ids, _matrix(one))
        bounds = other.column("bound").to_numpy()
        at, found, scores = search(ids, vectors, asked, _matrix(other), np.where(np.isnan(bounds), -np.inf, bounds))
        return pa.Table.from_arrays([pa.array(asked[at]), pa.array(ids[found]), pa.array(scores.astype(np.float64))], names)

    key = ["dims", "shard", "block"]
    queries = queries.toDF(*queries.columns)  # both sides may come from one table
    return rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(run, "query_id long, vec_id long, score double")


def best(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k highest scores, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, ties to the smaller id."""
    if len(scores) > 4 * k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= cut)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]
