"""Ordered-sequence helpers that stay distributed when one key is huge.

A window partitioned by product or user alone sends every row of that key to
one task; a product holding a tenth of all events would then be sorted by a
single core. ``sequence_positions`` instead sorts within (key, chunk) windows,
where the chunk is a coarse slice of the order (an hour of event time by
default), and stitches chunks together through a small per-chunk summary:

* the row's 1-based position within its key = rows in earlier chunks + its
  position within the chunk, and
* the previous row = the previous row in the chunk, or the last row of the
  nearest earlier chunk.

The summary has one row per (key, chunk), so its per-key window is small even
for the hottest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_positions(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column,
    carry: list[str],
    descending: bool = False,
) -> DataFrame:
    """Adds ``_pos`` (position within key in the given order) and ``_prev`` (struct of ``carry``
    from the previous row, NULL for the first row).

    ``chunk`` must be monotone in ``order`` (e.g. the hour of the first order column).
    """
    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]
    chunk_sort = F.col("_chunk").desc() if descending else F.col("_chunk").asc()
    rows = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*sort)
    local = rows.withColumn("_i", F.row_number().over(in_chunk)).withColumn(
        "_prev_local", F.lag(F.struct(*carry)).over(in_chunk)
    )
    order_key = F.struct(*[F.col(c) for c in order])
    last = (F.min_by if descending else F.max_by)(F.struct(*carry), order_key)
    summary = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    across = Window.partitionBy(*keys).orderBy(chunk_sort)
    summary = summary.select(
        *keys,
        "_chunk",
        (F.sum("_n").over(across) - F.col("_n")).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_chunk"),
    )
    joined = local.join(summary, [*keys, "_chunk"])
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_i")).alias("_pos"),
        F.coalesce("_prev_local", "_prev_chunk").alias("_prev"),
    )


def hour_chunk(ts: str) -> Column:
    """Hourly chunks of a timestamp column."""
    return F.date_trunc("hour", F.col(ts))
