"""Places of rows within ordered groups, found without gathering a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

# monotonically_increasing_id puts the partition above this many bits.
PARTITION_BITS = 33


def matched(rows: DataFrame, more: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null; the keys come from ``rows``."""
    more = more.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    equal = reduce(lambda both, key: both & F.col(key).eqNullSafe(F.col(f"_other_{key}")), keys, F.lit(True))
    return rows.join(more, equal, how).drop(*(f"_other_{key}" for key in keys))


def with_places(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, the row's place from 0 among its group's rows, and ``places``, their number.

    Rows go by ``order``, nulls first; rows equal in it follow in any order. The
    rows are sorted over all tasks, so a group of any size is spread over as
    many tasks as its share asks for, also when all its rows are equal. What
    meets in one task is one row per group and sorted partition.
    """
    ordered = rows.withColumn("_tie", F.monotonically_increasing_id()).sort(*group, *order, "_tie").drop("_tie")
    ordered = cut_lineage(ordered.withColumn("_id", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_id", PARTITION_BITS))
    keys = [*group, "_part"]
    runs = ordered.groupBy(*keys).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    runs = runs.select(*keys, F.sum("_n").over(whole).alias("places"), (
        F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return matched(ordered, runs, keys).select(*rows.columns, (F.col("_id") + F.col("_shift")).alias("place"), "places")
