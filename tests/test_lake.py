"""Whole-table replacement and compaction keep batch readers and streams consistent."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.append_table import AppendTable
from cartwheel.sources.lake import Lakehouse
from cartwheel.streaming.runner import run_until_caught_up


def test_overwrite_switches_readers_to_the_new_version_whole(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"))
    first = lake.overwrite(spark.range(5).toDF("x"), "t")
    held = spark.read.parquet(lake.location("t"))
    second = lake.overwrite(spark.range(100, 103).toDF("x"), "t")
    assert sorted(r.x for r in second.collect()) == [100, 101, 102]
    assert sorted(r.x for r in lake.read("t").collect()) == [100, 101, 102]
    # A reader that resolved the old version keeps seeing it whole.
    assert sorted(r.x for r in held.collect()) == [0, 1, 2, 3, 4]
    assert first.columns == ["x"]


def test_lasting_tables_are_replaced_by_later_jobs(spark, scratch_dir):
    Lakehouse.lasting(spark, f"{scratch_dir}/shop").overwrite(spark.range(5).toDF("x"), "t")
    lake = Lakehouse.lasting(spark, f"{scratch_dir}/shop/")
    assert lake.overwrite(spark.range(2).select(F.col("id").cast("string").alias("y")), "t").columns == ["y"]
    assert [t.name for t in spark.catalog.listTables(lake.database)] == ["t"] and lake.read("t").count() == 2
    assert Lakehouse.lasting(spark, f"{scratch_dir}/other").database != lake.database


def _appended(spark, folder):
    table = AppendTable(spark, folder, T.StructType([T.StructField("x", T.LongType())]))
    return table, lambda frame: sorted(r.x for r in frame.collect())


def test_compaction_copies_into_fewer_files_with_the_same_rows(spark):
    table, values = _appended(spark, tempfile.mkdtemp(prefix="appends-"))
    table.compact()
    assert values(table.read()) == []
    table.append(spark.range(1000).toDF("x").repartition(20))
    table.compact(target_file_bytes=1024 * 1024)
    assert len(table.read().inputFiles()) == 1 and values(table.read()) == list(range(1000))
    table.append(spark.range(1000, 1005).toDF("x"))
    assert values(table.read()) == list(range(1005))
    table.compact()
    table.compact()
    assert len(table.read().inputFiles()) == 1 and values(table.read()) == list(range(1005))


def test_a_stream_gets_each_row_once_across_compactions(spark):
    folder = tempfile.mkdtemp(prefix="appends-")
    table, values = _appended(spark, folder)

    def caught_up():
        writer = table.stream().writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
        run_until_caught_up(writer, f"{folder}/seen")
        return values(spark.read.schema(table.schema).parquet(f"{folder}/seen"))

    table.append(spark.range(3).toDF("x"))
    assert caught_up() == [0, 1, 2]
    table.append(spark.range(2).toDF("x"))  # equal rows, loaded again before the compaction
    table.compact()
    table.append(spark.range(5, 7).toDF("x"))
    assert caught_up() == [0, 0, 1, 1, 2, 5, 6] == values(table.read())
    table.compact()
    assert caught_up() == [0, 0, 1, 1, 2, 5, 6]
