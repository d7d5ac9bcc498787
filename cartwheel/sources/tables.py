"""Reading the pipeline's Parquet input tables from a folder.

The raw tables have fixed schemas, so they are read with them: Spark then
skips schema inference (a job that opens file footers) and the columns are
checked by name and type at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schema import RAW_FIELDS, RAW_SCHEMA

ARRIVALS_SCHEMA = T.StructType([T.StructField("run_no", T.IntegerType(), True)] + list(RAW_SCHEMA.fields))

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_path(folder, name))


def files_mark(spark: SparkSession, folder: str, name: str = "shop_events") -> str:
    """A short text that changes with the names, sizes or times of a table's files; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(_path(folder, name))
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"files{state[0]}-{(state[1] or 0) & (1 << 64) - 1:016x}"


def raw_events(spark: SparkSession, folder: str, name: str = "shop_events") -> DataFrame:
    """The raw event table: nine nullable strings."""
    return read_table(spark, folder, name, RAW_SCHEMA).select(*RAW_FIELDS)


def arrivals(spark: SparkSession, folder: str, name: str = "bronze_arrivals") -> DataFrame:
    """Rows appended to the raw table by later load runs: run_no plus the nine fields."""
    return read_table(spark, folder, name, ARRIVALS_SCHEMA).select("run_no", *RAW_FIELDS)


def bus_messages(spark: SparkSession, folder: str, name: str = "bus_messages") -> DataFrame:
    """The event topic's messages as a table."""
    from cartwheel.sources.topic import MESSAGE_SCHEMA

    return read_table(spark, folder, name, MESSAGE_SCHEMA)


def csv_lines(spark: SparkSession, folder: str, name: str = "csv_lines") -> DataFrame:
    """CSV export files as (file_name, line_no, line) rows."""
    return read_table(spark, folder, name, CSV_LINES_SCHEMA)
