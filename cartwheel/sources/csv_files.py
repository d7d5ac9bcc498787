"""Monthly CSV export files: numbered lines, the nine-field event scan and rejects.

Files are read as text so that every line keeps its file and line number,
which Spark's CSV reader cannot report. Line numbers are computed without
pulling a file through one task: each file split is scanned in parallel, the
lines of each split are counted, and a running total over the (few) splits of
a file gives the first line number of every split.

Only a newline ends a line; one carriage return before it belongs to the line
end. A line is cut into fields once, and both the field count and the values
come from those fields. A field wholly in double quotes may hold commas and
doubled quotes; any other quote is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schema import RAW_FIELDS

# Possessive repeats keep the match linear and flat for fields of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text lines of CSV files with file path and split offset; only LF ends a line."""
    reader = spark.read.format("text").option("lineSep", "\n")
    df = reader.load(paths if isinstance(paths, list) else [paths])
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Adds line_no, the 1-based line number within the file, to ``read_lines`` output.

    Within one scan task rows keep file order, and monotonically_increasing_id
    is (task id, row index); a split's lines are contiguous in its task, so
    line index within a split = id - smallest id of that split. The per-split
    summary (one row per file split) carries the running line offset.
    """
    tagged = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = tagged.groupBy("file_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_block", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(offsets, ["file_path", "_block"])
    line_no = F.col("_offset") + (F.col("_id") - F.col("_first_id")) + 1
    return joined.select("file_name", line_no.cast("bigint").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line"))


def split_fields(line: Column) -> Column:
    """The line's comma-separated fields as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(field)


def bind_fields(line: Column) -> Column:
    """Struct of the nine event fields of a line; empty fields are ''."""
    fields = split_fields(line)
    return F.struct(*[_unquote(fields[i]).alias(c) for i, c in enumerate(RAW_FIELDS)])


def data_lines(numbered: DataFrame) -> DataFrame:
    """Numbered lines minus each file's header (line 1, BOM included) and blank lines, with field_count."""
    return numbered.filter((F.col("line_no") > 1) & (F.col("line") != "")).withColumn(
        "field_count", F.size(split_fields(F.col("line")))
    )


def events_from_lines(lines: DataFrame) -> DataFrame:
    """Nine-string raw events from data lines with exactly nine fields."""
    good = lines.filter(F.col("field_count") == len(RAW_FIELDS))
    return good.select(bind_fields(F.col("line")).alias("_e")).select("_e.*")


def rejects_from_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line, field_count of data lines that do not have nine fields."""
    return lines.filter(F.col("field_count") != len(RAW_FIELDS)).select(
        "file_name", "line_no", "line", "field_count"
    )


def csv_event_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw event rows from CSV export files, fields bound by position, empty fields as ''."""
    return events_from_lines(data_lines(number_lines(read_lines(spark, paths))))


def csv_rejects(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV data lines that cannot be bound to the nine-field layout."""
    return rejects_from_lines(data_lines(number_lines(read_lines(spark, paths))))


REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("field_count", T.IntegerType()),
    ]
)
