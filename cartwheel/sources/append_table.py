"""An append-only table that can be compacted while streams follow it.

    <root>/loads/generation=1, 2, ...       rows as they were appended; streams read these
    <root>/compacted/generation=1, 2, ...   all rows up to that generation in few large files

A compaction copies the rows and ends the generation; later appends start the
next one. Batch readers take the newest complete copy and the loads after it.
Spark marks a copy as complete with its very last step, so readers see either
the old files or the new ones. Streams never look at copies: for them a
compaction did not happen, and a checkpoint stays good for ever.

Appends and compactions take turns; readers and streams need not wait. Loads
stay until no stream needs them any more, which only their owner can know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import finished_folders, make_folder

TARGET_FILE_BYTES = 128 * 1024 * 1024


class AppendTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.loads = make_folder(spark, f"{self.root}/loads")

    def _compacted(self) -> int:
        """The last generation that a complete copy covers; 0 before the first compaction."""
        copies = finished_folders(self.spark, f"{self.root}/compacted/generation=*")
        return max((int(path.rpartition("=")[2]) for path in copies), default=0)

    def append(self, rows: DataFrame, max_rows_per_file: int = 0) -> None:
        writer = rows.select(*self.schema.names).write.mode("append").option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(f"{self.loads}/generation={self._compacted() + 1}")

    def files(self) -> list[str]:
        """The folders that hold the table's rows for a batch reader."""
        covered = self._compacted()
        copy = [f"{self.root}/compacted/generation={covered}"] if covered else []
        return copy + finished_folders(self.spark, f"{self.loads}/generation={covered + 1}")

    def read(self) -> DataFrame:
        folders = self.files()
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def stream(self) -> DataFrame:
        """All rows from the first load on, each once, also across compactions."""
        loads = self.spark.readStream.schema(T.StructType([*self.schema, T.StructField("generation", T.IntegerType())]))
        return loads.parquet(self.loads).select(*self.schema.names)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Copy the table into files of about ``target_file_bytes``, or one if it is smaller. Nothing new, no copy."""
        folders, generation = self.files(), self._compacted() + 1
        if not finished_folders(self.spark, f"{self.loads}/generation={generation}"):
            return
        listing = self.spark.read.format("binaryFile").load(folders).agg(F.sum("length")).first()
        # Scan partitions are merged without a shuffle.
        rows = self.read().coalesce(max(1, int(listing[0] or 0) // target_file_bytes))
        rows.write.mode("overwrite").parquet(f"{self.root}/compacted/generation={generation}")
