"""A folder of Parquet tables with atomic whole-table replacement.

Plain Parquet overwrite deletes the old files before the new ones land, so a
reader can see a half-written table. ``Lakehouse.overwrite`` instead writes
each version into its own folder and then repoints a catalog table at it with
``ALTER TABLE ... SET LOCATION``, a single metadata change: readers of the
table see either the old version or the new one, never a mix.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import new_run_folder, shared_root


class Lakehouse:
    """Named tables under ``root``, registered in their own catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"cartwheel_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    @classmethod
    def lasting(cls, spark: SparkSession, data_dir: str) -> "Lakehouse":
        """The one lakehouse that belongs to an input folder, the same in every job and session.

        Each table so exists once, under one name, and every job replaces or
        extends what earlier jobs left.
        """
        name = sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
        root = f"{shared_root(spark)}/cartwheel/lake-{name}"
        return cls(spark, root, f"cartwheel_{sha256(root.encode()).hexdigest()[:12]}")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lakehouse":
        """A new, empty lakehouse in a fresh folder under the shared checkpoint root."""
        return cls(spark, new_run_folder(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def overwrite(self, df: DataFrame, name: str, label: str = "v") -> DataFrame:
        """Replace table ``name`` whole with ``df`` and return the table as readers now see it.

        ``label`` starts the name of the new version's folder, where ``location`` shows it.
        """
        version = f"{self.path(name)}/_versions/{label}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(version)
        return self.register(name, version, df.schema)

    def register(self, name: str, location: str, schema: T.StructType | None = None) -> DataFrame:
        """Make ``location`` (Parquet files) the current content of table ``name``.

        With ``schema`` the table is declared with it, so Spark does not open
        the new files' footers to infer one.
        """
        if self.exists(name) and (schema is None or _ddl(self.read(name).schema) == _ddl(schema)):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            columns = "" if schema is None else f"({_ddl(schema)}) "
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} {columns}USING parquet LOCATION '{location}'")
        return self.read(name)

    def location(self, name: str) -> str:
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return detail.filter(F.col("col_name") == "Location").select("data_type").first()[0]

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def row_counts(self, names: list[str]) -> DataFrame:
        """table_name, row_count for each named table, as one lazy union of counts."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
