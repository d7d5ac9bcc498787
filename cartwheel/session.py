"""Session settings the pipeline relies on, and where its jobs write."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables written by cut_lineage since the innermost ``without_leftovers`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)

# Raw times carry a literal ' UTC' suffix and dates are UTC calendar dates.
TIME_ZONE = "UTC"
# Event files shrink up to thirtyfold on disk. A task that takes this much groups its rows in memory, without spilling.
SPLIT_BYTES = 8 << 20
# Shuffled rows are cut into this many parts. Spark then joins neighbours up to this size, so tasks follow the size of the data.
SHUFFLE_PARTS = 400
SHUFFLE_BYTES = 32 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so parsing and date_key do not depend on the host, and read and shuffle in small parts."""
    spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    # Spark's defaults are replaced; other choices stand.
    for key, default, size in (
        ("spark.sql.files.maxPartitionBytes", "134217728b", SPLIT_BYTES),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "67108864b", SHUFFLE_BYTES),
    ):
        if spark.conf.get(key) == default:
            spark.conf.set(key, str(size))
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, stream checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir``; the pipeline never falls back to a
    machine-local folder, because executors on other hosts could not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/cartwheel/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return a frame reading it.

    Iterative jobs (k-means passes, sketch then recount) then re-read these
    files instead of recomputing the upstream plan, and a lost executor costs
    a re-read, not a recomputation. A written table takes one job; an eager
    ``checkpoint()`` of an unpersisted plan computes it twice (once to count,
    once to save).
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/cartwheel/lineage/{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows of a few short columns up to this many are broadcast; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def few(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, marked for a broadcast if there are at most ``most``, so that the other side of a join stays where it is."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def without_leftovers(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of ``make`` as a table, then remove the tables that ``cut_lineage`` wrote for it."""
    written: list[str] = []
    token = _written.set(written)
    try:
        made = make()
        _written.reset(token)
        token = None
        return cut_lineage(made)
    finally:
        if token is not None:
            _written.reset(token)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has ended: Spark marks them with a _SUCCESS file at the very end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    marks = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(mark.getPath().getParent().toString() for mark in marks or [])


def make_folder(spark: SparkSession, folder: str) -> str:
    """``folder``, created if it is missing, so that a stream can wait for its first files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return folder
