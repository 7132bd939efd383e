"""Result tables that streaming jobs keep current.

A *change-log table* is a Parquet folder with one sub-folder per micro-batch (``batch_id=<id>``)
holding the rows that batch changed. A batch rewrites only its own sub-folder, so replaying a batch
after a failure replaces its output instead of adding it twice; together with the query's
checkpoint this gives exactly-once results. Readers take, per key, the row of the latest batch.
A *merged table* is such a log whose rows can be combined in any grouping, such as sums or latest rows:
each batch adds its own partial result, readers combine them, and from time to time all parts so far are
combined into a new version. No query state is needed, whatever the number of keys.

A *version* is a sub-folder that counts once Spark has marked it as complete. Readers take the latest
complete one, so they find a whole table at any time, also while the next is being written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.snapshot import latest_by

# Batches between two versions of a merged table.
BATCHES_PER_VERSION = 50


def append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's changed rows under ``path/batch_id=<batch_id>``, replacing any earlier
    attempt of the same batch."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_changes(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, the row written by the latest batch."""
    log = spark.read.parquet(path)
    return latest_by(log, list(keys), "batch_id").drop("batch_id")


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The number of the latest complete version below ``path``; none if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version=*/_SUCCESS")) or []
    return max((int(mark.getPath().getParent().getName().split("=")[1]) for mark in marks), default=None)


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write the whole table as a new version, which readers take once it is complete."""
    df.write.mode("overwrite").parquet(f"{path}/version={version}")


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version below {path}")
    return spark.read.parquet(f"{path}/version={version}")


def add_part(part: DataFrame, batch_id: int, path: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add one batch's partial result to a merged table; ``merge`` combines the rows of several parts."""
    spark = part.sparkSession
    append_changes(part, batch_id, f"{path}/parts")
    if (batch_id + 1) % BATCHES_PER_VERSION == 0 and (latest_version(spark, f"{path}/merged") or -1) < batch_id:
        write_version(read_merged(spark, path, merge), f"{path}/merged", batch_id)


def read_merged(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current merged table: its latest version combined with the parts of later batches."""
    parts = spark.read.parquet(f"{path}/parts")
    version = latest_version(spark, f"{path}/merged")
    if version is None:
        return merge(parts.drop("batch_id"))
    later = parts.where(F.col("batch_id") > version).drop("batch_id")
    return merge(later.unionByName(spark.read.parquet(f"{path}/merged/version={version}")))
