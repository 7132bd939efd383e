"""Where iterative and streaming jobs keep their state.

Iterative jobs cut their lineage with reliable ``checkpoint()`` into the folder the cluster names
in ``spark.checkpoint.dir`` (or the context's checkpoint directory); streaming queries keep their
offsets and state below it. The folder must be on storage every executor shares. Only a local-mode
session without any setting gets a fresh folder of its own under the system temporary folder,
since on one machine that folder is shared by every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if the session is local and has none."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on storage shared by all executors; "
            "iterative and streaming jobs keep their state there"
        )
    local = tempfile.mkdtemp(prefix="tally-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def state_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of a job named ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a new Parquet table in the shared folder.

    Like ``checkpoint()`` this cuts the lineage. Spark also learns the true size of the rows, where after a
    checkpoint it goes on with its estimate, which multiplies with every join: a loop of joins would soon
    spend its time, and the driver's memory, on numbers of millions of digits.
    """
    spark = df.sparkSession
    path = state_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
