"""Streaming jobs: results equal the batch jobs, and a stopped query resumes from its checkpoint
without losing or double-counting rows."""

from __future__ import annotations

import os
import tempfile

from conftest import rows
from pyspark.sql import functions as F
from tally.plans import trips as T
from tally.sources.tables import SCHEMAS, read_stream_table
from tally.streaming import tables as streaming_tables


def _land(df, folder, pieces):
    """Append ``df`` to ``folder`` in ``pieces`` files, as if they arrived one after another."""
    for k in range(pieces):
        df.where(F.abs(F.xxhash64(*df.columns)) % pieces == k).coalesce(1).write.mode("append").parquet(folder)


def test_readers_find_a_whole_version_during_a_write(spark):
    path = f"{tempfile.mkdtemp(prefix='tally-versions-')}/table"
    streaming_tables.write_version(spark.range(5), path, 9)
    os.makedirs(f"{path}/version=10")  # a write that has not finished
    assert streaming_tables.latest_version(spark, path) == 9
    assert streaming_tables.read_version(spark, path).count() == 5
    streaming_tables.write_version(spark.range(7), path, 10)
    assert streaming_tables.read_version(spark, path).count() == 7


def test_small_files_share_a_batch(spark, tmp_path):
    trips = [(f"B{n}", "1/1/2015", 1, n) for n in range(12)]
    spark.createDataFrame(trips, SCHEMAS["trips"]).repartition(6).write.parquet(f"{tmp_path}/trips.parquet")

    def batches(**options) -> int:
        stream = read_stream_table(spark, str(tmp_path), "trips", **options)
        query = stream.writeStream.format("noop").option("checkpointLocation", tempfile.mkdtemp()).trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    assert batches() == 1
    assert batches(files_per_batch=1) == 6
