"""Readers of the typed Parquet tables the jobs run on.

Every job names only the columns it uses, so Catalyst prunes the rest at the scan and pushes its
filters into the Parquet reader. Tables are addressed as ``<tables_dir>/<name>.parquet``; the folder
is always an argument, never a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of the typed tables. Passing the schema skips footer-based inference on large folders.
SCHEMAS = {
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "ratings": (
        "user_id BIGINT, movie_id BIGINT, rating INT, rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "trips": "base STRING, trip_date STRING, active_vehicles INT, trips INT",
    "videos": (
        "video_id STRING, uploader STRING, age_days INT, category STRING, length_sec INT, "
        "views BIGINT, rating DOUBLE, n_ratings INT, n_comments INT, related ARRAY<STRING>, "
        "crawled_at TIMESTAMP"
    ),
    "matrix_cells": "matrix STRING, i BIGINT, j BIGINT, v BIGINT",
    "feed_lines": "file_name STRING, line_no BIGINT, value STRING",
}
# Parquet bytes that a streaming query reads in one micro-batch.
BYTES_PER_BATCH = 256 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema (or inferred, for other tables)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def _is_single_file(spark: SparkSession, path: str, schema: str) -> bool:
    """True when ``path`` names one file rather than a folder of files."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("://")[-1])


def read_stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """The same table as a streaming source: each Parquet file that lands in it is read once.

    A micro-batch takes files up to ``BYTES_PER_BATCH``, one at least, so many small files cost no more
    batches than a few large ones; with ``files_per_batch`` it takes at most so many files instead. A table
    stored as a single file is watched through its folder with a file-name filter."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if not _is_single_file(spark, path, SCHEMAS[name]):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
