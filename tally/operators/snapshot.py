"""Latest-row-per-key selection and duplicate removal.

Both are aggregations, not windows: ``max_by`` and ``first`` combine partially before the shuffle,
so a key listed millions of times (a re-crawled video, a heavy rater) costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` value, keeping ``cols`` (default: all columns).

    Rows tying on the key and ``order`` are expected to be equal, so which one wins does not matter.
    Rows with a NULL ``order`` never win over rows with a value.
    """
    keep = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    if order not in keep:
        keep.append(order)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*keep), F.col(order)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in keep])


def distinct_rows(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Collapse rows equal in every column. When ``identity`` columns already determine the whole
    row, grouping by them alone is cheaper and gives the same result."""
    if identity is None:
        return df.dropDuplicates()
    return df.dropDuplicates(list(identity))
