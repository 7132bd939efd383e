"""Sorting, top-k and positions.

``top_k`` compiles to ``TakeOrderedAndProject``: every task keeps its own k best rows and only those
reach the final merge, so no full sort happens. ``top_k_per_group`` filters ``row_number() <= k``,
which Spark turns into a partial ``WindowGroupLimit`` before the shuffle; a hot group then sends at
most k rows per task. ``with_position`` numbers a globally sorted result without an unpartitioned
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.runtime import checkpoint_root


def _check_k(k: int) -> None:
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")


def _usable(score: str) -> Column:
    return F.col(score).isNotNull() & ~F.isnan(F.col(score))


def top_k(
    df: DataFrame, score: str, k: int, tie_break: str | Sequence[str], emit: str = "desc"
) -> DataFrame:
    """The k rows with the highest ``score``; ties go to the smaller ``tie_break`` and never add rows.

    Rows with a NULL or NaN score are dropped (Spark would rank NaN above every number).
    ``emit="asc"`` returns the kept rows lowest score first, the order of a drained min-heap;
    ``"desc"`` highest first. ``k < 1`` raises ``ValueError``.
    """
    _check_k(k)
    ties = [tie_break] if isinstance(tie_break, str) else list(tie_break)
    best = df.where(_usable(score)).orderBy(F.desc(score), *[F.asc(t) for t in ties]).limit(k)
    if emit == "asc":
        return best.orderBy(F.asc(score), *[F.desc(t) for t in ties])
    if emit == "desc":
        return best.orderBy(F.desc(score), *[F.asc(t) for t in ties])
    raise ValueError("emit must be 'asc' or 'desc'")


def ranked_top_k(
    df: DataFrame, score: str, k: int, tie_break: str | Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """``top_k`` with a ``rank`` column, 1 for the highest score. The ranking window sees only the
    k kept rows."""
    _check_k(k)
    ties = [tie_break] if isinstance(tie_break, str) else list(tie_break)
    order = [F.desc(score), *[F.asc(t) for t in ties]]
    best = df.where(_usable(score)).orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    score: str,
    k: int,
    tie_break: str | Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Per group, the k rows with the highest ``score`` (ties to the smaller ``tie_break``), with a
    ``rank`` 1..k. Groups with fewer rows keep all of them."""
    _check_k(k)
    groups = [group] if isinstance(group, str) else list(group)
    ties = [tie_break] if isinstance(tie_break, str) else list(tie_break)
    order = Window.partitionBy(*groups).orderBy(F.desc(score), *[F.asc(t) for t in ties])
    return (
        df.where(_usable(score))
        .withColumn(rank_col, F.row_number().over(order))
        .where(F.col(rank_col) <= k)
    )


def sort_by_key_text(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows by the bytes of their comma-joined key text, as a sorted text output lists them:
    ``FRI`` before ``MON``, ``10,0`` before ``2,0``."""
    text = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    return df.orderBy(text)


def with_position(
    df: DataFrame, order: Sequence[Column | str], alias: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number rows 1, 2, 3 ... (``bigint``) in a total ``order`` without sending them to one task.

    The rows are range-partitioned and sorted; each partition counts its rows, a table with one row
    per partition turns the counts into offsets, and each row adds its place within its partition.
    ``order`` must be total (unique), so the numbering is deterministic. The sorted rows are
    checkpointed: dealt out a second time, they could fall into other ranges than those counted.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    tagged = ranged.sortWithinPartitions(*cols).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    position = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    return numbered.select(position.alias(alias), *df.columns)
