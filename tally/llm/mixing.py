"""Mixing sources to target weights by Poisson replication.

Every row is repeated a random number of times, Poisson-distributed with the repetition rate that
brings its source to its target weight, and the copies are dealt out in a global random order. The
draws come from hashes of a seed and the row's key, so a repeated or recomputed task draws the same
numbers. Everything is a DataFrame expression; only per-source counts are aggregated, and the rows
are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.runtime import checkpoint_root

# Highest mean of one Poisson draw. A larger rate is the sum of several draws, so the inverted
# distribution stays short however rare a source is.
MEAN_PER_DRAW = 4.0
# P(X > 40) is below the resolution of a double for a mean of 4.
MOST_PER_DRAW = 40
# Rates of at most this many sources are broadcast; beyond it Spark picks the join.
BROADCAST_SOURCES = 10_000


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _poisson(mean: Column, uniform: Column) -> Column:
    """Smallest count whose cumulative Poisson probability exceeds ``uniform``."""
    start = F.struct(
        F.lit(0).alias("count"), F.exp(-mean).alias("term"), F.exp(-mean).alias("total")
    )

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        passed = state["total"] > uniform
        return F.struct(
            F.when(passed, state["count"]).otherwise(k).alias("count"),
            term.alias("term"),
            F.when(passed, state["total"]).otherwise(state["total"] + term).alias("total"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_DRAW)), start, step, lambda state: state["count"])


def repetition_rates(df: DataFrame, weights: Mapping[str | None, float] | float, source_col: str = "source") -> DataFrame:
    """``source, rate``: mean copies per row that bring every source to its weight.

    ``weights`` gives each source's share of the result (scaled to sum to 1 over the sources that
    have rows; a source without a weight gets none), or one exponent: shares in proportion to the
    source's rows raised to it, 1 keeping the mixture and 0 making all sources equal. The expected
    size of the result is that of ``df``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    counts = df.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if isinstance(weights, Mapping):
        given = spark.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()], "given string, weight double"
        )
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select(
            "source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    else:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(float(weights))))
    weighted = weighted.checkpoint()
    rows, weight = weighted.agg(F.sum("n"), F.sum("weight")).first()
    if rows and not weight:
        raise ValueError("no source that has rows has a weight above 0")
    return weighted.select("source", (F.col("weight") / F.col("n") * F.lit((rows or 0) / (weight or 1.0))).alias("rate"))


def mix_sources(
    df: DataFrame,
    weights: Mapping[str | None, float] | float,
    key_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """The rows of ``df``, each repeated or left out at random, in a global random order.

    Null counts as a source of its own. Rows with equal keys draw equal numbers of copies, so
    ``key_col`` should identify a row. Columns are unchanged. An empty table gives an empty one.
    """
    rates = repetition_rates(df, weights, source_col).toDF("_source", "_rate")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # The row travels as one struct, so its column names cannot clash with those used here.
    rows = df.select(F.struct("*").alias("row"), F.col(key_col).alias("key"), F.col(source_col).alias("source"))
    draws = (
        rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .where("_rate > 0")
        .withColumn("draws", F.ceil(F.col("_rate") / MEAN_PER_DRAW).cast("int"))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "draws")))
    )
    copies = _poisson(F.col("_rate") / F.col("draws"), _uniform(F.lit(seed), F.col("key"), F.col("draw")))
    return (
        draws.select("row", "key", "draw", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "_"))
        .select("row", F.xxhash64(F.lit(seed), "key", "draw", "copy").alias("order"))
        .repartition("order")
        .sortWithinPartitions("order")
        .select("row.*")
    )
