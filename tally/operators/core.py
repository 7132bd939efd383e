"""General building blocks: exploding lists, tag filters, grouped counts, sums, means and products.

Each takes column names as arguments and returns a lazy DataFrame. Aggregations are written so that
Spark computes a partial aggregate before the shuffle (map-side combine): a hot key then costs one
partial row per task, not one shuffled row per input row.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.dates import weekday_name
from tally.functions.exact import exact_sum
from tally.functions.text import last_field


def explode_tags(df: DataFrame, col: str, alias: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the array ``col``; an empty or null list gives no row."""
    return df.select(*keep, F.explode(col).alias(alias))


def filter_by_tag(df: DataFrame, col: str, tag: str) -> DataFrame:
    """Rows whose array ``col`` holds ``tag`` as a whole element (case-sensitive), each row once."""
    return df.where(F.array_contains(col, F.lit(tag)))


def with_weekday(df: DataFrame, date_col: str, alias: str = "weekday", thursday: str = "THR") -> DataFrame:
    """Add the upper-case three-letter weekday of a DATE column; Thursday is ``thursday``."""
    return df.withColumn(alias, weekday_name(date_col, thursday))


def with_last_field(df: DataFrame, col: str, sep: str, alias: str) -> DataFrame:
    """Add the text after the last ``sep`` of ``col`` (the whole text when ``sep`` is absent)."""
    return df.withColumn(alias, last_field(col, sep))


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sum_by(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], aliases: Sequence[str] | None = None
) -> DataFrame:
    """Exact 64-bit sums of one or more integer measures per key, in one pass; overflow raises."""
    names = list(aliases) if aliases is not None else list(measures)
    return df.groupBy(*keys).agg(
        *[exact_sum(m, f"sum of {m}").alias(a) for m, a in zip(measures, names, strict=True)]
    )


def mean_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str = "avg") -> DataFrame:
    """Arithmetic mean of ``measure`` per key, as a double."""
    return df.groupBy(*keys).agg(F.avg(measure).cast("double").alias(alias))


def truncated_mean(measure: Column | str) -> Column:
    """Aggregate: integer sum divided by count, cut toward zero, widened to double."""
    m = F.col(measure) if isinstance(measure, str) else measure
    total = exact_sum(m, "sum of ratings")
    return F.when(F.count(m) > 0, (total - total % F.count(m)) / F.count(m)).cast("double")


def truncated_mean_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str = "avg") -> DataFrame:
    """Per key: integer sum divided by count, cut toward zero, then widened to double."""
    return df.groupBy(*keys).agg(truncated_mean(measure).alias(alias))


_EXACT_DOUBLE = float(2**53)
_MAX_BIG_FACTORS = 63


def product_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str = "product") -> DataFrame:
    """Exact 64-bit product of the integer values of each key; overflow raises.

    One partial-aggregating pass finds, per key, whether a zero occurs, the sign, the number of
    factors with absolute value of at least 2 and the double product of the absolute values. A
    double product of integers is exact below 2^53, which settles almost every key. Only keys whose
    product is larger are multiplied again exactly; they have at most 63 such factors (64 would
    exceed 2^63), so their factor lists are small. No key's rows are ever collected unbounded.
    Absolute values are kept as negative numbers, as 64 bits hold -2^63 but not 2^63.
    """
    v = F.col(measure).cast("bigint")
    below_zero = F.when(v > 0, -v).otherwise(v)
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.count_if(v == 0).alias("_zeros"),
        F.count_if(v < 0).alias("_negatives"),
        F.count_if(below_zero <= -2).alias("_big"),
        F.product(F.abs(v.cast("double"))).alias("_magnitude"),
    )
    overflow = F.raise_error(F.lit(f"product of {measure} exceeds 64 bits"))

    def signed(negatives: Column) -> Column:
        return F.when(negatives % 2 == 1, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")

    within = F.col("_big") <= _MAX_BIG_FACTORS
    needs_exact = (F.col("_zeros") == 0) & (F.col("_magnitude") >= F.lit(_EXACT_DOUBLE)) & within
    settled = stats.where(~needs_exact).select(
        *keys,
        F.when(F.col("_n") == 0, F.lit(None).cast("bigint"))
        .when(F.col("_zeros") > 0, F.lit(0).cast("bigint"))
        .when(~within, overflow)
        .otherwise(signed(F.col("_negatives")) * F.col("_magnitude").cast("bigint"))
        .alias(alias),
    )
    large = stats.where(needs_exact).select(*keys, "_negatives")
    factors = (
        df.join(large.select(*keys), list(keys), "left_semi")
        .where(below_zero <= -2)
        .groupBy(*keys)
        .agg(F.collect_list(below_zero).alias("_factors"))
    )
    zero, minus_one = F.lit(0).cast("bigint"), F.lit(-1).cast("bigint")
    magnitude = F.aggregate(
        "_factors",
        minus_one,
        lambda acc, x: F.when(acc == minus_one, x).otherwise(
            F.coalesce(F.try_multiply(acc, F.try_subtract(zero, x)), overflow)
        ),
    )
    exact = (
        factors.join(large, list(keys))
        .withColumn("_magnitude", magnitude)
        .select(
            *keys,
            F.when(F.col("_negatives") % 2 == 1, F.col("_magnitude"))
            .otherwise(F.coalesce(F.try_subtract(zero, F.col("_magnitude")), overflow))
            .alias(alias),
        )
    )
    return settled.unionByName(exact)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union of DataFrames with the same columns, matched by name."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return functools.reduce(DataFrame.unionByName, dfs)


def join_on_key(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``key``. Spark picks broadcast hash join when one side's estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and a sort-merge join otherwise; adaptive execution
    splits skewed keys at run time."""
    return left.join(right, key if isinstance(key, str) else list(key), how)


def join_spread(left: DataFrame, right: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """Inner join of many rows to a table with one row per ``key``, a frequent key dealt to ``parts`` tasks.

    Each row of ``right`` is repeated ``parts`` times. An aggregate by ``key`` after the join then reduces
    partially in every one of these tasks, which adaptive execution would not arrange by itself.
    """
    part = F.pmod(F.xxhash64(*left.columns), F.lit(parts)).cast("int")
    repeated = right.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return left.withColumn("_part", part).join(repeated, [key, "_part"]).drop("_part")


def compute_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row, as a boundary the optimizer does not inline.

    Catalyst merges adjacent projections and pushes filters below them, which copies an expensive
    expression (a split line, a parsed field) into every expression that reads it. Emitting the
    values through a one-element ``inline`` keeps them as real columns: later expressions read
    the column, and filters on them stay above this step.
    """
    bound = F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()])))
    return df.select(*df.columns, bound)
