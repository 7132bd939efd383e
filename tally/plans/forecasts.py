"""Forecasts of daily trips per dispatch base.

A base's trips on a day are taken as its usual level times a factor for the weekday. Both are medians of
logarithms, so the few days with over a billion trips do not disturb them. Factors of a base with little
history lean on those of all bases. The model is a table with a row per base and weekday; learning it is
three groupings of one row per base and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.trips import daily_trips
from tally.sinks.text import write_table
from tally.sources.tables import read_table

# The first day that is forecast.
FIRST_FORECAST = "2016-07-01"
# Days of a base and weekday that weigh as much as what all bases show.
PRIOR_DAYS = 10.0


def fit_weekday_model(daily: DataFrame) -> DataFrame:
    """``base, weekday, expected_trips`` for every base of ``daily`` and each weekday (0 is Monday).

    ``daily`` has ``base, trip_date, day_trips``, a row per base and day.
    """
    logs = daily.select("base", F.weekday("trip_date").alias("weekday"), F.log1p("day_trips").alias("size"))
    levels = logs.groupBy("base").agg(F.median("size").alias("level"))
    shifts = logs.join(levels, "base").select("base", "weekday", (F.col("size") - F.col("level")).alias("shift"))
    own = shifts.groupBy("base", "weekday").agg(F.median("shift").alias("own"), F.count(F.lit(1)).alias("n"))
    # Per base first, so that a base with many days does not speak for all.
    common = own.groupBy("weekday").agg(F.percentile_approx("own", 0.5).alias("common"))
    every = levels.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    n, usual = F.coalesce("n", F.lit(0)), F.coalesce("common", F.lit(0.0))
    shift = (n * F.coalesce("own", F.lit(0.0)) + PRIOR_DAYS * usual) / (n + PRIOR_DAYS)
    return (
        every.join(own, ["base", "weekday"], "left").join(common, "weekday", "left")
        .select("base", "weekday", F.expm1(F.col("level") + shift).alias("expected_trips"))
    )


def forecast(model: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (``base, trip_date`` and more) with a ``prediction``; bases that the model lacks drop out."""
    return (
        days.withColumn("weekday", F.weekday("trip_date")).join(model, ["base", "weekday"])
        .select(*days.columns, F.col("expected_trips").alias("prediction"))
    )


def _split_days(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    daily = daily_trips(read_table(spark, tables, "trips")).select("base", "trip_date", "day_trips")
    later = F.col("trip_date") >= F.lit(FIRST_FORECAST).cast("date")
    return daily.where(~later), daily.where(later)


def trip_forecast(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Forecast of each base's trips on the days from July 2016 on, next to the trips it made.

    The model is learned from earlier days alone, and saved to ``model_path`` if given.
    """
    past, future = _split_days(spark, tables)
    model = fit_weekday_model(past)
    if model_path:
        write_table(model, model_path)
        model = spark.read.parquet(model_path)
    return forecast(model, future.withColumnRenamed("day_trips", "trips"))


def forecast_errors(spark: SparkSession, tables: str) -> DataFrame:
    """``error, baseline_error``: median absolute error of the forecast, and of always predicting the
    median of the earlier days."""
    past, _ = _split_days(spark, tables)
    usual = past.agg(F.percentile_approx("day_trips", 0.5))
    predicted = trip_forecast(spark, tables)
    return predicted.agg(
        F.percentile_approx(F.abs(F.col("prediction") - F.col("trips")), 0.5).alias("error"),
        F.percentile_approx(F.abs(usual.scalar() - F.col("trips")).cast("double"), 0.5).alias("baseline_error"),
    )
