"""Trip forecasts: made-up bases with a known weekly pattern, and the errors on the test tables."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tally.plans import forecasts as P


def test_model_finds_the_weekly_pattern_despite_outliers(spark):
    first = datetime.date(2016, 1, 4)  # a Monday
    days = [first + datetime.timedelta(n) for n in range(140)]
    rows = [("B1", day, 300 if day.weekday() == 5 else 100) for day in days] + [("B2", day, 3000 if day.weekday() == 5 else 1000) for day in days]
    rows = [(base, day, 2_000_000_000 if day == days[8] else trips) for base, day, trips in rows] + [("NEW", days[0], 50)]
    model = P.fit_weekday_model(spark.createDataFrame(rows, "base string, trip_date date, day_trips long"))
    found = {(r["base"], r["weekday"]): r["expected_trips"] for r in model.collect()}
    assert len(found) == 21
    for (base, weekday), trips in found.items():
        usual = {"B1": 100, "B2": 1000, "NEW": 50}[base]
        assert abs(trips / (usual * (3 if weekday == 5 else 1)) - 1) < 0.1, (base, weekday)


def test_forecast_beats_the_baseline_and_knows_all_earlier_bases(spark, mid_dir, tmp_path):
    errors = P.forecast_errors(spark, mid_dir).first()
    assert errors["error"] <= 0.85 * errors["baseline_error"]
    found = P.trip_forecast(spark, mid_dir, str(tmp_path / "model"))
    assert found.columns == ["base", "trip_date", "trips", "prediction"]
    past, future = P._split_days(spark, mid_dir)
    assert found.count() == future.join(past, "base", "left_semi").count() > 0
    assert found.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    assert spark.read.parquet(str(tmp_path / "model")).columns == ["base", "weekday", "expected_trips"]


def test_no_history_gives_no_forecast(spark):
    nothing = spark.createDataFrame([], "base string, trip_date date, day_trips long")
    assert P.forecast(P.fit_weekday_model(nothing), nothing).collect() == []
