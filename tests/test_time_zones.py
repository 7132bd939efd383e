"""Day and month boundaries are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.plans import ratings as R
from tally.plans import trips as T

JOBS = [R.daily_rating_counts, R.monthly_genre_ratings, R.rating_arrival_lag, T.weekly_trips_per_base]


def _snapshot(df):
    cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, odd_dir, job):
    in_utc = _snapshot(job(spark, odd_dir))
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        assert _snapshot(job(spark, odd_dir)) == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
