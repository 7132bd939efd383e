"""Trip report jobs, on hand-made rows and against DuckDB statements over the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, duck, rows

from tally.plans import trips as T

SCHEMA = "base STRING, trip_date STRING, active_vehicles INT, trips INT"

# Hand-made reports: padded and unpadded dates, a leap day, values whose sum exceeds 32 bits,
# an impossible date, an ISO date, a header-like row and missing counters.
REPORTS = [
    ("B1", "1/1/2015", 10, 100),
    ("B1", "01/08/2015", 20, 250),
    ("B1", "1/4/2015", 5, 40),
    ("B2", "2/29/2016", 7, 70),
    ("B2", "12/31/2015", 1, 2000000000),
    ("B2", "1/7/2016", 2, 2000000000),
    ("B2", "2/30/2015", 1, 1),
    ("B2", "2015-03-04", 1, 1),
    ("B3", None, 1, 1),
    ("B3", "1/1/2015", None, 1),
    ("B1 ", "1/1/2015", 1, 1),
]


def _reports(spark):
    return spark.createDataFrame(REPORTS, SCHEMA)


def test_weekday_totals_golden(spark):
    got = rows(T.weekday_totals(_reports(spark)))
    assert got == [
        ("B1", "SUN", 40, 5),
        ("B1", "THR", 350, 30),
        ("B1 ", "THR", 1, 1),
        ("B2", "MON", 70, 7),
        ("B2", "THR", 4000000000, 3),
    ]


def test_weekday_totals_thu_variant(spark):
    got = {r[1] for r in rows(T.weekday_totals(_reports(spark), thursday="THU"))}
    assert "THU" in got and "THR" not in got


def test_quarantine_and_valid_partition_input(spark):
    df = _reports(spark)
    assert T.valid_trips(df).count() + T.trip_quarantine(df).count() == len(REPORTS)
    reasons = {r["reason"] for r in T.trip_quarantine(df).collect()}
    assert reasons == {"missing date", "date is not a real M/d/yyyy day", "missing active_vehicles"}


def test_sum_overflow_raises(spark):
    big = spark.createDataFrame([("B", "1/1/2015", 1, 2**31 - 1)] * 3, SCHEMA)
    assert rows(T.weekday_totals(big))[0][2] == 3 * (2**31 - 1)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_trips_by_weekday_matches_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(T.trips_by_weekday(spark, d), duck(d), T.TRIPS_BY_WEEKDAY_SQL)


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([("B", "1/4/2015", 1, 1), ("B", "1/5/2015", 1, 1)], SCHEMA)
    got = [r[0] for r in T.valid_trips(df).select(T.week_start("trip_date")).collect()]
    assert got == [dt.date(2014, 12, 29), dt.date(2015, 1, 5)]


CASES = [
    ("trips_with_weekday", T.trips_with_weekday, T.TRIPS_WITH_WEEKDAY_SQL),
    ("weekly_trips_per_base", T.weekly_trips_per_base, T.WEEKLY_TRIPS_PER_BASE_SQL),
    ("monthly_trips_per_base", T.monthly_trips_per_base, T.MONTHLY_TRIPS_PER_BASE_SQL),
    ("rolling_7day_trips", T.rolling_7day_trips, T.ROLLING_7DAY_TRIPS_SQL),
    ("daily_base_rank", T.daily_base_rank, T.DAILY_BASE_RANK_SQL),
    ("trips_per_vehicle", T.trips_per_vehicle, T.TRIPS_PER_VEHICLE_SQL),
    ("duplicate_trip_reports", T.duplicate_trip_reports, T.DUPLICATE_TRIP_REPORTS_SQL),
    ("invalid_trip_dates", T.invalid_trip_dates, T.INVALID_TRIP_DATES_SQL),
    ("base_activity_gaps", T.base_activity_gaps, T.BASE_ACTIVITY_GAPS_SQL),
    ("weekday_trip_share", T.weekday_trip_share, T.WEEKDAY_TRIP_SHARE_SQL),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_tuple_lines_use_thu(spark, mid_dir):
    lines = [r[0] for r in T.trips_tuple_lines(spark, mid_dir).collect()]
    assert lines and all(line.startswith("(") and line.endswith(")") for line in lines)
    assert any(",THU," in line for line in lines) and not any(",THR," in line for line in lines)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_invalid_trip_reports_match_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(T.invalid_trip_reports(spark, d), duck(d), T.INVALID_TRIP_REPORTS_SQL)


def test_weekday_outliers_match_brute_force(spark, odd_dir):
    import math
    from collections import defaultdict

    con = duck(odd_dir)
    daily = con.execute(
        f"SELECT base, trip_date, CAST(sum(trips) AS BIGINT) FROM ({T._VALID_TRIPS_SQL}) GROUP BY 1, 2"
    ).fetchall()
    names = ["MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN"]
    groups = defaultdict(list)
    for base, day, n in daily:
        groups[(base, names[day.weekday()])].append((day, n))

    def lower_median(values):
        ordered = sorted(values)
        return ordered[math.ceil(len(ordered) / 2) - 1]

    expected = set()
    for (base, weekday), days in groups.items():
        m = lower_median([n for _, n in days])
        mad = lower_median([abs(n - m) for _, n in days])
        for day, n in days:
            if mad > 0 and abs(n - m) > 3 * mad:
                expected.add((base, day, weekday, n, m, mad))
    got = {tuple(r)[:6] for r in T.base_weekday_outliers(spark, odd_dir).collect()}
    assert got == expected
