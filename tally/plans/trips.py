"""Jobs over the daily trip reports of dispatch bases.

A report is *valid* when its date text is ``M/d/yyyy`` naming a real calendar day and both counters
are present. Bases are taken as given: a trailing space makes another base. Sums are exact in 64
bits. Every job first reduces reports to the grouping it needs with a partially aggregated sum, so a
base that files a third of all reports costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.dates import parse_mdy, week_start, weekday_name
from tally.functions.exact import exact_sum
from tally.operators.core import count_by, sum_by, with_weekday
from tally.sinks.text import key_value_lines, tuple_lines
from tally.sources.tables import read_table


def parsed_trips(trips: DataFrame) -> DataFrame:
    """Reports with ``parsed_date`` (null when the date text is not a real ``M/d/yyyy`` day)."""
    return trips.withColumn("parsed_date", parse_mdy("trip_date"))


def valid_trips(trips: DataFrame) -> DataFrame:
    """Valid reports: ``base, trip_date DATE, active_vehicles, trips``."""
    return (
        parsed_trips(trips)
        .where(
            F.col("parsed_date").isNotNull()
            & F.col("active_vehicles").isNotNull()
            & F.col("trips").isNotNull()
        )
        .select("base", F.col("parsed_date").alias("trip_date"), "active_vehicles", "trips")
    )


def trip_quarantine(trips: DataFrame) -> DataFrame:
    """Invalid reports, unchanged, with the first failed check as ``reason``."""
    parsed = parsed_trips(trips)
    reason = (
        F.when(F.col("trip_date").isNull(), F.lit("missing date"))
        .when(F.col("parsed_date").isNull(), F.lit("date is not a real M/d/yyyy day"))
        .when(F.col("active_vehicles").isNull(), F.lit("missing active_vehicles"))
        .when(F.col("trips").isNull(), F.lit("missing trips"))
    )
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("parsed_date")


def invalid_trip_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Trip reports that fail validation, unchanged, with the first failed check, for a
    quarantine table."""
    return trip_quarantine(read_table(spark, tables, "trips"))


def weekday_totals(trips: DataFrame, thursday: str = "THR") -> DataFrame:
    """Trips and vehicles per base and weekday over all weeks; trips come before vehicles."""
    daily = with_weekday(valid_trips(trips), "trip_date", "weekday", thursday)
    return sum_by(daily, ["base", "weekday"], ["trips", "active_vehicles"], ["trips", "vehicles"])


def trips_by_weekday(spark: SparkSession, tables: str, thursday: str = "THR") -> DataFrame:
    """Total trips and active vehicles per dispatch base and weekday across all weeks."""
    return weekday_totals(read_table(spark, tables, "trips"), thursday)


def trips_by_weekday_lines(spark: SparkSession, tables: str, thursday: str = "THR") -> DataFrame:
    """``base,weekday<TAB>trips,vehicles`` lines of :func:`trips_by_weekday`."""
    return key_value_lines(trips_by_weekday(spark, tables, thursday), ["base", "weekday"], ["trips", "vehicles"])


def trips_with_weekday(spark: SparkSession, tables: str, thursday: str = "THR") -> DataFrame:
    """Valid trip reports with their parsed date and upper-case three-letter weekday."""
    valid = valid_trips(read_table(spark, tables, "trips"))
    return valid.select(
        "base", "trip_date", weekday_name("trip_date", thursday).alias("weekday"), "active_vehicles", "trips"
    )


def trips_tuple_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per base and weekday as ``(base,weekday,trips,vehicles)`` lines, Thursday as THU."""
    totals = trips_by_weekday(spark, tables, thursday="THU")
    return tuple_lines(totals, ["base", "weekday", "trips", "vehicles"])


def weekly_trips_per_base(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, vehicle-days and report count per base and calendar week (weeks start on Monday)."""
    valid = valid_trips(read_table(spark, tables, "trips"))
    return valid.groupBy("base", week_start("trip_date").alias("week_start")).agg(
        exact_sum("trips", "sum of trips").alias("trips"),
        exact_sum("active_vehicles", "sum of vehicles").alias("vehicles"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def monthly_trips_per_base(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, vehicle-days and distinct report days per base and calendar month."""
    valid = valid_trips(read_table(spark, tables, "trips"))
    # Reduce to one row per base and day first; the distinct-day count is then a plain count.
    daily = valid.groupBy("base", "trip_date").agg(
        exact_sum("trips", "sum of trips").alias("trips"),
        exact_sum("active_vehicles", "sum of vehicles").alias("vehicles"),
    )
    return daily.groupBy("base", F.trunc("trip_date", "month").alias("month")).agg(
        exact_sum("trips", "sum of trips").alias("trips"),
        exact_sum("vehicles", "sum of vehicles").alias("vehicles"),
        F.count(F.lit(1)).alias("n_days"),
    )


def daily_trips(trips: DataFrame) -> DataFrame:
    """Trips per base and date over valid reports: ``base, trip_date, day_trips``."""
    return valid_trips(trips).groupBy("base", "trip_date").agg(
        exact_sum("trips", "sum of trips").alias("day_trips")
    )


def rolling_7day_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Daily trips per base with the total of the trailing seven calendar days (that day included).

    The window runs over one row per base and day, so a partition holds at most the days a base has
    reported, whatever the number of reports; the frame is a range of day numbers, so days without
    reports count as 0.
    """
    daily = daily_trips(read_table(spark, tables, "trips")).withColumn(
        "_day", F.unix_date("trip_date")
    )
    frame = Window.partitionBy("base").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "base", "trip_date", "day_trips", F.sum("day_trips").over(frame).alias("trips_7d")
    )


def daily_base_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Bases of each day numbered 1, 2, 3 ... by that day's trips (ties by base, no shared ranks)."""
    daily = daily_trips(read_table(spark, tables, "trips"))
    order = Window.partitionBy("trip_date").orderBy(F.desc("day_trips"), F.asc("base"))
    return daily.select("trip_date", "base", "day_trips", F.row_number().over(order).alias("rank"))


def base_activity_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of calendar days without a valid report inside each base's active period.

    One row per gap: the first and last missing day and how many days are missing. The window
    runs over one row per base and reported day, so its partitions are bounded by the calendar.
    """
    days = valid_trips(read_table(spark, tables, "trips")).select("base", "trip_date").distinct()
    previous = F.lag("trip_date").over(Window.partitionBy("base").orderBy("trip_date"))
    with_prev = days.select("base", "trip_date", previous.alias("_prev"))
    gaps = with_prev.where(F.datediff("trip_date", "_prev") > 1)
    return gaps.select(
        "base",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("trip_date", 1).alias("gap_end"),
        (F.datediff("trip_date", "_prev") - 1).cast("bigint").alias("n_missing_days"),
    )


def weekday_trip_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each base's trips per weekday as a share of all its trips (Thursday is THR); the shares
    of a base add up to 1. The per-base window sees at most seven rows."""
    totals = weekday_totals(read_table(spark, tables, "trips"))
    base_total = F.sum("trips").over(Window.partitionBy("base"))
    share = F.when(base_total != 0, F.col("trips") / base_total)
    return totals.select("base", "weekday", "trips", share.cast("double").alias("share"))


def base_weekday_outliers(spark: SparkSession, tables: str, threshold: float = 3.0) -> DataFrame:
    """Base-days whose trips lie more than ``threshold`` median absolute deviations from the
    median of that base's days on the same weekday (Thursday is THR); groups whose deviation is 0
    flag nothing.

    Medians are lower medians (the middle value, the lower one for an even count) from percentile
    summaries with rank error at most 1/10,000 of a group, exact for groups under about 5,000
    days; a group holds one row per reported day, so it is bounded by the calendar.
    """
    daily = daily_trips(read_table(spark, tables, "trips")).withColumn(
        "weekday", weekday_name("trip_date")
    )
    medians = daily.groupBy("base", "weekday").agg(
        F.percentile_approx("day_trips", 0.5, 10000).alias("median_trips")
    )
    spread = daily.join(medians, ["base", "weekday"]).withColumn(
        "_dev", F.abs(F.col("day_trips") - F.col("median_trips"))
    )
    mad = spread.groupBy("base", "weekday").agg(F.percentile_approx("_dev", 0.5, 10000).alias("mad"))
    flagged = spread.join(mad, ["base", "weekday"]).where(
        (F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad"))
    )
    return flagged.select(
        "base", "trip_date", "weekday", "day_trips", "median_trips", "mad",
        (F.col("_dev") / F.col("mad")).cast("double").alias("deviations"),
    )


def trips_per_vehicle(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of trips over sum of active vehicles per base and weekday; null when no vehicles."""
    totals = weekday_totals(read_table(spark, tables, "trips"))
    ratio = F.when(F.col("vehicles") != 0, F.col("trips") / F.col("vehicles"))
    return totals.select("base", "weekday", ratio.cast("double").alias("trips_per_vehicle"))


def duplicate_trip_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Base-days reported more than once, with how many distinct versions the reports hold.

    Versions are counted by a second grouping on (base, day, vehicles, trips) instead of a
    distinct-count, which keeps both steps partially aggregated.
    """
    valid = valid_trips(read_table(spark, tables, "trips"))
    versions = valid.groupBy("base", "trip_date", "active_vehicles", "trips").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = versions.groupBy("base", "trip_date").agg(
        F.sum("_n").alias("n_reports"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_day.where(F.col("n_reports") > 1)


def invalid_trip_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Trip rows per unparseable or missing date text (null forms one row)."""
    trips = read_table(spark, tables, "trips").select("trip_date")
    invalid = trips.where(parse_mdy("trip_date").isNull())
    return count_by(invalid, ["trip_date"], "n_rows")


# DuckDB statement of trips_by_weekday over a view named trips.
TRIPS_BY_WEEKDAY_SQL = """
WITH valid AS (
  SELECT base, trips, active_vehicles,
         try_strptime(trip_date, '%m/%d/%Y')::DATE AS d
  FROM trips
  WHERE regexp_full_match(trip_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND active_vehicles IS NOT NULL AND trips IS NOT NULL
)
SELECT base,
       ['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(d) + 1] AS weekday,
       CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(active_vehicles) AS BIGINT) AS vehicles
FROM valid WHERE d IS NOT NULL
GROUP BY 1, 2
"""

_VALID_TRIPS_SQL = """
SELECT base, try_strptime(trip_date, '%m/%d/%Y')::DATE AS trip_date, active_vehicles, trips
FROM trips
WHERE regexp_full_match(trip_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_strptime(trip_date, '%m/%d/%Y') IS NOT NULL
  AND active_vehicles IS NOT NULL AND trips IS NOT NULL
"""

TRIPS_WITH_WEEKDAY_SQL = f"""
SELECT base, trip_date, ['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(trip_date) + 1] AS weekday,
       active_vehicles, trips
FROM ({_VALID_TRIPS_SQL})
"""

WEEKLY_TRIPS_PER_BASE_SQL = f"""
SELECT base, CAST(date_trunc('week', trip_date) AS DATE) AS week_start,
       CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(active_vehicles) AS BIGINT) AS vehicles,
       count(*) AS n_reports
FROM ({_VALID_TRIPS_SQL}) GROUP BY 1, 2
"""

MONTHLY_TRIPS_PER_BASE_SQL = f"""
SELECT base, CAST(date_trunc('month', trip_date) AS DATE) AS month,
       CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(active_vehicles) AS BIGINT) AS vehicles,
       count(DISTINCT trip_date) AS n_days
FROM ({_VALID_TRIPS_SQL}) GROUP BY 1, 2
"""

_DAILY_TRIPS_SQL = f"""
SELECT base, trip_date, CAST(sum(trips) AS BIGINT) AS day_trips FROM ({_VALID_TRIPS_SQL}) GROUP BY 1, 2
"""

ROLLING_7DAY_TRIPS_SQL = f"""
SELECT base, trip_date, day_trips,
       CAST(sum(day_trips) OVER (PARTITION BY base ORDER BY trip_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM ({_DAILY_TRIPS_SQL})
"""

DAILY_BASE_RANK_SQL = f"""
SELECT trip_date, base, day_trips,
       CAST(row_number() OVER (PARTITION BY trip_date ORDER BY day_trips DESC, base) AS INTEGER) AS rank
FROM ({_DAILY_TRIPS_SQL})
"""

TRIPS_PER_VEHICLE_SQL = f"""
SELECT base, weekday,
       CASE WHEN sum(active_vehicles) <> 0 THEN sum(trips) / sum(active_vehicles) END AS trips_per_vehicle
FROM ({TRIPS_WITH_WEEKDAY_SQL}) GROUP BY 1, 2
"""

DUPLICATE_TRIP_REPORTS_SQL = f"""
SELECT base, trip_date, count(*) AS n_reports,
       count(DISTINCT (active_vehicles, trips)) AS n_versions
FROM ({_VALID_TRIPS_SQL}) GROUP BY 1, 2 HAVING count(*) > 1
"""

INVALID_TRIP_DATES_SQL = """
SELECT trip_date, count(*) AS n_rows FROM trips
WHERE trip_date IS NULL
   OR NOT regexp_full_match(trip_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
   OR try_strptime(trip_date, '%m/%d/%Y') IS NULL
GROUP BY 1
"""

INVALID_TRIP_REPORTS_SQL = """
SELECT base, trip_date, active_vehicles, trips,
       CASE WHEN trip_date IS NULL THEN 'missing date'
            WHEN NOT regexp_full_match(trip_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR try_strptime(trip_date, '%m/%d/%Y') IS NULL THEN 'date is not a real M/d/yyyy day'
            WHEN active_vehicles IS NULL THEN 'missing active_vehicles'
            ELSE 'missing trips' END AS reason
FROM trips
WHERE trip_date IS NULL
   OR NOT regexp_full_match(trip_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
   OR try_strptime(trip_date, '%m/%d/%Y') IS NULL
   OR active_vehicles IS NULL OR trips IS NULL
"""

BASE_ACTIVITY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT base, trip_date FROM ({_VALID_TRIPS_SQL})),
p AS (SELECT base, trip_date, lag(trip_date) OVER (PARTITION BY base ORDER BY trip_date) AS prev FROM d)
SELECT base, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(trip_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, trip_date) - 1 AS BIGINT) AS n_missing_days
FROM p WHERE date_diff('day', prev, trip_date) > 1
"""

WEEKDAY_TRIP_SHARE_SQL = f"""
WITH t AS (
  SELECT base, weekday, CAST(sum(trips) AS BIGINT) AS trips FROM ({TRIPS_WITH_WEEKDAY_SQL}) GROUP BY 1, 2
)
SELECT base, weekday, trips,
       CASE WHEN sum(trips) OVER (PARTITION BY base) <> 0
            THEN trips / sum(trips) OVER (PARTITION BY base) END AS share
FROM t
"""
