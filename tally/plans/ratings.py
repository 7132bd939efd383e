"""Jobs that clean, check and profile the rating feed.

The feed is resent and re-rated: exact copies occur, a user may rate a movie again later, rows may
arrive late, and some ratings are null, out of range or point to movies missing from the catalog.
Rows equal in (user_id, movie_id, rated_at) are equal in every column, so those three identify a
row. Every job reduces ratings with a partially aggregated grouping before any join to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.dates import utc_day, utc_month
from tally.functions.text import genre_entries
from tally.operators.core import join_spread
from tally.operators.snapshot import distinct_rows, latest_by
from tally.plans.movies import counting, movie_genre_set
from tally.sinks.text import write_table
from tally.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "received_at"]
RATING_IDENTITY = ["user_id", "movie_id", "rated_at"]


def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ratings")


def _catalog_ids(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movies").select("movie_id")


def dedup_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The rating feed with resent exact copies collapsed to one row; invalid ratings stay."""
    return distinct_rows(_ratings(spark, tables).select(*RATING_COLUMNS), RATING_IDENTITY)


def write_dedup_ratings(spark: SparkSession, tables: str, path: str) -> None:
    """Write the de-duplicated feed as a Parquet table, replacing the previous version."""
    write_table(dedup_ratings(spark, tables), path)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: among rows rated 1 to 5, the one with the
    greatest ``rated_at``. Arrival order does not matter, so late rows are placed by event time."""
    return latest_by(counting(ratings), ["user_id", "movie_id"], "rated_at", ["rating", "rated_at"])


def latest_rating_per_user_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's latest valid rating of each movie."""
    return current_ratings(_ratings(spark, tables)).select("user_id", "movie_id", "rating", "rated_at")


def orphan_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Movie ids that receive ratings but are missing from the catalog, with their row counts and
    arrival range. Ratings are reduced per movie before the anti-join."""
    per_movie = (
        _ratings(spark, tables)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return per_movie.join(_catalog_ids(spark, tables), "movie_id", "left_anti")


def unrated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog movies without any rating of 1 to 5 (they may have only null or out-of-range ones)."""
    rated = counting(_ratings(spark, tables)).select("movie_id").distinct()
    movies = read_table(spark, tables, "movies").select("movie_id", "title", "genres")
    return movies.join(rated, "movie_id", "left_anti")


def _checked(spark: SparkSession, tables: str) -> DataFrame:
    known = _catalog_ids(spark, tables).withColumn("_known", F.lit(True))
    checked = _ratings(spark, tables).select(*RATING_COLUMNS).join(known, "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").between(1, 5), F.lit("out_of_range"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    return checked.select(*RATING_COLUMNS, reason.alias("reason"))


def clean_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows that pass every check: rating 1 to 5 and a movie known to the catalog."""
    return _checked(spark, tables).where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def invalid_ratings_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows that fail a check, repeats kept, with the first failing check as ``reason``:
    null_rating, then out_of_range, then unknown_movie."""
    return _checked(spark, tables).where(F.col("reason").isNotNull())


def write_rating_split(spark: SparkSession, tables: str, path: str) -> None:
    """Write the checked feed once, split into two tables: ``<path>/outcome=clean`` holds the rows
    passing every check and ``<path>/outcome=quarantine`` the others with their reason.

    One pass reads the feed and joins it to the catalog; each outcome folder reads back as its own
    table (``spark.read.parquet(f"{path}/outcome=clean")``).
    """
    checked = _checked(spark, tables).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_table(checked, path, partition_by=["outcome"])


def daily_rating_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC calendar day of ``rated_at``: counting ratings, distinct raters and mean rating."""
    valid = counting(_ratings(spark, tables)).withColumn("day", utc_day("rated_at"))
    return valid.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").cast("double").alias("avg_rating"),
    )


def monthly_genre_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Counting ratings and their mean per genre and UTC calendar month, over catalog movies.

    Ratings are first reduced to one row per movie and month, then spread over the movie's genres.
    """
    per_movie_month = (
        counting(_ratings(spark, tables))
        .groupBy("movie_id", utc_month("rated_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    members = movie_genre_set(read_table(spark, tables, "movies"))
    joined = members.join(per_movie_month, "movie_id")
    return joined.groupBy("genre", "month").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating")
    )


def genre_rating_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per genre and month: the month's mean rating, the mean of the same month a year before, and
    the change between them; months without a year-earlier month are left out.

    The per-genre monthly table is small (genres times months), so the year-over-year step is an
    equi-join of that table with itself on genre and the shifted month.
    """
    monthly = monthly_genre_ratings(spark, tables)
    earlier = monthly.select(
        "genre",
        F.add_months("month", 12).alias("month"),
        F.col("avg_rating").alias("prev_year_avg"),
        F.col("n_ratings").alias("prev_year_n"),
    )
    return monthly.join(earlier, ["genre", "month"]).select(
        "genre",
        "month",
        "n_ratings",
        "avg_rating",
        "prev_year_n",
        "prev_year_avg",
        (F.col("avg_rating") - F.col("prev_year_avg")).alias("change"),
    )


def user_genre_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Per user and genre, over counting ratings of catalog movies: ratings of the genre's movies,
    their mean, and that mean minus the user's mean over all catalog movies.

    Each rating takes its movie's list of genres along to its user's task and is spread over them there, so
    that a task groups its own users only. An entry without a genre stands for the user's overall mean.
    """
    entries = F.flatten(F.collect_list(F.array_distinct(genre_entries("genres"))))
    catalog = read_table(spark, tables, "movies").groupBy("movie_id").agg(entries.alias("genres"))
    rated = counting(_ratings(spark, tables)).where("user_id IS NOT NULL").select("user_id", "movie_id", "rating")
    per_user = rated.join(catalog, "movie_id").select("user_id", "rating", "genres").repartition("user_id")
    overall = F.array(F.lit(None).cast("string"))
    means = (
        per_user.select("user_id", "rating", F.explode(F.concat("genres", overall)).alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )
    user_avg = F.max(F.when(F.col("genre").isNull(), F.col("avg_rating"))).over(Window.partitionBy("user_id"))
    return means.withColumn("user_avg", user_avg).where("genre IS NOT NULL").select(
        "user_id", "genre", "n_ratings", "avg_rating",
        (F.col("avg_rating") - F.col("user_avg")).alias("affinity"),
    )


def movie_rating_drift(spark: SparkSession, tables: str, days: int = 90) -> DataFrame:
    """Per catalog movie with counting ratings: the mean of the ratings of its last ``days`` days
    (up to its latest ``rated_at``) against the mean of its earlier ratings, and the change.

    Each movie's latest rating time is a grouped maximum joined back to the movie's rows, which are
    spread over several tasks so that a much rated movie does not wait for one; then both means come
    from one more grouped aggregate.
    """
    valid = counting(_ratings(spark, tables)).join(_catalog_ids(spark, tables), "movie_id", "left_semi")
    latest = valid.groupBy("movie_id").agg(F.max("rated_at").alias("_latest"))
    cutoff = F.col("_latest") - F.make_dt_interval(F.lit(days))
    recent = F.col("rated_at") > cutoff
    per_movie = join_spread(valid, latest, "movie_id").groupBy("movie_id").agg(
        F.count_if(recent).alias("n_recent"),
        F.avg(F.when(recent, F.col("rating"))).cast("double").alias("recent_avg"),
        F.count_if(~recent).alias("n_before"),
        F.avg(F.when(~recent, F.col("rating"))).cast("double").alias("before_avg"),
    )
    return per_movie.withColumn("change", F.col("recent_avg") - F.col("before_avg"))


def sampled_ratings(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample of the rating rows: each row, copies separately, kept with probability
    ``fraction``. Draws are hashes of the seed, the row and the number of the copy, so the same seed
    gives the same rows however the table is stored or split."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    copies = (
        _ratings(spark, tables)
        .groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")))
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *RATING_COLUMNS, "_copy"), 11) / F.lit(float(1 << 53))
    return copies.where(draw < fraction).select(*RATING_COLUMNS)


def sender_feed_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per sender of the second rating feed: rows, resent rows, rows more than a day late, rows received
    before they were rated, and invalid ratings. A sender is its exact text; null is one sender.

    Deliveries are reduced to one row per sender and rating first, so a large sender costs one row per
    task in the second grouping.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
    per_rating = (
        read_table(spark, tables, "rating_deliveries")
        .groupBy("sender", *RATING_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(delay > 86_400_000_000).alias("late"),
            F.count_if(delay < 0).alias("ahead"),
            F.count_if(F.coalesce(~F.col("rating").between(1, 5), F.lit(True))).alias("invalid"),
        )
    )
    return per_rating.groupBy("sender").agg(
        F.sum("n").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_resent"),
        F.sum("late").alias("n_late"),
        F.sum("ahead").alias("n_ahead"),
        F.sum("invalid").alias("n_invalid"),
    )


def user_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the users whose first counting rating fell in a month, how many rate in each later month.

    Ratings are reduced to one row per user and month, which bounds what the window over a user sees.
    """
    months = counting(_ratings(spark, tables)).select("user_id", utc_month("rated_at").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort").cast("int")
    active = (
        months.withColumn("cohort", cohort)
        .groupBy("cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("n_users") / F.col("cohort_size"))


def rating_arrival_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Feed latency per UTC day of arrival: rows received, rows more than one day late, and the
    median, 99th percentile and largest delay between ``rated_at`` and ``received_at`` in seconds.

    This is what a streaming watermark must cover: rows later than the watermark's delay are
    dropped by event-time windows.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("rated_at")) / F.lit(1_000_000)
    feed = _ratings(spark, tables).select(utc_day("received_at").alias("day"), lag.alias("lag"))
    return feed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > 86400).alias("n_late"),
        F.percentile_approx("lag", 0.5, 10000).cast("double").alias("p50_lag_sec"),
        F.percentile_approx("lag", 0.99, 10000).cast("double").alias("p99_lag_sec"),
        F.max("lag").cast("double").alias("max_lag_sec"),
    )


# ------------------------------------------------------------------------- estimates
def approx_distinct_raters_per_movie(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters per movie id (HyperLogLog++, relative standard deviation ``rsd``).

    The sketch aggregates partially, so a movie rated by everyone costs one sketch per task.
    At ``rsd=0.01`` a sketch holds 2^14 registers (about 12 KB per movie in a task's aggregation
    buffer; Spark falls back to sort-based aggregation when they do not fit). Larger ``rsd``
    shrinks the sketch but loosens the error on small counts: on the test tables 0.03 reached 20%
    on one movie against 14% at 0.01, with a 25% limit.
    """
    return (
        counting(_ratings(spark, tables))
        .groupBy("movie_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_est"))
    )


def _value_quantiles(histogram: DataFrame, group: str, value: str, count: str, probs: dict[str, float]) -> DataFrame:
    """Quantiles from a (group, value, count) histogram: for each probability q the smallest value
    whose cumulative count reaches ceil(q * n). The window sees one row per distinct value of a
    group, never the raw rows."""
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = histogram.select(
        group,
        value,
        F.sum(count).over(running).alias("_cum"),
        F.sum(count).over(whole).alias("_n"),
    )
    return cum.groupBy(group).agg(
        *[
            F.min(F.when(F.col("_cum") >= F.greatest(F.ceil(F.col("_n") * q), F.lit(1)), F.col(value))).alias(name)
            for name, q in probs.items()
        ]
    )


def approx_rating_quantiles_per_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile of the counting ratings of each genre's movies.

    Ratings take few distinct values, so the job counts ratings per movie and value, spreads those
    counts over genres and reads the quantiles off the per-genre histogram: exact, and the heaviest
    genre never has its rows in one task.
    """
    per_movie = (
        counting(_ratings(spark, tables)).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    )
    members = movie_genre_set(read_table(spark, tables, "movies"))
    histogram = members.join(per_movie, "movie_id").groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    result = _value_quantiles(histogram, "genre", "rating", "n", {"p50": 0.5, "p90": 0.9})
    return result.select("genre", F.col("p50").cast("int"), F.col("p90").cast("int"))


def approx_top_movies_by_count(spark: SparkSession, tables: str, share: float = 0.005) -> DataFrame:
    """Movies receiving at least ``share`` of all counting ratings, with their counts.

    Counts per movie are exact (one partially aggregated grouping); the total is a scalar subquery.
    """
    valid = counting(_ratings(spark, tables)).select("movie_id")
    total = valid.agg(F.count(F.lit(1))).scalar()
    counts = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.where(F.col("n_est") >= total * F.lit(share))


# ------------------------------------------------------------- DuckDB statements of the jobs
SENDER_FEED_QUALITY_SQL = """
SELECT sender, count(*) AS n_rows,
       count(*) - count(DISTINCT (user_id, movie_id, rated_at)) AS n_resent,
       count(*) FILTER (WHERE received_at > rated_at + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (WHERE received_at < rated_at) AS n_ahead,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_invalid
FROM rating_deliveries GROUP BY sender
"""

USER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month
  FROM ratings WHERE rating BETWEEN 1 AND 5
), c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n_users,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY 1, 2
"""

DEDUP_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM ratings"

LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating BETWEEN 1 AND 5)
"""

INVALID_RATINGS_QUARANTINE_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.received_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            ELSE 'unknown_movie' END AS reason
FROM ratings r
WHERE r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5
   OR r.movie_id NOT IN (SELECT movie_id FROM movies)
"""

DAILY_RATING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1
"""

MONTHLY_GENRE_RATINGS_SQL = """
WITH g AS (
  SELECT movie_id, unnest(list_distinct(list_filter(list_transform(string_split(genres, '|'),
         lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
         lambda x: x <> ''))) AS genre
  FROM movies
)
SELECT g.genre, CAST(date_trunc('month', CAST(timezone('UTC', r.rated_at) AS DATE)) AS DATE) AS month,
       count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM g JOIN ratings r USING (movie_id)
WHERE r.rating BETWEEN 1 AND 5
GROUP BY 1, 2
"""

GENRE_RATING_TREND_SQL = f"""
WITH m AS ({MONTHLY_GENRE_RATINGS_SQL})
SELECT cur.genre, cur.month, cur.n_ratings, cur.avg_rating, prev.n_ratings AS prev_year_n,
       prev.avg_rating AS prev_year_avg, cur.avg_rating - prev.avg_rating AS change
FROM m cur JOIN m prev ON cur.genre = prev.genre AND cur.month = CAST(prev.month + INTERVAL 12 MONTH AS DATE)
"""

USER_GENRE_AFFINITY_SQL = """
WITH r AS (
  SELECT r.user_id, r.movie_id, r.rating FROM ratings r SEMI JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating BETWEEN 1 AND 5
), g AS (
  SELECT movie_id, unnest(list_distinct(list_filter(list_transform(string_split(genres, '|'),
         lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
         lambda x: x <> ''))) AS genre
  FROM movies
), u AS (SELECT user_id, avg(rating) AS user_avg FROM r GROUP BY user_id)
SELECT r.user_id, g.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating,
       avg(r.rating) - any_value(u.user_avg) AS affinity
FROM r JOIN g USING (movie_id) JOIN u USING (user_id)
GROUP BY r.user_id, g.genre
"""

MOVIE_RATING_DRIFT_SQL = """
WITH v AS (
  SELECT r.movie_id, r.rating, r.rated_at FROM ratings r SEMI JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating BETWEEN 1 AND 5
), l AS (SELECT movie_id, max(rated_at) AS latest FROM v GROUP BY movie_id)
SELECT v.movie_id,
       count(*) FILTER (WHERE v.rated_at > l.latest - INTERVAL 90 DAY) AS n_recent,
       avg(v.rating) FILTER (WHERE v.rated_at > l.latest - INTERVAL 90 DAY) AS recent_avg,
       count(*) FILTER (WHERE v.rated_at <= l.latest - INTERVAL 90 DAY) AS n_before,
       avg(v.rating) FILTER (WHERE v.rated_at <= l.latest - INTERVAL 90 DAY) AS before_avg,
       avg(v.rating) FILTER (WHERE v.rated_at > l.latest - INTERVAL 90 DAY)
         - avg(v.rating) FILTER (WHERE v.rated_at <= l.latest - INTERVAL 90 DAY) AS change
FROM v JOIN l USING (movie_id) GROUP BY v.movie_id
"""
