"""Jobs over the movie catalog and its ratings.

Genre entries of a movie come from its ``genres`` text: split at every ``|``, each piece stripped
of characters U+0000..U+0020, empty pieces dropped; case and every other character matter. A rating
*counts* when it is 1 to 5; repeated rows each count.

Ratings are by far the largest table and one movie may draw a large share of them, so every job
that needs ratings per movie aggregates them per movie first (partially, before the shuffle) and
joins the small per-movie result to the catalog; the join never sees raw rating rows unless the job
returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.exact import exact_sum
from tally.functions.text import genre_entries
from tally.operators.core import count_by, explode_tags, truncated_mean
from tally.operators.rank import ranked_top_k, top_k, top_k_per_group, with_position
from tally.sinks.text import key_value_lines
from tally.sources.tables import read_table


# ----------------------------------------------------------------------------- shared pieces
def counting(ratings: DataFrame) -> DataFrame:
    """Rating rows whose rating is 1 to 5."""
    return ratings.where(F.col("rating").between(1, 5))


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per genre entry, repeats within a movie kept."""
    return explode_tags(
        movies.select("movie_id", genre_entries("genres").alias("_entries")),
        "_entries",
        "genre",
        keep=["movie_id"],
    )


def movie_genre_set(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: each distinct entry of a movie once."""
    return explode_tags(
        movies.select("movie_id", F.array_distinct(genre_entries("genres")).alias("_entries")),
        "_entries",
        "genre",
        keep=["movie_id"],
    )


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id with a counting rating: ``n_ratings``, ``rating_sum`` and ``avg_rating``."""
    return (
        counting(ratings)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            exact_sum("rating", "sum of ratings").alias("rating_sum"),
        )
        .withColumn("avg_rating", (F.col("rating_sum") / F.col("n_ratings")).cast("double"))
    )


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movies")


def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ratings")


# ------------------------------------------------------------------------------- genre counts
def genre_counts(movies: DataFrame) -> DataFrame:
    """``genre, n_movies``: how many times each genre is listed over the catalog."""
    return count_by(movie_genres(movies), ["genre"], "n_movies")


def genre_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of genre listings per genre over the movie catalog."""
    return genre_counts(_catalog(spark, tables))


def genre_count_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Genre counts as ``genre<TAB>n_movies`` text lines; a NULL key raises."""
    return key_value_lines(genre_count(spark, tables), ["genre"], ["n_movies"])


def genre_count_key_order(spark: SparkSession, tables: str) -> DataFrame:
    """Genre counts numbered by the binary (UTF-8 byte) order of the genre, as a sorted file lists
    them; numbering runs over range partitions, not through one task."""
    numbered = with_position(genre_count(spark, tables), ["genre"], "position")
    return numbered.withColumn("position", F.col("position").cast("int"))


def movie_genre_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """One row per movie and listed genre entry (the exploded genre list)."""
    return movie_genres(_catalog(spark, tables))


def movies_in_genre(spark: SparkSession, tables: str, genre: str = "Fantasy") -> DataFrame:
    """Catalog rows whose genre list holds ``genre`` as a whole entry, each movie once."""
    movies = _catalog(spark, tables)
    return movies.where(F.array_contains(genre_entries("genres"), F.lit(genre))).select(
        "movie_id", "title", "genres"
    )


def genre_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Movies listing each unordered pair of different genres, ``genre_a`` before ``genre_b`` in
    binary order. Pairs are built inside each movie's own (short) list of distinct entries."""
    movies = _catalog(spark, tables)
    entries = F.array_sort(F.array_distinct(genre_entries("genres")))
    pairs = F.flatten(
        F.transform(
            entries,
            lambda a, idx: F.transform(
                F.slice(entries, idx + 2, F.greatest(F.size(entries) - idx - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    exploded = movies.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return count_by(exploded, ["genre_a", "genre_b"], "n_movies")


# ------------------------------------------------------------------------- per-movie ratings
def rated_movie_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows joined to the catalog title by movie id (inner; unknown movies drop out)."""
    ratings = _ratings(spark, tables).select("user_id", "movie_id", "rating", "rated_at")
    titles = _catalog(spark, tables).select("movie_id", "title")
    return ratings.join(titles, "movie_id").select("user_id", "movie_id", "rating", "rated_at", "title")


def ratings_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows per movie id, every row counted."""
    return count_by(_ratings(spark, tables).select("movie_id"), ["movie_id"], "n_rows")


def mean_rating_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Count and arithmetic mean of the counting ratings per movie id."""
    return movie_stats(_ratings(spark, tables)).select("movie_id", "n_ratings", "avg_rating")


def truncated_mean_rating_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Integer mean of the counting ratings per movie, cut toward zero, as a double."""
    return (
        counting(_ratings(spark, tables))
        .groupBy("movie_id")
        .agg(truncated_mean("rating").alias("avg_rating"))
    )


def _known_movie_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-movie rating stats restricted to catalog movies (semi-join on the aggregated side)."""
    stats = movie_stats(_ratings(spark, tables))
    return stats.join(_catalog(spark, tables).select("movie_id"), "movie_id", "left_semi")


def top_movies_in_genre(movies: DataFrame, ratings: DataFrame, k: int = 10, genre: str = "Fantasy") -> DataFrame:
    """The k rated movies listing ``genre`` with the highest mean rating, lowest score first.

    Ties go to the smaller movie id. Movies are kept apart by id even when titles are equal.
    """
    qualifying = movies.where(F.array_contains(genre_entries("genres"), F.lit(genre))).select(
        "movie_id", "title"
    )
    scored = qualifying.join(movie_stats(ratings), "movie_id").select("movie_id", "title", "avg_rating")
    return top_k(scored, "avg_rating", k, "movie_id", emit="asc")


def top_fantasy_movies(spark: SparkSession, tables: str, k: int = 10, genre: str = "Fantasy") -> DataFrame:
    """The k rated movies of one genre with the highest mean rating, with titles."""
    return top_movies_in_genre(_catalog(spark, tables), _ratings(spark, tables), k, genre)


def top_fantasy_movie_lines(spark: SparkSession, tables: str, k: int = 10, genre: str = "Fantasy") -> DataFrame:
    """``title<TAB>avg_rating`` lines of :func:`top_fantasy_movies`, lowest score first."""
    best = top_fantasy_movies(spark, tables, k, genre)
    return key_value_lines(best, ["title"], ["avg_rating"])


def top_movies_overall(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k catalog movies with the highest mean rating, ranked 1..k (ties to the smaller id)."""
    stats = _known_movie_stats(spark, tables).select("movie_id", "avg_rating")
    ranked = ranked_top_k(stats, "avg_rating", k, "movie_id")
    return ranked.select(F.col("rank").cast("int"), "movie_id", "avg_rating")


def top_movies_per_genre(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For every genre, the k movies listing it with the highest mean rating, ranked 1..k."""
    stats = movie_stats(_ratings(spark, tables)).select("movie_id", "avg_rating", "n_ratings")
    members = movie_genre_set(_catalog(spark, tables))
    scored = members.join(stats, "movie_id")
    best = top_k_per_group(scored, "genre", "avg_rating", k, "movie_id")
    return best.select("genre", F.col("rank").cast("int"), "movie_id", "avg_rating", "n_ratings")


def genre_mean_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Per genre: rated movies, counting ratings and their mean (a rating counts in every genre of
    its movie)."""
    stats = movie_stats(_ratings(spark, tables))
    members = movie_genre_set(_catalog(spark, tables))
    joined = members.join(stats, "movie_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).cast("double").alias("avg_rating"),
    )


def movie_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalog movie: count, distinct raters, mean, extremes and time range of its counting
    ratings; movies without counting ratings get zero counts and null measures."""
    per_movie = (
        counting(_ratings(spark, tables))
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").cast("double").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    movies = _catalog(spark, tables).select("movie_id", "title")
    return movies.join(per_movie, "movie_id", "left").select(
        "movie_id",
        "title",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "avg_rating",
        "min_rating",
        "max_rating",
        "first_rated_at",
        "last_rated_at",
    )


def user_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per user with a counting rating: ratings, distinct movies, mean rating and active period."""
    return (
        counting(_ratings(spark, tables))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").cast("double").alias("avg_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def rating_histogram_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Per movie id: how many counting ratings gave 1, 2, 3, 4 and 5 stars, and their total.

    One grouped aggregate with a conditional count per star value, combined partially, so the
    hottest movie is still one partial row per task.
    """
    valid = counting(_ratings(spark, tables))
    stars = [F.count_if(F.col("rating") == F.lit(s)).alias(f"n_{s}_star") for s in range(1, 6)]
    return valid.groupBy("movie_id").agg(*stars, F.count(F.lit(1)).alias("n_ratings"))


def shared_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog titles carried by more than one movie id, with how many ids and the smallest and
    largest of them, for catalog cleaning. Titles are compared exactly; null titles are left out."""
    movies = _catalog(spark, tables).where(F.col("title").isNotNull())
    per_title = movies.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_movies"), F.min("movie_id").alias("first_movie_id"),
        F.max("movie_id").alias("last_movie_id"),
    )
    return per_title.where(F.col("n_movies") > 1)


# ------------------------------------------------------------- DuckDB statements of the jobs
# Genre entries in DuckDB: split at '|', strip U+0000..U+0020 from both ends, drop empty pieces.
GENRE_ENTRIES_SQL = (
    "list_filter(list_transform(string_split(genres, '|'), "
    "lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), lambda x: x <> '')"
)

GENRE_COUNT_SQL = f"""
SELECT genre, count(*) AS n_movies
FROM (SELECT unnest({GENRE_ENTRIES_SQL}) AS genre FROM movies)
GROUP BY genre
"""

MOVIE_GENRE_PAIRS_SQL = f"""
SELECT movie_id, unnest({GENRE_ENTRIES_SQL}) AS genre FROM movies
"""

MOVIES_IN_GENRE_SQL = f"""
SELECT movie_id, title, genres FROM movies
WHERE list_contains({GENRE_ENTRIES_SQL}, 'Fantasy')
"""

RATED_MOVIE_ROWS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title
FROM ratings r JOIN movies m USING (movie_id)
"""

RATINGS_PER_MOVIE_SQL = "SELECT movie_id, count(*) AS n_rows FROM ratings GROUP BY movie_id"

MEAN_RATING_PER_MOVIE_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
"""

TRUNCATED_MEAN_RATING_PER_MOVIE_SQL = """
SELECT movie_id, CAST(trunc(sum(rating) / count(*)) AS DOUBLE) AS avg_rating
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
"""

TOP_FANTASY_MOVIES_SQL = f"""
SELECT m.movie_id, m.title, avg(r.rating) AS avg_rating
FROM movies m JOIN ratings r USING (movie_id)
WHERE r.rating BETWEEN 1 AND 5 AND list_contains({GENRE_ENTRIES_SQL}, 'Fantasy')
GROUP BY m.movie_id, m.title
ORDER BY avg_rating DESC, m.movie_id
LIMIT 10
"""

TOP_MOVIES_OVERALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, avg_rating
FROM (SELECT r.movie_id, avg(r.rating) AS avg_rating
      FROM ratings r SEMI JOIN movies m ON r.movie_id = m.movie_id
      WHERE r.rating BETWEEN 1 AND 5 GROUP BY r.movie_id)
ORDER BY avg_rating DESC, movie_id
LIMIT 10
"""

GENRE_COUNT_KEY_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS position, genre, n_movies
FROM ({GENRE_COUNT_SQL})
"""

_MOVIE_GENRE_SET_SQL = f"SELECT movie_id, unnest(list_distinct({GENRE_ENTRIES_SQL})) AS genre FROM movies"

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH stats AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
  FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
), scored AS (
  SELECT g.genre, g.movie_id, s.avg_rating, s.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, g.movie_id) AS rank
  FROM ({_MOVIE_GENRE_SET_SQL}) g JOIN stats s USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, avg_rating, n_ratings
FROM scored WHERE rank <= 10
"""

GENRE_MEAN_RATING_SQL = f"""
SELECT g.genre, count(DISTINCT g.movie_id) AS n_movies, count(*) AS n_ratings,
       avg(r.rating) AS avg_rating
FROM ({_MOVIE_GENRE_SET_SQL}) g JOIN ratings r USING (movie_id)
WHERE r.rating BETWEEN 1 AND 5
GROUP BY g.genre
"""

GENRE_PAIR_COUNTS_SQL = f"""
WITH sets AS (SELECT movie_id, list_distinct({GENRE_ENTRIES_SQL}) AS g FROM movies),
pairs AS (
  SELECT movie_id, a.genre_a, b.genre_b
  FROM sets,
       LATERAL (SELECT unnest(g) AS genre_a) a,
       LATERAL (SELECT unnest(g) AS genre_b) b
  WHERE a.genre_a < b.genre_b
)
SELECT genre_a, genre_b, count(*) AS n_movies FROM pairs GROUP BY genre_a, genre_b
"""

MOVIE_RATING_SUMMARY_SQL = """
SELECT m.movie_id, m.title,
       count(r.rating) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       avg(r.rating) AS avg_rating, min(r.rating) AS min_rating, max(r.rating) AS max_rating,
       min(r.rated_at) AS first_rated_at, max(r.rated_at) AS last_rated_at
FROM movies m
LEFT JOIN (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5) r USING (movie_id)
GROUP BY m.movie_id, m.title
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
"""

RATING_HISTOGRAM_PER_MOVIE_SQL = """
SELECT movie_id,
       count(*) FILTER (WHERE rating = 1) AS n_1_star, count(*) FILTER (WHERE rating = 2) AS n_2_star,
       count(*) FILTER (WHERE rating = 3) AS n_3_star, count(*) FILTER (WHERE rating = 4) AS n_4_star,
       count(*) FILTER (WHERE rating = 5) AS n_5_star, count(*) AS n_ratings
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
"""

SHARED_TITLES_SQL = """
SELECT title, count(*) AS n_movies, min(movie_id) AS first_movie_id, max(movie_id) AS last_movie_id
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
"""
