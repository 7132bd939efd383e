"""Movie catalog and rating jobs: hand-made rows, laws, and DuckDB statements over the test tables."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck, rows

from tally.plans import movies as M

MOVIES = [
    (1, "Paper Dragon (2001)", "Animation|Children's|Fantasy"),
    (2, "Lantern Keeper, The (1999)", "Fantasy|Drama"),
    (3, "Moonwell: The Return (2004)", "Adventure|Fantasy"),
    (4, "Quiet Harbor (1998)", " Drama ||"),
    (5, "Unseen Realm (2010)", "Fantasy"),
    (6, "Paper Dragon (2001)", "Fantasy"),
    (7, '"Night" Shift (1987)', "Dark Fantasy|Sci-Fi"),
    (8, "Untagged (2020)", ""),
    (9, None, None),
    (10, "Twice (2000)", "fantasy|\tfantasy\x0b|FANTASY"),
]

RATINGS = [
    (1, 1, 5), (2, 1, 4), (1, 2, 4), (2, 2, 4), (1, 3, 5), (2, 3, 5), (3, 3, 5), (4, 3, 4),
    (1, 4, 5), (1, 6, 4), (1, 7, 5), (1, 99, 5), (5, 5, None), (6, 5, 9), (7, 1, 0),
]


def _tables(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id BIGINT, title STRING, genres STRING")
    ratings = spark.createDataFrame(
        [(u, m, r) for u, m, r in RATINGS], "user_id BIGINT, movie_id BIGINT, rating INT"
    )
    return movies, ratings


def test_genre_counts_golden(spark):
    movies, _ = _tables(spark)
    assert rows(M.genre_counts(movies)) == [
        ("Adventure", 1), ("Animation", 1), ("Children's", 1), ("Dark Fantasy", 1),
        ("Drama", 2), ("FANTASY", 1), ("Fantasy", 5), ("Sci-Fi", 1), ("fantasy", 2),
    ]


def test_genre_count_law_sum_equals_entries(spark):
    movies, _ = _tables(spark)
    total = sum(r[1] for r in rows(M.genre_counts(movies)))
    assert total == M.movie_genres(movies).count() == 15


def test_top_movies_in_genre_golden(spark):
    movies, ratings = _tables(spark)
    got = [tuple(r) for r in M.top_movies_in_genre(movies, ratings, k=3).collect()]
    assert got == [
        (2, "Lantern Keeper, The (1999)", 4.0),
        (1, "Paper Dragon (2001)", 4.5),
        (3, "Moonwell: The Return (2004)", 4.75),
    ]
    assert M.top_movies_in_genre(movies, ratings, k=10).count() == 4


def test_top_k_rejects_k_below_one(spark):
    movies, ratings = _tables(spark)
    with pytest.raises(ValueError):
        M.top_movies_in_genre(movies, ratings, k=0)


def test_movie_stats_ignores_invalid_ratings(spark):
    _, ratings = _tables(spark)
    got = {r["movie_id"]: r["avg_rating"] for r in M.movie_stats(ratings).collect()}
    assert got[1] == 4.5 and 5 not in got


CASES = [
    ("genre_count", M.genre_count, M.GENRE_COUNT_SQL),
    ("movie_genre_pairs", M.movie_genre_pairs, M.MOVIE_GENRE_PAIRS_SQL),
    ("movies_in_genre", M.movies_in_genre, M.MOVIES_IN_GENRE_SQL),
    ("rated_movie_rows", M.rated_movie_rows, M.RATED_MOVIE_ROWS_SQL),
    ("ratings_per_movie", M.ratings_per_movie, M.RATINGS_PER_MOVIE_SQL),
    ("mean_rating_per_movie", M.mean_rating_per_movie, M.MEAN_RATING_PER_MOVIE_SQL),
    ("truncated_mean", M.truncated_mean_rating_per_movie, M.TRUNCATED_MEAN_RATING_PER_MOVIE_SQL),
    ("top_fantasy_movies", M.top_fantasy_movies, M.TOP_FANTASY_MOVIES_SQL),
    ("top_movies_overall", M.top_movies_overall, M.TOP_MOVIES_OVERALL_SQL),
    ("genre_count_key_order", M.genre_count_key_order, M.GENRE_COUNT_KEY_ORDER_SQL),
    ("top_movies_per_genre", M.top_movies_per_genre, M.TOP_MOVIES_PER_GENRE_SQL),
    ("genre_mean_rating", M.genre_mean_rating, M.GENRE_MEAN_RATING_SQL),
    ("genre_pair_counts", M.genre_pair_counts, M.GENRE_PAIR_COUNTS_SQL),
    ("movie_rating_summary", M.movie_rating_summary, M.MOVIE_RATING_SUMMARY_SQL),
    ("user_activity_summary", M.user_activity_summary, M.USER_ACTIVITY_SUMMARY_SQL),
    ("rating_histogram_per_movie", M.rating_histogram_per_movie, M.RATING_HISTOGRAM_PER_MOVIE_SQL),
    ("shared_titles", M.shared_titles, M.SHARED_TITLES_SQL),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_top_k_is_prefix_of_top_k_plus_one(spark, mid_dir):
    five = [tuple(r) for r in M.top_movies_overall(spark, mid_dir, k=5).orderBy("rank").collect()]
    six = [tuple(r) for r in M.top_movies_overall(spark, mid_dir, k=6).orderBy("rank").collect()]
    assert six[:5] == five


def test_key_order_positions_are_dense(spark, mid_dir):
    got = [r["position"] for r in M.genre_count_key_order(spark, mid_dir).collect()]
    assert sorted(got) == list(range(1, len(got) + 1))
