"""Rating feed jobs: DuckDB statements, laws and error bounds of the estimates."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from conftest import assert_same, duck, rows

from tally.plans import movies as M
from tally.plans import ratings as R

CASES = [
    ("dedup_ratings", R.dedup_ratings, R.DEDUP_RATINGS_SQL),
    ("latest_rating_per_user_movie", R.latest_rating_per_user_movie, R.LATEST_RATING_PER_USER_MOVIE_SQL),
    ("orphan_ratings", R.orphan_ratings, R.ORPHAN_RATINGS_SQL),
    ("unrated_movies", R.unrated_movies, R.UNRATED_MOVIES_SQL),
    ("invalid_ratings_quarantine", R.invalid_ratings_quarantine, R.INVALID_RATINGS_QUARANTINE_SQL),
    ("daily_rating_counts", R.daily_rating_counts, R.DAILY_RATING_COUNTS_SQL),
    ("monthly_genre_ratings", R.monthly_genre_ratings, R.MONTHLY_GENRE_RATINGS_SQL),
    ("genre_rating_trend", R.genre_rating_trend, R.GENRE_RATING_TREND_SQL),
    ("user_genre_affinity", R.user_genre_affinity, R.USER_GENRE_AFFINITY_SQL),
    ("movie_rating_drift", R.movie_rating_drift, R.MOVIE_RATING_DRIFT_SQL),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_dedup_is_idempotent(spark, odd_dir):
    once = R.dedup_ratings(spark, odd_dir)
    assert rows(R.distinct_rows(once, R.RATING_IDENTITY)) == rows(once)


def test_clean_plus_quarantine_is_input(spark, odd_dir):
    total = R._ratings(spark, odd_dir).count()
    assert R.clean_ratings(spark, odd_dir).count() + R.invalid_ratings_quarantine(spark, odd_dir).count() == total


def test_write_rating_split_round_trip(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tally-split-"), "checked")
    R.write_rating_split(spark, odd_dir, out)
    clean = spark.read.parquet(f"{out}/outcome=clean").select(*R.RATING_COLUMNS)
    quarantined = spark.read.parquet(f"{out}/outcome=quarantine")
    assert rows(clean) == rows(R.clean_ratings(spark, odd_dir))
    assert rows(quarantined) == rows(R.invalid_ratings_quarantine(spark, odd_dir))


def test_approx_distinct_within_bounds(spark, mid_dir):
    est = {r[0]: r[1] for r in R.approx_distinct_raters_per_movie(spark, mid_dir).collect()}
    exact = dict(
        duck(mid_dir).execute(
            "SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1"
        ).fetchall()
    )
    assert est.keys() == exact.keys()
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)


def test_rating_quantiles_are_exact_ranks(spark, odd_dir):
    got = {r[0]: (r[1], r[2]) for r in R.approx_rating_quantiles_per_genre(spark, odd_dir).collect()}
    con = duck(odd_dir)
    values = con.execute(
        f"""SELECT g.genre, list(r.rating ORDER BY r.rating)
            FROM ({M._MOVIE_GENRE_SET_SQL}) g JOIN ratings r USING (movie_id)
            WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1"""
    ).fetchall()
    assert set(got) == {g for g, _ in values}
    for genre, ordered in values:
        n = len(ordered)
        for q, value in zip((0.5, 0.9), got[genre], strict=True):
            positions = [i + 1 for i, v in enumerate(ordered) if v == value]
            target = q * n
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters(spark, mid_dir):
    got = {r[0]: r[1] for r in R.approx_top_movies_by_count(spark, mid_dir).collect()}
    counts = dict(
        duck(mid_dir).execute(
            "SELECT movie_id, count(*) FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1"
        ).fetchall()
    )
    total = sum(counts.values())
    for movie, n in counts.items():
        if n >= 0.005 * total:
            assert movie in got
        if n < 0.004 * total:
            assert movie not in got
    for movie, est in got.items():
        assert abs(est - counts[movie]) <= 0.001 * total


def test_sample_size_and_reproducibility(spark, mid_dir):
    p = 0.05
    n = R._ratings(spark, mid_dir).count()
    first = rows(R.sampled_ratings(spark, mid_dir, fraction=p, seed=11))
    again = rows(R.sampled_ratings(spark, mid_dir, fraction=p, seed=11))
    assert first == again
    assert abs(len(first) - n * p) <= 5 * math.sqrt(n * p * (1 - p))


def test_arrival_lag_counts_every_row(spark, odd_dir):
    lag = R.rating_arrival_lag(spark, odd_dir).collect()
    assert sum(r["n_rows"] for r in lag) == R._ratings(spark, odd_dir).count()
    late = duck(odd_dir).execute(
        "SELECT count(*) FROM ratings WHERE epoch_us(received_at) - epoch_us(rated_at) > 86400000000"
    ).fetchall()[0][0]
    assert sum(r["n_late"] for r in lag) == late
    assert all(r["p50_lag_sec"] <= r["p99_lag_sec"] <= r["max_lag_sec"] for r in lag)
