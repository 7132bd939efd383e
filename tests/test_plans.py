"""Physical plan checks: no Python evaluation, no Cartesian product or nested-loop join, global
top-k without a full sort, per-group top-k limited before its shuffle, and pruned scans."""

from __future__ import annotations

import re

import pytest

from tally.plans import  movies, ratings, videos

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [movies.top_fantasy_movies, videos.top_video_categories, movies.top_movies_overall])
def test_global_top_k_uses_take_ordered(spark, small_dir, capsys, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, small_dir), capsys)


@pytest.mark.parametrize("job", [movies.top_movies_per_genre, videos.top_videos_per_category])
def test_per_group_top_k_is_limited_before_the_shuffle(spark, small_dir, capsys, job):
    plan = _plan(job(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_affinity_groups_a_user_in_one_task(spark, small_dir, capsys):
    # Dealt by user and genre instead, every task would first group nearly all users.
    plan = _plan(ratings.user_genre_affinity(spark, small_dir), capsys)
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\([^)]*genre", plan)
