"""The command line writes each job's text format and refuses to overwrite its own input."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tally import cli
from tally.plans import movies as M


def _read_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            out.extend(line.rstrip("\n") for line in f)
    return out


def test_genre_count_command(spark, mid_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tally-cli-"), "genres")
    cli.run(["genre_count", "--tables", mid_dir, "--output", out])
    cli.run(["genre_count", "--tables", mid_dir, "--output", out])
    lines = _read_lines(out)
    expected = {f"{g}\t{n}" for g, n in M.genre_count(spark, mid_dir).collect()}
    assert set(lines) == expected and len(lines) == len(expected)


def test_top_movies_command_lowest_first(spark, mid_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tally-cli-"), "top")
    cli.run(["top_fantasy_movies", "--tables", mid_dir, "--output", out, "--k", "5"])
    scores = [float(line.rsplit("\t", 1)[1]) for line in _read_lines(out)]
    assert len(scores) == 5 and scores == sorted(scores)


def test_tuple_lines_never_overwrite(spark, mid_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tally-cli-"), "tuples")
    cli.run(["trips_tuple_lines", "--tables", mid_dir, "--output", out])
    with pytest.raises(Exception):
        cli.run(["trips_tuple_lines", "--tables", mid_dir, "--output", out])


def test_refuses_to_overwrite_own_input(spark, mid_dir):
    with pytest.raises(ValueError, match="refusing"):
        cli.run(["genre_count", "--tables", mid_dir, "--output", os.path.join(mid_dir, "movies.parquet")])


def test_video_snapshot_upsert(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="tally-cli-")
    cli.run(["latest_video_crawl", "--tables", odd_dir, "--output", f"{root}/v1"])
    cli.run(["latest_video_crawl", "--tables", odd_dir, "--previous", f"{root}/v1", "--output", f"{root}/v2"])
    assert spark.read.parquet(f"{root}/v2").count() == spark.read.parquet(f"{root}/v1").count()


def test_other_jobs_write_parquet_tables(spark, mid_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tally-cli-"), "gaps")
    cli.run(["base_activity_gaps", "--tables", mid_dir, "--output", out])
    from tally.plans import trips as T

    assert spark.read.parquet(out).count() == T.base_activity_gaps(spark, mid_dir).count()
    with pytest.raises(SystemExit):
        cli.run(["no_such_job", "--tables", mid_dir, "--output", out])
