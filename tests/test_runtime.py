"""Where state goes, and the guard against overwriting a job's own input."""

from __future__ import annotations

import os

import pytest

from tally.runtime import checkpoint_root, state_folder
from tally.sinks.text import refuse_own_input
from tally.sources.tables import read_table


def test_checkpoint_root_uses_the_session_setting(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert checkpoint_root(spark) == configured.rstrip("/")
    first, second = state_folder(spark, "job"), state_folder(spark, "job")
    assert first != second and first.startswith(checkpoint_root(spark) + "/job-")


@pytest.mark.parametrize("relative", ["movies.parquet", "", "movies.parquet/inside"])
def test_refuses_paths_overlapping_the_input(spark, small_dir, relative):
    df = read_table(spark, small_dir, "movies")
    with pytest.raises(ValueError, match="refusing"):
        refuse_own_input(df, os.path.join(small_dir, relative) if relative else small_dir)


def test_accepts_an_unrelated_path(spark, small_dir, tmp_path):
    refuse_own_input(read_table(spark, small_dir, "movies"), str(tmp_path / "out"))
