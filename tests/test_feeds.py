"""Raw line parsing and routing: hand-made lines, laws over the feed and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import  rows
from tally.plans import movies as M
from tally.sources import lines as L

SCHEMA = "file_name STRING, line_no BIGINT, value STRING"


def _lines(spark, file_name, texts):
    return spark.createDataFrame([(file_name, n + 1, t) for n, t in enumerate(texts)], SCHEMA)


def test_movie_lines(spark):
    df = _lines(spark, "movies-001.dat", [
        "1::Paper Dragon (2001)::Animation|Children's|Fantasy\r",
        "3::Moonwell: The Return (2004)::Adventure|Fantasy",
        "4::Quiet Harbor (1998):: Drama ||",
        "8::Untagged (2020)::",
        "  \r",
        "9::No genre field",
    ])
    got = rows(L.parse_lines(df, L.MOVIES))
    assert got == [
        ("movies-001.dat", 1, 1, "Paper Dragon (2001)", ("Animation", "Children's", "Fantasy")),
        ("movies-001.dat", 2, 3, "Moonwell: The Return (2004)", ("Adventure", "Fantasy")),
        ("movies-001.dat", 3, 4, "Quiet Harbor (1998)", ("Drama",)),
        ("movies-001.dat", 4, 8, "Untagged (2020)", ()),
    ]
    with pytest.raises(Exception, match="malformed movies line"):
        L.parse_lines(df, L.MOVIES, on_error="fail").select("file_name").collect()


def test_rating_lines(spark):
    df = _lines(spark, "ratings-001.dat", ["1::2::4::1000", "2::2::4", "UserID::MovieID::Rating", "1::1::4.5", "3::3::5::x"])
    got = rows(L.parse_lines(df, L.RATINGS))
    assert got == [
        ("ratings-001.dat", 1, 1, 2, 4, dt.datetime(1970, 1, 1, 0, 16, 40)),
        ("ratings-001.dat", 2, 2, 2, 4, None),
    ]


def test_trip_lines(spark):
    df = _lines(spark, "trips-001.csv", [
        "B1,1/1/2015,10,100", "B1,01/08/2015, 20 ,250", "dispatching_base_number,date,active_vehicles,trips",
        "B1,2/30/2015,1,1", "B1,1/1/2015,12.0,1", "B1,1/1/2015,1",
    ])
    got = rows(L.parse_lines(df, L.TRIPS))
    assert got == [
        ("trips-001.csv", 1, "B1", dt.date(2015, 1, 1), 10, 100),
        ("trips-001.csv", 2, "B1", dt.date(2015, 1, 8), 20, 250),
    ]


def test_video_lines(spark):
    # Made-up crawl lines: an empty uploader, a backslash, a padded rating and a NaN rating.
    df = _lines(spark, "videos-001.dat", [
        "v1|u1|1|Music|10|100|4.5", "v2|u2|1|Music|10|100|3.5|extra",
        "v3|u3|1| News & Politics |10|100| 4.75", "v4||1|Comedy|10|100|4.0",
        "v5|u\\5|1|Sports|10|100|2.0", "v6|u6|1|Sports|10|100|NaN", "v7|u7|1|Sports",
    ])
    got = rows(L.parse_lines(df, L.VIDEOS))
    assert [r[2:] for r in got] == [
        ("v1", "Music", 4.5), ("v2", "Music", 3.5), ("v3", "News & Politics", 4.75),
        ("v4", "Comedy", 4.0), ("v5", "Sports", 2.0),
    ]


def test_matrix_lines(spark):
    df = _lines(spark, "matrix_a-001", ["0 0 1", "1\t\t2   3 extra", "0 0", "5 5 9223372036854775807", "1 2 x3"])
    got = rows(L.parse_lines(df, L.MATRICES))
    assert got == [
        ("matrix_a-001", 1, "matrix_a", 0, 0, 1),
        ("matrix_a-001", 2, "matrix_a", 1, 2, 3),
        ("matrix_a-001", 4, "matrix_a", 5, 5, 9223372036854775807),
    ]


def test_key_value_round_trip(spark, mid_dir):
    counts = M.genre_count(spark, mid_dir)
    text = M.genre_count_text_lines(spark, mid_dir)
    as_lines = text.select(
        __import__("pyspark.sql.functions", fromlist=["lit"]).lit("result-00000.tsv").alias("file_name"),
        __import__("pyspark.sql.functions", fromlist=["monotonically_increasing_id"]).monotonically_increasing_id().alias("line_no"),
        text["line"].alias("value"),
    )
    back = L.parse_lines(as_lines, L.JOB_OUTPUT).select("key", "value")
    assert rows(back) == rows(counts)


def test_scan_lines_numbers_lines_per_file(spark):
    folder = tempfile.mkdtemp(prefix="tally-scan-")
    with open(os.path.join(folder, "movies-001.dat"), "w", newline="") as f:
        f.write("1::A (2001)::Drama\r\n2::B (2002)::Comedy\r\n3::C (2003)::Fantasy")
    with open(os.path.join(folder, "trips-001.csv"), "w") as f:
        f.write("B1,1/1/2015,10,100\nB1,1/2/2015,10,100\n")
    got = rows(L.scan_lines(spark, folder))
    assert got == [
        ("movies-001.dat", 1, "1::A (2001)::Drama"),
        ("movies-001.dat", 2, "2::B (2002)::Comedy"),
        ("movies-001.dat", 3, "3::C (2003)::Fantasy"),
        ("trips-001.csv", 1, "B1,1/1/2015,10,100"),
        ("trips-001.csv", 2, "B1,1/2/2015,10,100"),
    ]
