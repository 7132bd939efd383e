"""End to end from raw text files to text output: scan the files, parse them, run the job and
write key-tab-value lines, then read the lines back."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tally.plans import movies as M
from tally.plans import trips as T
from tally.sinks.text import write_key_values
from tally.sources.lines import load_key_values, load_movies, load_trips, scan_lines

MOVIE_TEXT = "\r\n".join([
    "1::Paper Dragon (2001)::Animation|Children's|Fantasy",
    "2::Lantern Keeper, The (1999)::Fantasy|Drama",
    "3::Moonwell: The Return (2004)::Adventure|Fantasy",
    "4::Quiet Harbor (1998):: Drama ||",
    "5::Unseen Realm (2010)::Fantasy",
    "6::Paper Dragon (2001)::Fantasy",
    '7::"Night" Shift (1987)::Dark Fantasy|Sci-Fi',
    "8::Untagged (2020)::",
])

TRIP_TEXT = "\n".join([
    "B1,1/1/2015,10,100",
    "B1,01/08/2015,20,250",
    "B1,1/4/2015,5,40",
    "B2,2/29/2016,7,70",
    "B2,12/31/2015,1,2000000000",
    "B2,1/7/2016,2,2000000000",
]) + "\n"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            out.extend(line.rstrip("\n") for line in f)
    return out


def test_genre_count_from_text_to_text(spark):
    root = tempfile.mkdtemp(prefix="tally-e2e-")
    inbox = os.path.join(root, "in")
    os.makedirs(inbox)
    _write(inbox, "movies-001.dat", MOVIE_TEXT)
    movies = load_movies(scan_lines(spark, inbox), on_error="fail").select(
        "movie_id", "title", F.array_join("genres", "|").alias("genres")
    )
    write_key_values(M.genre_counts(movies), ["genre"], ["n_movies"], os.path.join(root, "out"))
    assert sorted(_lines(os.path.join(root, "out"))) == sorted([
        "Adventure\t1", "Animation\t1", "Children's\t1", "Dark Fantasy\t1",
        "Drama\t2", "Fantasy\t5", "Sci-Fi\t1",
    ])
    back = scan_lines(spark, os.path.join(root, "out"))
    back = back.withColumn("file_name", F.concat(F.lit("result-"), F.col("file_name")))
    assert load_key_values(back, on_error="fail").count() == 7


def test_trips_from_text_to_text(spark):
    root = tempfile.mkdtemp(prefix="tally-e2e-")
    inbox = os.path.join(root, "in")
    os.makedirs(inbox)
    _write(inbox, "trips-001.csv", TRIP_TEXT)
    parsed = load_trips(scan_lines(spark, inbox), on_error="fail").select(
        "base", F.date_format("trip_date", "M/d/yyyy").alias("trip_date"), "active_vehicles", "trips"
    )
    totals = T.weekday_totals(parsed)
    write_key_values(totals, ["base", "weekday"], ["trips", "vehicles"], os.path.join(root, "out"))
    assert sorted(_lines(os.path.join(root, "out"))) == [
        "B1,SUN\t40,5", "B1,THR\t350,30", "B2,MON\t70,7", "B2,THR\t4000000000,3",
    ]
