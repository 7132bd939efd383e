"""Command line: run a job on a folder of tables and write its output.

    python -m tally genre_count --tables /data/tables --output /data/out/genre_count
    python -m tally top_fantasy_movies --tables /data/tables --output /data/out/top --k 10
    python -m tally trips_by_weekday --tables /data/tables --output /data/out/trips --quarantine /data/out/bad_trips
    python -m tally trips_by_weekday --input /data/trips-2015.csv --output /data/out/trips --thursday THU

Text outputs follow each job's line format; table outputs are Parquet. ``--master`` defaults to the
one spark-submit provides. With ``--input``, the six basic jobs read raw text files, whose names say what they
hold (``movies-``, ``ratings-``, ``trips-``, ``videos-``, ``matrix_a``, ``matrix_b``), and write their lines in the
order of the keys. Jobs not listed as text or table outputs are written as Parquet tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tally.plans import feeds, forecasts, graphs, matrices, models, movies, ratings, text_reports, trips, videos
from tally.sinks.text import refuse_input_folders, write_key_values, write_lines, write_table, write_tuples
from tally.sources.lines import scan_lines
from tally.sources.tables import read_table


def _session(master: str | None, ui: bool = False) -> SparkSession:
    builder = (
        SparkSession.builder.appName("tally")
        .config("spark.ui.enabled", "true" if ui else "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <name>.parquet tables")
    source.add_argument("--input", help="text file, or folder of text files")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--k", type=int, default=None)
    parser.add_argument("--genre", default=None)
    parser.add_argument("--thursday", default=None, help="how Thursday is written, THR by default")
    parser.add_argument("--quarantine", default=None, help="folder for rejected rows, where the job has them")
    parser.add_argument("--previous", default=None, help="earlier snapshot table to upsert into")
    parser.add_argument("--master", default=None)
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in ("k", "genre", "thursday") if getattr(args, name) is not None}
    job = text_reports.REPORTS.get(args.job) if args.input else _find_job(args.job)
    if job is None:
        raise SystemExit(f"unknown job {args.job!r}" + (" for text files" if args.input else ""))
    if args.input:
        given |= {name: getattr(args, name) for name in ("quarantine", "previous") if getattr(args, name)}
    unused = given.keys() - inspect.signature(job).parameters.keys()
    if unused:
        raise SystemExit(f"{args.job} takes no --{min(unused)}")
    if args.k is not None and args.k < 1:
        raise SystemExit("--k must be at least 1")
    spark = _session(args.master, args.ui)
    t, out = args.tables, args.output
    if args.input:
        refuse_input_folders(spark, out, [args.input])
        text_reports.write_report(args.job, scan_lines(spark, args.input), out, **given)
        return
    for path in (out, args.quarantine):
        if path:
            refuse_input_folders(spark, path, [folder for folder in (t, args.previous) if folder])

    if args.job == "genre_count":
        write_key_values(movies.genre_count(spark, t), ["genre"], ["n_movies"], out)
    elif args.job == "genre_count_text_lines":
        write_lines(movies.genre_count_text_lines(spark, t), out)
    elif args.job == "trips_by_weekday":
        write_key_values(trips.trips_by_weekday(spark, t, **given),["base", "weekday"], ["trips", "vehicles"], out)
        if args.quarantine:
            write_table(trips.trip_quarantine(read_table(spark, t, "trips")), args.quarantine)
    elif args.job == "trips_tuple_lines":
        write_tuples(trips.trips_by_weekday(spark, t, "THU"), ["base", "weekday", "trips", "vehicles"], out)
    elif args.job == "top_fantasy_movies":
        write_lines(movies.top_fantasy_movie_lines(spark, t, **given), out)
    elif args.job == "top_video_categories":
        write_lines(videos.top_video_category_lines(spark, t, **given), out)
    elif args.job in ("matrix_add", "matrix_multiply"):
        job = matrices.matrix_add if args.job == "matrix_add" else matrices.matrix_multiply
        write_key_values(job(spark, t), ["i", "j"], ["v"], out)
    elif args.job == "dedup_ratings":
        ratings.write_dedup_ratings(spark, t, out)
    elif args.job == "invalid_ratings_quarantine":
        ratings.write_rating_split(spark, t, out)
    elif args.job == "malformed_line_quarantine":
        write_table(feeds.malformed_line_quarantine(spark, t), out)
    elif args.job == "latest_video_crawl":
        arriving = read_table(spark, t, "videos")
        if args.previous:
            merged = videos.upsert_snapshots(spark.read.parquet(args.previous), arriving)
        else:
            merged = videos.snapshots(arriving).select(*videos.VIDEO_COLUMNS)
        write_table(merged, out)
    else:
        write_table(job(spark, t, **given), out)


def _find_job(name: str):
    """A job function of the plan modules taking ``(spark, tables_dir)``, by name."""
    from tally.streaming import jobs as streaming

    for module in (movies, ratings, trips, videos, matrices, feeds, graphs, forecasts, models, streaming):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    return None


def main() -> None:
    run(sys.argv[1:])
