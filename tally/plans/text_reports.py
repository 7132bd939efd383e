"""The six basic jobs straight from raw text lines, as reports in the order of their keys.

Each report takes lines as ``file_name, line_no, value``, from ``scan_lines`` or a table of lines, parses
those of its own files and leaves malformed ones out. A report has ``position, key, total, vehicles, mean``;
columns that it does not use are null. ``write_report`` writes it as ``key<TAB>values`` lines in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.core import sum_by, union_all, with_weekday
from tally.operators.matrix import matrix_product, matrix_sum
from tally.operators.rank import with_position
from tally.plans.movies import genre_counts, top_movies_in_genre
from tally.plans.videos import top_categories
from tally.sinks.text import key_value_lines, write_lines
from tally.sources.lines import load_matrix, load_movies, load_ratings, load_trips, load_videos
from tally.sources.tables import read_table

VALUES = {"total": "bigint", "vehicles": "bigint", "mean": "double"}


def _report(rows: DataFrame, position: Column | str, key: Column | str, **values: str) -> DataFrame:
    filled = [F.col(values[name]) if name in values else F.lit(None) for name in VALUES]
    position, key = (F.col(c) if isinstance(c, str) else c for c in (position, key))
    return rows.select(
        position.cast("bigint").alias("position"), key.alias("key"),
        *(value.cast(kind).alias(name) for value, (name, kind) in zip(filled, VALUES.items(), strict=True)),
    )


def _by_key(rows: DataFrame, *keys: str, **values: str) -> DataFrame:
    """Positions in the byte order of the comma-joined keys."""
    keyed = rows.select(F.concat_ws(",", *keys).alias("key"), *values.values())
    return _report(with_position(keyed, ["key"]), "position", "key", **values)


def _from_worst(rows: DataFrame, key: str, tie_break: str) -> DataFrame:
    """Positions of a few best rows, the worst of them first; of equal means the larger ``tie_break`` first."""
    order = Window.orderBy("avg_rating", F.desc(tie_break))
    return _report(rows, F.row_number().over(order), key, mean="avg_rating")


def _movies(lines: DataFrame) -> DataFrame:
    return load_movies(lines).withColumn("genres", F.array_join("genres", "|"))


def genre_count(lines: DataFrame) -> DataFrame:
    """Listings per genre."""
    return _by_key(genre_counts(_movies(lines)), "genre", total="n_movies")


def trips_by_weekday(lines: DataFrame, thursday: str = "THR") -> DataFrame:
    """Trips and vehicles per base and weekday."""
    days = with_weekday(load_trips(lines), "trip_date", "weekday", thursday)
    totals = sum_by(days, ["base", "weekday"], ["trips", "active_vehicles"], ["trips", "vehicles"])
    return _by_key(totals, "base", "weekday", total="trips", vehicles="vehicles")


def top_fantasy_movies(lines: DataFrame, k: int = 10, genre: str = "Fantasy") -> DataFrame:
    """The k best rated movies of a genre. Of several lines with one movie id, the first counts."""
    first = F.min_by(F.struct("title", "genres"), F.struct("file_name", "line_no")).alias("first")
    movies = _movies(lines).groupBy("movie_id").agg(first).select("movie_id", "first.*")
    return _from_worst(top_movies_in_genre(movies, load_ratings(lines), k, genre), "title", "movie_id")


def top_video_categories(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k best rated video categories."""
    return _from_worst(top_categories(load_videos(lines), k), "category", "category")


def _two_matrices(lines: DataFrame) -> list[DataFrame]:
    cells = load_matrix(lines)
    return [cells.where(F.col("matrix") == name).select("i", "j", "v") for name in ("matrix_a", "matrix_b")]


def matrix_add(lines: DataFrame) -> DataFrame:
    """Cells of the sum of both matrices."""
    return _by_key(matrix_sum(*_two_matrices(lines)), "i", "j", total="v")


def matrix_multiply(lines: DataFrame) -> DataFrame:
    """Cells of the product of both matrices."""
    return _by_key(matrix_product(*_two_matrices(lines)), "i", "j", total="v")


REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (genre_count, trips_by_weekday, top_fantasy_movies, top_video_categories, matrix_add, matrix_multiply)
}


def write_report(name: str, lines: DataFrame, path: str, **parameters: object) -> None:
    """Write a report as ``key<TAB>values`` lines in the order of its positions, replacing earlier output."""
    values = {"trips_by_weekday": ["total", "vehicles"], "top_fantasy_movies": ["mean"], "top_video_categories": ["mean"]}
    rows = REPORTS[name](lines, **parameters).orderBy("position")
    write_lines(key_value_lines(rows, ["key"], values.get(name, ["total"])), path)


def text_file_reports(spark: SparkSession, tables: str) -> DataFrame:
    """All six reports over the table of raw lines, each row with the name of its ``report``."""
    lines = read_table(spark, tables, "feed_lines")
    return union_all(*(report(lines).select(F.lit(name).alias("report"), "*") for name, report in REPORTS.items()))
