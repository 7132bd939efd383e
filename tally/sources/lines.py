"""Raw delimited text lines: scanning, routing to relations by file name, and typed parsing.

A line source is any DataFrame with ``file_name``, ``line_no`` and ``value`` columns: the
``feed_lines`` table, or text files read with :func:`scan_lines`. Each layout below turns the line
text into typed columns plus a ``reason`` that is null for a well-formed line and names the first
failed check otherwise. Parsing is pure column expressions, so it runs in whole-stage code
generation with no Python worker, one pass over the lines.

Every parser first removes one trailing carriage return; a line that is then empty or only
characters U+0000..U+0020 is *blank*: skipped, and neither parsed nor malformed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.dates import parse_mdy
from tally.functions.exact import fail_unless
from tally.operators.core import compute_once
from tally.functions.text import (
    drop_trailing_cr,
    is_blank,
    is_decimal_number,
    is_integer_text,
    split_entries,
    strip_control,
)

OK, BLANK, MALFORMED = "parsed", "blank", "malformed"


@dataclass(frozen=True)
class Layout:
    """How one relation's lines look.

    ``prefixes`` are the file-name starts that route a file to this layout. ``parts`` splits the
    cleaned line into its fields or tokens; ``columns`` builds the typed output columns from the
    parts; ``reason`` builds the first failed check (null when the line is well-formed) from the
    parts and the typed columns. The three run as successive projections, so a line is split and
    each field converted once, not once per expression that uses it.
    """

    relation: str
    prefixes: tuple[str, ...]
    parts: Callable[[Column], Column]
    columns: Callable[[Column], dict[str, Column]]
    reason: Callable[[Column, dict[str, Column]], Column]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Null when every check holds, else the label of the first check that fails."""
    expr = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def _field(parts: Column, n: int) -> Column:
    """1-based field ``n`` of a split array, null when the line has fewer fields."""
    return F.get(parts, n - 1)


def _int_field(text: Column, sql_type: str) -> Column:
    stripped = strip_control(text)
    return F.when(is_integer_text(stripped), stripped.try_cast(sql_type))


# ---------------------------------------------------------------- movies: id::title::g1|g2|...
def _split_double_colon(line: Column) -> Column:
    return F.split(line, "::", -1)


def _movie_columns(parts: Column) -> dict[str, Column]:
    return {
        "movie_id": _int_field(_field(parts, 1), "bigint"),
        "title": _field(parts, 2),
        "genres": split_entries(_field(parts, 3), "|"),
    }


def _movie_reason(parts: Column, typed: dict[str, Column]) -> Column:
    return _first_failure([
        (F.size(parts) >= 3, "too few fields"),
        (typed["movie_id"].isNotNull(), "movie id is not an integer"),
    ])


# ---------------------------------------------------------- ratings: user::movie::rating[::secs]
# Seconds since 1970 of the first and last second in the years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _seconds(text: Column) -> Column:
    """A timestamp from integer seconds; null outside the years 1 to 9999."""
    seconds = _int_field(text, "bigint")
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds))


def _rating_columns(parts: Column) -> dict[str, Column]:
    return {
        "user_id": _int_field(_field(parts, 1), "bigint"),
        "movie_id": _int_field(_field(parts, 2), "bigint"),
        "rating": _int_field(_field(parts, 3), "int"),
        "rated_at": _seconds(_field(parts, 4)),
    }


def _rating_reason(parts: Column, typed: dict[str, Column]) -> Column:
    return _first_failure([
        (F.size(parts) >= 3, "too few fields"),
        (typed["user_id"].isNotNull(), "user id is not an integer"),
        (typed["movie_id"].isNotNull(), "movie id is not an integer"),
        (typed["rating"].isNotNull(), "rating is not a 32-bit integer"),
        ((F.size(parts) < 4) | typed["rated_at"].isNotNull(), "timestamp is not integer seconds"),
    ])


# ---------------------------------------------------------- trips: base,M/d/yyyy,vehicles,trips
def _split_comma(line: Column) -> Column:
    return F.split(line, ",", -1)


def _trip_columns(parts: Column) -> dict[str, Column]:
    return {
        "base": _field(parts, 1),
        "trip_date": parse_mdy(_field(parts, 2)),
        "active_vehicles": _int_field(_field(parts, 3), "int"),
        "trips": _int_field(_field(parts, 4), "int"),
    }


def _trip_reason(parts: Column, typed: dict[str, Column]) -> Column:
    return _first_failure([
        (F.size(parts) == 4, "not four fields"),
        (typed["trip_date"].isNotNull(), "date is not a real M/d/yyyy day"),
        (typed["active_vehicles"].isNotNull(), "vehicles is not a 32-bit integer"),
        (typed["trips"].isNotNull(), "trips is not a 32-bit integer"),
    ])


# ------------------------------------------------------------ videos: 7+ pipe-separated fields
def _split_pipe(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def _video_columns(parts: Column) -> dict[str, Column]:
    rating_text = strip_control(_field(parts, 7))
    rating = F.when(is_decimal_number(rating_text), rating_text.try_cast("double"))
    return {
        "video_id": _field(parts, 1),
        "category": strip_control(_field(parts, 4)),
        "rating": F.when(~F.isnan(rating) & (F.abs(rating) < float("inf")), rating),
    }


def _video_reason(parts: Column, typed: dict[str, Column]) -> Column:
    return _first_failure([
        (F.size(parts) >= 7, "too few fields"),
        (typed["rating"].isNotNull(), "rating is not a finite number"),
    ])


# ------------------------------------------------------- matrices: i j v, runs of spaces/tabs
def _tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"[^ \t\r\n]+"), 0)


def _matrix_columns(parts: Column) -> dict[str, Column]:
    return {
        "i": _int_field(_field(parts, 1), "bigint"),
        "j": _int_field(_field(parts, 2), "bigint"),
        "v": _int_field(_field(parts, 3), "bigint"),
    }


def _matrix_reason(parts: Column, typed: dict[str, Column]) -> Column:
    return _first_failure([
        (F.size(parts) >= 3, "too few fields"),
        (typed["i"].isNotNull() & typed["j"].isNotNull() & typed["v"].isNotNull(),
         "index or value is not a 64-bit integer"),
    ])


# -------------------------------------------------------- job output read back: key<TAB>value
def _split_first_tab(line: Column) -> Column:
    """``[key, rest]`` split at the first tab, or ``[line]`` when the line has no tab."""
    return F.split(line, "\t", 2)


def _kv_columns(parts: Column) -> dict[str, Column]:
    return {
        "key": _field(parts, 1),
        "value": _int_field(_field(parts, 2), "bigint"),
    }


def _kv_reason(parts: Column, typed: dict[str, Column]) -> Column:
    return _first_failure([
        (F.size(parts) == 2, "no tab"),
        (typed["value"].isNotNull(), "value is not a 64-bit integer"),
    ])


MOVIES = Layout("movies", ("movies-",), _split_double_colon, _movie_columns, _movie_reason)
RATINGS = Layout("ratings", ("ratings-",), _split_double_colon, _rating_columns, _rating_reason)
TRIPS = Layout("trips", ("trips-",), _split_comma, _trip_columns, _trip_reason)
VIDEOS = Layout("videos", ("videos-",), _split_pipe, _video_columns, _video_reason)
MATRICES = Layout("matrix", ("matrix_a", "matrix_b"), _tokens, _matrix_columns, _matrix_reason)
JOB_OUTPUT = Layout("job_output", ("result-",), _split_first_tab, _kv_columns, _kv_reason)

LAYOUTS = (MOVIES, RATINGS, TRIPS, VIDEOS, MATRICES, JOB_OUTPUT)

# Relation of a file by the start of its name; names that match none have no relation.
RELATION_PREFIXES = [
    ("movies-", "movies"),
    ("ratings-", "ratings"),
    ("trips-", "trips"),
    ("videos-", "videos"),
    ("matrix_a", "matrix_a"),
    ("matrix_b", "matrix_b"),
    ("result-", "job_output"),
]


def relation_of(file_name: Column | str = "file_name") -> Column:
    """The relation a file belongs to, decided case-sensitively by the start of its name."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    expr = F.lit(None).cast("string")
    for prefix, relation in reversed(RELATION_PREFIXES):
        expr = F.when(name.startswith(prefix), F.lit(relation)).otherwise(expr)
    return expr


def _claims(layout: Layout, file_name: Column) -> Column:
    cond = F.lit(False)
    for prefix in layout.prefixes:
        cond = cond | file_name.startswith(prefix)
    return cond


def number_lines(raw: DataFrame) -> DataFrame:
    """Number lines 1, 2, 3 ... within each file: ``file_name, block, value`` -> ``file_name,
    line_no, value``, where ``block`` is the start offset of the file split a line was read from.

    A large file is split into blocks that different tasks read, so numbering never sends a file
    to one task: each line gets its place inside its block (lines of a block are read in order
    within one partition), and each block the number of lines of the blocks before it in the same
    file, from a small table with one row per block.

    That table has one row per file split, as many as the scan has tasks, a list the driver
    already holds to schedule the scan; it is broadcast, so the lines themselves are never
    shuffled.
    """
    from pyspark.sql import Window

    tagged = raw.select("file_name", "block", F.monotonically_increasing_id().alias("pos"), "value")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = (
        tagged.groupBy("file_name", "block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
        .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    return tagged.join(F.broadcast(blocks), ["file_name", "block"]).select(
        "file_name",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "value",
    )


def _with_file_columns(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )


def scan_lines(spark: SparkSession, path: str, name_pattern: str | None = None) -> DataFrame:
    """Read a text file, or every file of a folder, as ``file_name, line_no, value`` rows.

    ``line_no`` is the 1-based position of a line within its file (see :func:`number_lines`).
    ``name_pattern`` keeps only files whose name matches the regular expression.
    """
    raw = _with_file_columns(spark.read.text(path))
    if name_pattern is not None:
        raw = raw.where(F.col("file_name").rlike(name_pattern))
    return number_lines(raw)


def stream_text_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files landing in ``folder`` as a stream of ``file_name, block, value`` rows; every file
    is read whole in one micro-batch, so :func:`number_lines` can number it inside the batch."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_columns(reader.load(folder))


def classify_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of the files ``layout`` claims, with the line as stored (``raw_value``), ``status``
    (parsed, blank, malformed), ``reason`` and the typed columns (null unless parsed)."""
    claimed = lines.where(_claims(layout, F.col("file_name")))
    cleaned = claimed.select(
        "file_name", "line_no", F.col("value").alias("raw_value"),
        drop_trailing_cr(F.col("value")).alias("_line"),
    )
    split = compute_once(cleaned, _parts=layout.parts(F.col("_line")))
    typed_exprs = layout.columns(F.col("_parts"))
    typed = compute_once(split, **typed_exprs)
    refs = {name: F.col(name) for name in typed_exprs}
    judged = compute_once(
        typed,
        _blank=is_blank(F.col("_line")),
        _fault=layout.reason(F.col("_parts"), refs),
    )
    status = (
        F.when(F.col("_blank"), F.lit(BLANK))
        .when(F.col("_fault").isNull(), F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    extra = []
    if layout is MATRICES:
        extra = [
            F.when(F.col("file_name").startswith("matrix_a"), F.lit("matrix_a"))
            .otherwise(F.lit("matrix_b"))
            .alias("matrix")
        ]
    return judged.select(
        "file_name",
        "line_no",
        "raw_value",
        status.alias("status"),
        F.when(status == F.lit(MALFORMED), F.col("_fault")).alias("reason"),
        *extra,
        *[F.when(status == F.lit(OK), F.col(name)).alias(name) for name in typed_exprs],
    )


def line_faults(lines: DataFrame, layouts: dict[str, Layout], relation: Column) -> DataFrame:
    """Judge lines of several layouts in one pass: ``relation`` (an expression over the line
    source) picks the layout of each line. Returns ``file_name, line_no, value, relation, status,
    reason``; lines whose relation is null are left out."""
    claimed = lines.select(
        "file_name", "line_no", "value", relation.alias("relation"),
        drop_trailing_cr(F.col("value")).alias("_line"),
    ).where(F.col("relation").isNotNull())
    parts = F.lit(None).cast("array<string>")
    for name, layout in reversed(list(layouts.items())):
        parts = F.when(F.col("relation") == F.lit(name), layout.parts(F.col("_line"))).otherwise(parts)
    split = compute_once(claimed, _parts=parts)
    fault = F.lit(None).cast("string")
    for name, layout in reversed(list(layouts.items())):
        check = layout.reason(F.col("_parts"), layout.columns(F.col("_parts")))
        fault = F.when(F.col("relation") == F.lit(name), check).otherwise(fault)
    judged = compute_once(split, _blank=is_blank(F.col("_line")), _fault=fault)
    status = (
        F.when(F.col("_blank"), F.lit(BLANK))
        .when(F.col("_fault").isNull(), F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    return judged.select(
        "file_name", "line_no", "value", "relation",
        status.alias("status"),
        F.when(status == F.lit(MALFORMED), F.col("_fault")).alias("reason"),
    )


def parse_lines(lines: DataFrame, layout: Layout, on_error: str = "drop") -> DataFrame:
    """Typed rows of the well-formed lines of ``layout``'s files, keyed by file_name and line_no.

    ``on_error="drop"`` leaves malformed lines out; ``"fail"`` stops the job at a malformed line,
    even when the bad field is not selected afterwards.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = classify_lines(lines, layout).where(F.col("status") != F.lit(BLANK))
    if on_error == "fail":
        classified = classified.where(
            fail_unless(F.col("status") == F.lit(OK), f"malformed {layout.relation} line")
        )
    else:
        classified = classified.where(F.col("status") == F.lit(OK))
    names = list(layout.columns(F.col("_parts")).keys())
    if layout is MATRICES:
        names = ["matrix", *names]
    return classified.select("file_name", "line_no", *names)


def load_movies(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Movie rows ``movie_id, title, genres`` from ``id::title::g1|g2`` lines."""
    return parse_lines(lines, MOVIES, on_error)


def load_ratings(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Rating rows ``user_id, movie_id, rating, rated_at`` from ``user::movie::rating[::secs]``."""
    return parse_lines(lines, RATINGS, on_error)


def load_trips(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Trip reports ``base, trip_date, active_vehicles, trips`` from ``base,M/d/yyyy,v,t`` lines."""
    return parse_lines(lines, TRIPS, on_error)


def load_videos(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Video rows ``video_id, category, rating`` from pipe-separated lines of 7+ fields."""
    return parse_lines(lines, VIDEOS, on_error)


def load_matrix(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Coordinate triples ``matrix, i, j, v`` from whitespace-separated ``i j v`` lines."""
    return parse_lines(lines, MATRICES, on_error)


def load_key_values(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``key, value`` rows from an earlier job's ``key<TAB>integer`` output lines."""
    return parse_lines(lines, JOB_OUTPUT, on_error)
