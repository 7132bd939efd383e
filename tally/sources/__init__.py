"""Table readers and raw text line parsers."""

from tally.sources.lines import (
    JOB_OUTPUT,
    LAYOUTS,
    MATRICES,
    MOVIES,
    RATINGS,
    TRIPS,
    VIDEOS,
    Layout,
    classify_lines,
    load_key_values,
    load_matrix,
    load_movies,
    load_ratings,
    load_trips,
    load_videos,
    parse_lines,
    relation_of,
    scan_lines,
)
from tally.sources.tables import SCHEMAS, read_stream_table, read_table, table_path

__all__ = [
    "JOB_OUTPUT",
    "LAYOUTS",
    "MATRICES",
    "MOVIES",
    "RATINGS",
    "SCHEMAS",
    "TRIPS",
    "VIDEOS",
    "Layout",
    "classify_lines",
    "load_key_values",
    "load_matrix",
    "load_movies",
    "load_ratings",
    "load_trips",
    "load_videos",
    "parse_lines",
    "read_stream_table",
    "read_table",
    "relation_of",
    "scan_lines",
    "table_path",
]
