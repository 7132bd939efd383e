"""Operators on hand-made rows: text key order, text line formats, loader fail mode, positions."""

from __future__ import annotations

import pytest
from conftest import rows

from tally.operators import count_by, sort_by_key_text, union_all, with_position
from tally.operators.core import join_spread
from tally.plans import trips as T
from tally.sinks.text import key_value_lines, tuple_lines
from tally.sources import lines as L

LINE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"


def test_sort_by_key_text_is_byte_order(spark):
    df = spark.createDataFrame(
        [("MON", 2, 0), ("FRI", 10, 0), ("SUN", 2, 0), ("Dark Fantasy", 1, 1), ("Drama", 1, 1)],
        "k STRING, i BIGINT, j BIGINT",
    )
    keys = [r["k"] for r in sort_by_key_text(df.select("k"), ["k"]).collect()]
    assert keys == ["Dark Fantasy", "Drama", "FRI", "MON", "SUN"]
    cells = [(r["i"], r["j"]) for r in sort_by_key_text(df.select("i", "j").distinct(), ["i", "j"]).collect()]
    assert cells == [(1, 1), (10, 0), (2, 0)]


def test_trip_lines_formats(spark):
    reports = spark.createDataFrame(
        [("B1", "1/1/2015", 10, 100), ("B1", "01/08/2015", 20, 250), ("B1", "1/4/2015", 5, 40)],
        "base STRING, trip_date STRING, active_vehicles INT, trips INT",
    )
    totals = T.weekday_totals(reports)
    lines = {r[0] for r in key_value_lines(totals, ["base", "weekday"], ["trips", "vehicles"]).collect()}
    assert lines == {"B1,THR\t350,30", "B1,SUN\t40,5"}
    thu = T.weekday_totals(reports, thursday="THU")
    assert {r[0] for r in tuple_lines(thu, ["base", "weekday", "trips", "vehicles"]).collect()} == {
        "(B1,THU,350,30)", "(B1,SUN,40,5)"
    }


def test_text_lines_reject_null_fields(spark):
    df = spark.createDataFrame([(None, 1)], "genre STRING, n BIGINT")
    with pytest.raises(Exception, match="NULL"):
        key_value_lines(df, ["genre"], ["n"]).collect()


BAD_LINES = [
    ("movies-x.dat", "9::No genre field", L.MOVIES),
    ("ratings-x.dat", "1::1::4.5", L.RATINGS),
    ("trips-x.csv", "base,date,vehicles,trips", L.TRIPS),
    ("trips-x.csv", "B1,2/30/2015,1,1", L.TRIPS),
    ("videos-x.dat", "v1|u1|1|Music|10|100|NaN", L.VIDEOS),
    ("matrix_a-x", "0 0", L.MATRICES),
    ("result-x.tsv", "Drama 12", L.JOB_OUTPUT),
]


@pytest.mark.parametrize("file_name,text,layout", BAD_LINES, ids=[b[1] for b in BAD_LINES])
def test_bad_line_fails_or_drops(spark, file_name, text, layout):
    df = spark.createDataFrame([(file_name, 1, text), (file_name, 2, "")], LINE_SCHEMA)
    assert L.parse_lines(df, layout, on_error="drop").count() == 0
    with pytest.raises(Exception, match="malformed"):
        L.parse_lines(df, layout, on_error="fail").select("line_no").collect()


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    parsed = L.parse_lines(empty, L.TRIPS)
    assert parsed.count() == 0
    assert parsed.columns == ["file_name", "line_no", "base", "trip_date", "active_vehicles", "trips"]


def test_positions_follow_order_across_partitions(spark):
    df = spark.range(0, 1000).selectExpr("cast(id * 7919 % 1000 as string) as key")
    numbered = with_position(df, ["key"], "position", partitions=7).collect()
    ordered = sorted(numbered, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, 1001))
    assert [r["key"] for r in ordered] == sorted(r["key"] for r in numbered)


def test_union_then_count_law(spark):
    a = spark.createDataFrame([("x",), ("y",)], "k STRING")
    b = spark.createDataFrame([("x",)], "k STRING")
    assert rows(count_by(union_all(a, b), ["k"])) == [("x", 2), ("y", 1)]


def test_join_spread_equals_the_plain_join(spark):
    facts = spark.range(1000).selectExpr("if(id % 3 = 0, 7, id % 50) AS k", "id AS v").union(
        spark.createDataFrame([(None, 1), (99, 2)], "k long, v long")
    )
    names = spark.range(50).selectExpr("id AS k", "id * 2 AS w")
    spread = join_spread(facts, names, "k", parts=5)
    assert spread.columns == ["k", "v", "w"]
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, facts.join(names, "k").collect()))
