"""Generated inputs checked against plain-Python computations of the same results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows

from tally.functions.text import genre_entries
from tally.operators import cell_products, matrix_product, top_k
from tally.plans import movies as M
from tally.plans import trips as T

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
CTL = "".join(chr(c) for c in range(0x21))

piece = st.text(alphabet=st.sampled_from(list("abAB \t|") + ["\x0b", "é"]), max_size=6)


@SETTINGS
@given(st.lists(st.one_of(st.none(), piece), min_size=1, max_size=12))
def test_genre_entries_match_python(spark, genres):
    df = spark.createDataFrame([(i, g) for i, g in enumerate(genres)], "movie_id BIGINT, genres STRING")
    got = {r[0]: list(r[1]) if r[1] is not None else None for r in df.select("movie_id", genre_entries("genres")).collect()}
    for i, g in enumerate(genres):
        expected = None if g is None else [p.strip(CTL) for p in g.split("|") if p.strip(CTL)]
        assert got[i] == expected
    counts = Counter(e for g in genres if g is not None for e in (p.strip(CTL) for p in g.split("|")) if e)
    assert dict(rows(M.genre_counts(df))) == dict(counts)


day = st.dates(min_value=dt.date(2014, 1, 1), max_value=dt.date(2016, 12, 31))
report = st.tuples(
    st.sampled_from(["B1", "B2", "B1 "]),
    st.one_of(day.map(lambda d: f"{d.month}/{d.day}/{d.year}"), day.map(lambda d: f"{d.month:02d}/{d.day:02d}/{d.year}"),
              st.sampled_from(["2/30/2015", "13/2/2015", "2015-03-04", None])),
    st.one_of(st.none(), st.integers(0, 2**31 - 1)),
    st.one_of(st.none(), st.integers(0, 2**31 - 1)),
)
NAMES = ["MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN"]


def _parse(text):
    try:
        m, d, y = text.split("/")
        if len(y) != 4 or not (1 <= len(m) <= 2) or not (1 <= len(d) <= 2):
            return None
        return dt.date(int(y), int(m), int(d))
    except (AttributeError, ValueError):
        return None


@SETTINGS
@given(st.lists(report, min_size=1, max_size=30), st.integers(1, 7))
def test_weekday_totals_match_python(spark, reports, parts):
    df = spark.createDataFrame(reports, "base STRING, trip_date STRING, active_vehicles INT, trips INT")
    expected = defaultdict(lambda: [0, 0])
    for base, text, vehicles, trips in reports:
        d = _parse(text)
        if d is None or vehicles is None or trips is None:
            continue
        key = (base, NAMES[d.weekday()])
        expected[key][0] += trips
        expected[key][1] += vehicles
    want = sorted((b, w, t, v) for (b, w), (t, v) in expected.items())
    assert rows(T.weekday_totals(df)) == want
    assert rows(T.weekday_totals(df.repartition(parts))) == want


cell = st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-9, 9))


@SETTINGS
@given(st.lists(cell, max_size=25), st.lists(cell, max_size=25))
def test_matrix_product_matches_python(spark, a, b):
    A = spark.createDataFrame(a, "i BIGINT, j BIGINT, v BIGINT")
    B = spark.createDataFrame(b, "i BIGINT, j BIGINT, v BIGINT")
    sa, sb = Counter(), Counter()
    for i, j, v in a:
        sa[(i, j)] += v
    for i, j, v in b:
        sb[(i, j)] += v
    expected = {}
    for (i, x), av in sa.items():
        for (x2, j), bv in sb.items():
            if x == x2:
                expected[(i, j)] = expected.get((i, j), 0) + av * bv
    assert rows(matrix_product(A, B)) == sorted((i, j, v) for (i, j), v in expected.items())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-3, 3)), min_size=1, max_size=20))
def test_cell_products_match_python(spark, values):
    df = spark.createDataFrame([(i, 0, v) for i, v in values], "i BIGINT, j BIGINT, v BIGINT")
    expected = defaultdict(lambda: 1)
    for i, v in values:
        expected[i] *= v
    assert rows(cell_products(df)) == sorted((i, 0, p) for i, p in expected.items())


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.floats(0, 5, allow_nan=False), st.just(math.nan)), min_size=1, max_size=20),
    st.integers(1, 8),
)
def test_top_k_matches_sorted(spark, scores, k):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id BIGINT, score DOUBLE")
    usable = [(s, i) for i, s in enumerate(scores) if s is not None and not math.isnan(s)]
    best = sorted(usable, key=lambda t: (-t[0], t[1]))[:k]
    got = [(r["score"], r["id"]) for r in top_k(df, "score", k, "id", emit="desc").collect()]
    assert got == best
    low_first = [(r["score"], r["id"]) for r in top_k(df, "score", k, "id", emit="asc").collect()]
    assert low_first == list(reversed(best))


# The layout cannot represent a title holding "::" or ending with ":" (the ":" before the next
# separator makes ":::", which splits one colon early), so generated titles avoid exactly those.
title_text = st.text(alphabet=st.sampled_from(list("Ab ,:'\"()é\\")), max_size=12).filter(
    lambda t: "::" not in t and not t.endswith(":")
)
genre_text = st.text(alphabet=st.sampled_from(list("Ab -'é")), min_size=1, max_size=8).map(lambda g: g.strip(CTL)).filter(bool)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), title_text, st.lists(genre_text, max_size=4)), min_size=1, max_size=10))
def test_movie_lines_round_trip(spark, movies):
    from tally.sources.lines import load_movies

    lines = [("movies-1.dat", n + 1, f"{i}::{t}::{'|'.join(g)}" + ("\r" if n % 2 else "")) for n, (i, t, g) in enumerate(movies)]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, value STRING")
    got = sorted((r["line_no"], r["movie_id"], r["title"], list(r["genres"])) for r in load_movies(df, on_error="fail").collect())
    assert got == [(n + 1, i, t, g) for n, (i, t, g) in enumerate(movies)]


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet=st.sampled_from(list("B0 9x")), max_size=6), day,
                          st.integers(-(2**31), 2**31 - 1), st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=10))
def test_trip_lines_round_trip(spark, reports):
    from tally.sources.lines import load_trips

    lines = [("trips-1.csv", n + 1, f"{b},{d.month}/{d.day}/{d.year},{v},{t}") for n, (b, d, v, t) in enumerate(reports)]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, value STRING")
    got = sorted(tuple(r)[1:] for r in load_trips(df).collect())
    expected = sorted((n + 1, b, d, v, t) for n, (b, d, v, t) in enumerate(reports))
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1),
                          st.sampled_from([" ", "\t", "  \t "])), min_size=1, max_size=10))
def test_matrix_lines_round_trip(spark, cells):
    from tally.sources.lines import load_matrix

    lines = [("matrix_b-7", n + 1, f"{i}{sep}{j}{sep}{v}") for n, (i, j, v, sep) in enumerate(cells)]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, value STRING")
    got = sorted(tuple(r)[1:] for r in load_matrix(df, on_error="fail").collect())
    assert got == sorted((n + 1, "matrix_b", i, j, v) for n, (i, j, v, _) in enumerate(cells))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=25), st.integers(1, 5))
def test_latest_by_matches_python(spark, keyed, parts):
    from tally.operators import latest_by

    # Rows equal in key and time are copies, so the payload is a function of both.
    rows_in = [(k, t, k * 100 + t) for k, t in keyed]
    df = spark.createDataFrame(rows_in, "k BIGINT, t BIGINT, payload BIGINT").repartition(parts)
    expected = {}
    for k, t, p in rows_in:
        if k not in expected or t > expected[k][0]:
            expected[k] = (t, p)
    got = {r["k"]: (r["t"], r["payload"]) for r in latest_by(df, ["k"], "t").collect()}
    assert got == expected


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.just(math.nan), st.sampled_from([1.0, 2.0, 2.5, 3.0]))),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 4),
)
def test_top_k_per_group_matches_python(spark, scored, k):
    from tally.operators import top_k_per_group

    df = spark.createDataFrame([(g, i, s) for i, (g, s) in enumerate(scored)], "g STRING, id BIGINT, score DOUBLE")
    expected = set()
    by_group = defaultdict(list)
    for i, (g, s) in enumerate(scored):
        if s is not None and not math.isnan(s):
            by_group[g].append((-s, i))
    for g, items in by_group.items():
        for rank, (neg, i) in enumerate(sorted(items)[:k], start=1):
            expected.add((g, rank, i))
    got = {(r["g"], r["rank"], r["id"]) for r in top_k_per_group(df, "g", "score", k, "id").collect()}
    assert got == expected


@SETTINGS
@given(st.sets(st.text(alphabet=st.sampled_from(list("aAzZ0 -é漢")), min_size=1, max_size=4), min_size=1, max_size=30), st.integers(1, 6))
def test_positions_follow_byte_order(spark, keys, parts):
    from tally.operators import with_position

    df = spark.createDataFrame([(key,) for key in keys], "key STRING")
    got = sorted((r["position"], r["key"]) for r in with_position(df, ["key"], "position", partitions=parts).collect())
    # UTF-8 byte order equals code point order, which is how Python sorts strings.
    assert got == list(enumerate(sorted(keys, key=lambda s: s.encode("utf-8")), start=1))
