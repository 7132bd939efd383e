"""Sparse matrix jobs: hand-made cases, algebraic laws and DuckDB statements over the test tables."""

from __future__ import annotations

import pytest
from conftest import  rows

from tally.operators import matrix as MX

SCHEMA = "i BIGINT, j BIGINT, v BIGINT"


def _m(spark, text: str):
    cells = [tuple(int(x) for x in part.split()) for part in text.split(";") if part.strip()]
    return spark.createDataFrame(cells, SCHEMA)


HAND_MADE = [
    # name, A, B, A + B, A * B
    ("dense", "0 0 1; 0 1 2; 1 0 3; 1 1 4", "0 0 5; 0 1 6; 1 0 7; 1 1 8",
     "0 0 6; 0 1 8; 1 0 10; 1 1 12", "0 0 19; 0 1 22; 1 0 43; 1 1 50"),
    ("sparse", "0 0 2; 0 2 3; 1 1 4; 10 0 1", "0 0 -2; 0 1 3; 2 1 -2",
     "0 0 0; 0 1 3; 0 2 3; 1 1 4; 10 0 1; 2 1 -2", "0 0 -4; 0 1 0; 10 0 -2; 10 1 3"),
    ("duplicate", "0 0 2; 0 0 3", "0 0 4", "0 0 9", "0 0 20"),
    ("wide", "0 0 2147483647", "0 0 2147483645", "0 0 4294967292", "0 0 4611686009837453315"),
]


@pytest.mark.parametrize("name,a,b,total,product", HAND_MADE, ids=[c[0] for c in HAND_MADE])
def test_hand_made_sum_and_product(spark, name, a, b, total, product):
    A, B = _m(spark, a), _m(spark, b)
    assert rows(MX.matrix_sum(A, B)) == rows(_m(spark, total))
    assert rows(MX.matrix_product(A, B)) == rows(_m(spark, product))


def test_product_overflow_raises(spark):
    A = _m(spark, "0 0 9223372036854775807")
    B = _m(spark, "0 0 2")
    with pytest.raises(Exception, match="exceeds 64 bits"):
        MX.matrix_product(A, B).collect()


def test_laws(spark):
    A = _m(spark, "0 0 2; 0 2 3; 1 1 4; 10 0 1; 0 0 5")
    B = _m(spark, "0 0 -2; 0 1 3; 2 1 -2; 1 1 7")
    C = _m(spark, "0 1 1; 2 1 5; 1 0 -3")
    identity = _m(spark, "; ".join(f"{k} {k} 1" for k in range(11)))
    assert rows(MX.matrix_sum(A, B)) == rows(MX.matrix_sum(B, A))
    assert rows(MX.matrix_product(A, identity)) == rows(MX.cells(A))
    left = MX.matrix_product(A, MX.matrix_sum(B, C))
    right = MX.matrix_sum(MX.matrix_product(A, B), MX.matrix_product(A, C))

    def nonzero(df):
        return [r for r in rows(df) if r[2] != 0]

    assert nonzero(left) == nonzero(right)
    assert rows(MX.transpose(MX.transpose(A))) == rows(MX.matrix_sum(A))


def test_cell_products_reach_the_smallest_number(spark):
    low = -(2**63)
    cells = [(0, 0, low), (1, 1, -(2**62)), (1, 1, 2), (2, 2, 2**62), (2, 2, -2), (3, 3, low), (3, 3, 1)]
    assert rows(MX.cell_products(spark.createDataFrame(cells, SCHEMA))) == [(k, k, low) for k in range(4)]
    for too_large in ([(0, 0, low), (0, 0, -1)], [(0, 0, low), (0, 0, 2)], [(0, 0, 2), (0, 0, low)]):
        with pytest.raises(Exception, match="exceeds 64 bits"):
            MX.cell_products(spark.createDataFrame(too_large, SCHEMA)).collect()


def test_cell_products_exact(spark):
    m = _m(spark, "0 0 3; 0 0 -1; 0 0 -1; 1 1 0; 1 1 5; 2 2 7; 3 3 4294967296; 3 3 3; 3 3 -1")
    assert rows(MX.cell_products(m)) == [(0, 0, 3), (1, 1, 0), (2, 2, 7), (3, 3, -12884901888)]
    big = _m(spark, "0 0 4611686018427387904; 0 0 3")
    with pytest.raises(Exception, match="exceeds 64 bits"):
        MX.cell_products(big).collect()
    exact_big = _m(spark, "0 0 3037000499; 0 0 3037000499; 0 0 -1")
    assert rows(MX.cell_products(exact_big)) == [(0, 0, -(3037000499**2))]


@pytest.mark.parametrize("k", [1, 2, 3, 4, 5, 6])
def test_power_matches_chained_products(spark, k):
    m = _m(spark, "0 0 1; 0 1 2; 1 2 -1; 2 0 3; 2 2 1; 5 0 2; 0 0 1")
    chained = MX.cells(m)
    for _ in range(k - 1):
        chained = MX.matrix_product(chained, m)
    assert rows(MX.matrix_power(m, k)) == rows(chained)


def test_power_holds_values_beyond_64_bits(spark):
    big = 3_000_000_000
    m = _m(spark, f"0 0 {big}; 0 1 -{big}")
    assert rows(MX.matrix_power(m, 3)) == [(0, 0, big**3), (0, 1, -(big**3))]


def test_power_rejects_k_below_one(spark):
    with pytest.raises(ValueError):
        MX.matrix_power(_m(spark, "0 0 1"), 0)


def test_dense_index_is_split_by_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(MX, "CELLS_PER_BLOCK", 10)
    # Index 0 pairs 60 cells with 45, index 1 one with 200, index 2 one with one.
    a = spark.createDataFrame([(i, 0, i + 1) for i in range(60)] + [(7, 1, 2), (7, 2, 3)], "i long, j long, v long")
    b = spark.createDataFrame([(0, j, j - 5) for j in range(45)] + [(1, j, 1) for j in range(200)] + [(2, 3, 4)], "i long, j long, v long")
    blocks = {row["x"]: (row["left_blocks"], row["right_blocks"]) for row in MX._blocks(a, b).collect()}
    assert blocks == {0: (6, 5), 1: (1, 20)}
    pairs = MX.partial_products(a, b).collect()
    expected = [(i, x, j, v * w) for i, x, v in a.collect() for y, j, w in b.collect() if x == y]
    assert sorted(tuple(row) for row in pairs) == sorted(expected)
    dealt = MX._dealt(a.select("i", a["j"].alias("x"), "v"), MX._blocks(a, b), "i", "left", "right").where("x = 0")
    assert dealt.select("left_block", "right_block").distinct().count() == 30
