"""Sparse integer matrices as coordinate triples ``(i, j, v)``.

A cell listed more than once holds the sum of its values; absent cells are 0. All arithmetic is
exact in 64 bits and raises on overflow; powers, whose values grow fast, have up to 38 digits. The product is a join on the shared index followed by a
grouped sum: work grows with the number of contributing pairs, not with the matrix shape, and the
sum is partially aggregated in the join's own stage before the final shuffle.

A dense column of the left matrix that meets a dense row of the right one makes pairs by the product of
their cells, while Spark judges the skew of a join by bytes. Such an index is therefore split by its pair
count: both sides are dealt into blocks, and every pair of blocks is a join key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.exact import exact_product, exact_sum, wide_product, wide_sum
from tally.operators.core import product_by, union_all

# Cells of one shared index per block; two blocks make at most the square of it, 4 million pairs.
CELLS_PER_BLOCK = 2048


def cells(m: DataFrame) -> DataFrame:
    """One row per listed cell with its values summed."""
    return m.groupBy("i", "j").agg(exact_sum("v", "matrix cell").alias("v"))


def matrix_sum(*matrices: DataFrame) -> DataFrame:
    """Cell-wise sum of any number of matrices; zero sums are kept, shapes are not checked."""
    stacked = union_all(*[m.select("i", "j", "v") for m in matrices])
    return stacked.groupBy("i", "j").agg(exact_sum("v", "matrix sum").alias("v"))


def _blocks(a: DataFrame, b: DataFrame) -> DataFrame:
    """``x, left_blocks, right_blocks`` of the shared indexes with more pairs than two blocks make."""
    one, none = F.lit(1).alias("n_left"), F.lit(0).alias("n_right")
    sides = a.select(F.col("j").alias("x"), one, none).union(b.select(F.col("i").alias("x"), none, one))
    counts = sides.groupBy("x").agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))
    pairs = F.col("n_left").cast("double") * F.col("n_right")
    return counts.where(pairs > CELLS_PER_BLOCK**2).select(
        "x", *(F.ceil(F.col(f"n_{side}") / CELLS_PER_BLOCK).alias(f"{side}_blocks") for side in ("left", "right"))
    )


def _dealt(side: DataFrame, blocks: DataFrame, place: str, own: str, other: str) -> DataFrame:
    """Each cell in its block, once for every block of the other side; one block where the index is not split."""
    count = {name: F.coalesce(f"{name}_blocks", F.lit(1)) for name in (own, other)}
    return (
        side.join(blocks, "x", "left")
        .withColumn(f"{own}_block", F.pmod(F.xxhash64(place), count[own]))
        .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), count[other] - 1)))
        .drop("left_blocks", "right_blocks")
    )


def partial_products(a: DataFrame, b: DataFrame, product=exact_product) -> DataFrame:
    """Every pair of a listed cell ``a[i, x]`` with a listed cell ``b[x, j]`` and its product,
    each input row taken as listed (``i, x, j, v``)."""
    blocks = _blocks(a, b)
    left = a.select(F.col("i"), F.col("j").alias("x"), F.col("v").alias("av"))
    right = b.select(F.col("i").alias("x"), F.col("j"), F.col("v").alias("bv"))
    pairs = _dealt(left, blocks, "i", "left", "right").join(
        _dealt(right, blocks, "j", "right", "left"), ["x", "left_block", "right_block"]
    )
    return pairs.select("i", "x", "j", product("av", "bv", "cell product").alias("v"))


def matrix_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C[i, j] = sum over x of A[i, x] * B[x, j]``; one row per (i, j) with a contributing pair,
    zero sums kept. Duplicate cells are summed before the join, so each side joins once per cell."""
    pairs = partial_products(cells(a), cells(b))
    return pairs.groupBy("i", "j").agg(exact_sum("v", "matrix product").alias("v"))


def matrix_vector(m: DataFrame, vector: DataFrame) -> DataFrame:
    """``M v`` for a sparse vector given as ``j, v`` rows (duplicates summed): one row ``i, v`` per
    row of M with a cell meeting a listed vector entry, zero sums kept. A join on the shared index
    and a partially aggregated sum per row."""
    entries = vector.groupBy("j").agg(exact_sum("v", "vector entry").alias("x"))
    pairs = cells(m).join(entries, "j")
    products = exact_product("v", "x", "matrix-vector product")
    return pairs.groupBy("i").agg(exact_sum(products, "matrix-vector sum").alias("v"))


def transpose(m: DataFrame) -> DataFrame:
    """The transpose, duplicate cells summed."""
    return cells(m).select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def cell_products(m: DataFrame) -> DataFrame:
    """Exact product of every value listed at each cell (a single listing keeps its value)."""
    return product_by(m, ["i", "j"], "v", "v")


def matrix_power(m: DataFrame, k: int) -> DataFrame:
    """``M^k`` by repeated squaring: about log2(k) squarings plus one product per set bit of k.

    A cell is present when some path of length k links its row to its column through listed
    cells, so zero sums are kept exactly as a chain of single products would keep them. Each
    intermediate result, with values as ``decimal(38,0)``, is checkpointed into the session's shared checkpoint folder, which cuts
    the lineage between products.
    """
    from tally.runtime import checkpoint_root

    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    checkpoint_root(m.sparkSession)

    def times(a: DataFrame, b: DataFrame) -> DataFrame:
        pairs = partial_products(a, b, wide_product)
        return pairs.groupBy("i", "j").agg(wide_sum("v", "matrix power").alias("v")).checkpoint()

    base = m.groupBy("i", "j").agg(wide_sum("v", "matrix cell").alias("v")).checkpoint()
    result = None
    while True:
        if k & 1:
            result = base if result is None else times(result, base)
        k >>= 1
        if not k:
            return result
        base = times(base, base)
