"""General DataFrame building blocks; every function takes column names as arguments."""

from tally.operators.core import (
    compute_once,
    count_by,
    explode_tags,
    filter_by_tag,
    join_on_key,
    mean_by,
    product_by,
    sum_by,
    truncated_mean_by,
    union_all,
    with_last_field,
    with_weekday,
)
from tally.operators.graph import connected_components, pagerank
from tally.operators.matrix import (
    cell_products,
    cells,
    matrix_power,
    matrix_product,
    matrix_sum,
    matrix_vector,
    partial_products,
    transpose,
)
from tally.operators.rank import ranked_top_k, sort_by_key_text, top_k, top_k_per_group, with_position
from tally.operators.snapshot import distinct_rows, latest_by

__all__ = [
    "cell_products",
    "cells",
    "compute_once",
    "connected_components",
    "count_by",
    "distinct_rows",
    "explode_tags",
    "filter_by_tag",
    "join_on_key",
    "latest_by",
    "matrix_product",
    "matrix_sum",
    "matrix_vector",
    "mean_by",
    "pagerank",
    "partial_products",
    "product_by",
    "ranked_top_k",
    "sort_by_key_text",
    "sum_by",
    "top_k",
    "top_k_per_group",
    "transpose",
    "truncated_mean_by",
    "union_all",
    "with_last_field",
    "with_position",
    "with_weekday",
]
