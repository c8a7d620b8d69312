"""The product of two sparse matrices, from slabs of rows that are multiplied as dense arrays.

A row that both matrices hold contributes the product of every cell of the one with every cell of
the other, so the work is far larger than the input. Cells are cut into slabs of ``DEPTH`` rows by
``WIDTH`` columns. Each pair of slabs over the same rows is one small dense product in a task of
Spark's choice, however long a row is, and the products of one output cell are summed before and
after the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions.blocks import block_of

DEPTH = 1000
WIDTH = 1000


def _dense(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The cells as a dense array, and where it holds one."""
    dense, held = np.zeros(shape), np.zeros(shape, np.float32)
    dense[rows, cols] = values
    held[rows, cols] = 1
    return dense, held


def _slab_product(left: pa.Table, right: pa.Table) -> pa.Table:
    """Transposed left slab times right slab, for the columns whose cells meet in some row."""
    shared = np.intersect1d(left["k"].to_numpy(), right["k"].to_numpy())
    sides, names = [], []
    for slab in (left, right):
        k, c, v = (slab[name].to_numpy() for name in ("k", "c", "v"))
        inside = np.isin(k, shared)
        columns, at = np.unique(c[inside], return_inverse=True)
        sides.append(_dense(np.searchsorted(shared, k[inside]), at, v[inside], (len(shared), len(columns))))
        names.append(columns)
    (a, in_a), (b, in_b) = sides
    i, j = np.nonzero(in_a.T @ in_b)
    return pa.table({"i": names[0][i], "j": names[1][j], "v": (a.T @ b)[i, j]})


def multiply_transposed(m: DataFrame, n: DataFrame, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    """``Mᵀ × N``: per ``i, j`` the sum over all rows ``k`` of ``M(k, i) × N(k, j)``.

    ``m`` and ``n`` have ``i, j, v`` with one value per coordinate. The result has ``i, j, v`` for
    every pair of columns that some row holds both of, sums of 0 included. A task holds at most
    two slabs of ``depth × width`` cells and their product.
    """
    def slabs(cells: DataFrame, own: str) -> DataFrame:
        return cells.select(
            block_of(F.col("i"), depth).alias("band"), block_of(F.col("j"), width).alias(own),
            F.col("i").alias("k"), F.col("j").alias("c"), F.col("v").alias("v"),
        )

    left, right = slabs(m, "left_slab"), slabs(n, "right_slab")
    # Each slab goes to all slabs of the other matrix over the same rows.
    left_to = left.join(right.select("band", F.col("right_slab").alias("right_slab")).distinct(), "band")
    right_to = right.join(left.select("band", F.col("left_slab").alias("left_slab")).distinct(), "band")
    keys = ["band", "left_slab", "right_slab"]
    products = left_to.groupBy(*keys).cogroup(right_to.groupBy(*keys)).applyInArrow(_slab_product, "i long, j long, v double")
    return products.groupBy("i", "j").agg(F.sum("v").alias("v"))
