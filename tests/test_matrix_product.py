"""Matrix products against numpy, with slabs so small that rows and columns are split."""

import random

import numpy as np
import pytest

from tessellate.operators.product import multiply_transposed
from tessellate.plans import matrix
from tests.compare import assert_same_rows


def _cells(rng, rows, cols, count):
    return {(rng.choice(rows), rng.choice(cols)): rng.choice([0.0, -2.5, 1e6, 0.125, rng.uniform(-9, 9)]) for _ in range(count)}


@pytest.mark.parametrize("depth, width", [(1000, 1000), (3, 2), (1, 1)])
def test_product_equals_the_sum_over_all_shared_rows(spark, depth, width):
    rng = random.Random(depth)
    rows = [0, 1, 2, 5, 6, 999, 1000, 10**12]
    m, n = _cells(rng, rows, [0, 1, 4, 7, 10**10], 25), _cells(rng, rows, [0, 2, 3, 8], 20)
    n |= {(5, j): 1.5 for j in (0, 2, 3, 8)}  # one full row
    expected = {}
    for (k, i), v in m.items():
        for (l, j), w in n.items():
            if k == l:
                expected[i, j] = expected.get((i, j), 0.0) + v * w
    frames = [spark.createDataFrame([(*k, v) for k, v in c.items()], "i long, j long, v double") for c in (m, n)]
    got = {(r.i, r.j): r.v for r in multiply_transposed(*frames, depth, width).collect()}
    assert got.keys() == expected.keys()
    assert all(np.isclose(got[k], v, rtol=1e-9, atol=1e-3) for k, v in expected.items())
    swapped = {(r.j, r.i) for r in multiply_transposed(*reversed(frames), depth, width).collect()}
    assert swapped == expected.keys()


def test_no_shared_row_gives_no_cells(spark):
    m = spark.createDataFrame([(1, 1, 2.0)], "i long, j long, v double")
    n = spark.createDataFrame([(2, 1, 2.0)], "i long, j long, v double")
    assert multiply_transposed(m, n).isEmpty() and multiply_transposed(m, n.limit(0)).isEmpty()


def test_product_is_stored_as_blocks_too(spark, sf001, tmp_path):
    out = str(tmp_path)
    product = matrix.matrix_multiply(spark, sf001, out)
    blocks = spark.read.parquet(f"{out}/blocks")
    assert {len(r.data) for r in blocks.collect()} == {10_000}
    from_blocks = matrix.mx.from_blocks(blocks)
    assert_same_rows([tuple(r) for r in from_blocks.collect()], [tuple(r) for r in product.where("v <> 0").collect()])
    before = product.count()
    assert matrix.matrix_multiply(spark, sf001, out).count() == before  # a rerun replaces the cells
