"""Sparse and block matrix operators.

A coordinate (COO) matrix is ``i, j, v``; a block matrix is ``block_i, block_j, data`` with
``data`` a dense row-major array of ``rows × cols`` doubles. Sums are formed on coordinates and
tiled once, so only cells are shuffled, never whole dense blocks. Tiling groups by block key,
and a block holds at most ``rows × cols`` cells, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions.blocks import add_arrays, block_of, dense_from_entries, offset_in_block

ROWS = 100
COLS = 100


def resolve_repeats(cells: DataFrame, by: tuple[str, ...] = ("matrix",)) -> DataFrame:
    """One value per coordinate: the value of the line with the largest ``line_id``.

    Partially aggregated, so a coordinate repeated many times costs one row per task.
    """
    return cells.groupBy(*by, "i", "j").agg(F.max_by("v", "line_id").alias("v"))


def with_blocks(cells: DataFrame, rows: int = ROWS, cols: int = COLS) -> DataFrame:
    return cells.withColumn("block_i", block_of(F.col("i"), rows)).withColumn("block_j", block_of(F.col("j"), cols))


def shared_block_cells(m: DataFrame, n: DataFrame, rows: int = ROWS, cols: int = COLS) -> tuple[DataFrame, DataFrame]:
    """The cells of ``m`` and ``n`` that lie in blocks both matrices touch."""
    keys = ["block_i", "block_j"]
    mb, nb = with_blocks(m, rows, cols), with_blocks(n, rows, cols)
    m_keys, n_keys = mb.select(*keys).distinct(), nb.select(*keys).distinct()
    return (
        mb.join(n_keys, keys, "left_semi").select("i", "j", "v"),
        nb.join(m_keys, keys, "left_semi").select("i", "j", "v"),
    )


def matrix_add(m: DataFrame, n: DataFrame, how: str = "outer", rows: int = ROWS, cols: int = COLS) -> DataFrame:
    """``M + N`` on coordinates, a missing cell counting as 0; sums of 0 are kept.

    ``how='inner'`` keeps only cells in blocks that both matrices touch, as block-wise addition
    that drops one-sided blocks does.
    """
    if how == "inner":
        m, n = shared_block_cells(m, n, rows, cols)
    elif how != "outer":
        raise ValueError(f"how must be 'outer' or 'inner', not {how!r}")
    both = m.select("i", "j", "v").unionByName(n.select("i", "j", "v"))
    return both.groupBy("i", "j").agg(F.sum("v").alias("v"))


def add_pair(cells: DataFrame, left: str = "M", right: str = "N", how: str = "outer", rows: int = ROWS, cols: int = COLS) -> DataFrame:
    """``left + right`` from one cell table (``matrix, i, j, v``, one value per coordinate).

    Both matrices come from the same frame, so the scan and the repeat resolution run once and
    are shared by the shared-block test of ``how='inner'``.
    """
    both = cells.where(F.col("matrix").isin(left, right))
    if how == "inner":
        keys = ["block_i", "block_j"]
        blocked = with_blocks(both, rows, cols)
        shared = blocked.groupBy(*keys).agg(F.count_distinct("matrix").alias("_k")).where(F.col("_k") == 2)
        both = blocked.join(shared.select(*keys), keys, "left_semi")
    elif how != "outer":
        raise ValueError(f"how must be 'outer' or 'inner', not {how!r}")
    return both.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _tile(blocked: DataFrame, rows: int, cols: int, extra: tuple = ()) -> DataFrame:
    """Tile distinct cells that already carry ``block_i, block_j`` into dense blocks."""
    entries = F.collect_list(F.struct(offset_in_block(F.col("i"), F.col("j"), rows, cols).alias("offset"), F.col("v")))
    grouped = blocked.groupBy("block_i", "block_j").agg(F.array_sort(entries).alias("_e"), *extra)
    return grouped.select(
        "block_i", "block_j", *[c for c in grouped.columns if c not in ("block_i", "block_j", "_e")],
        dense_from_entries(F.col("_e"), rows * cols).alias("data"),
    )


def to_blocks(cells: DataFrame, rows: int = ROWS, cols: int = COLS, extra: tuple = ()) -> DataFrame:
    """Tile distinct cells ``i, j, v`` into zero-filled dense blocks: ``block_i, block_j, data``.

    Blocks without a stored cell are absent; a stored 0 still makes its block present. ``extra``
    aggregate columns are computed per block as well.
    """
    return _tile(with_blocks(cells, rows, cols), rows, cols, extra)


def add_pair_blocks(
    cells: DataFrame, left: str = "M", right: str = "N", how: str = "outer", rows: int = ROWS, cols: int = COLS
) -> DataFrame:
    """``left + right`` as dense blocks from one cell table (``matrix, i, j, v``, one value per
    coordinate): ``block_i, block_j, data``.

    The cells of both matrices are partitioned by block once. The per-coordinate sum and the
    tiling group by keys that contain the block, so neither shuffles again, and whether a block
    holds cells of both matrices (kept alone by ``how='inner'``) is decided in the tiling
    aggregate itself. A block has at most ``rows × cols`` coordinates, so no key grows with the
    data.
    """
    if how not in ("outer", "inner"):
        raise ValueError(f"how must be 'outer' or 'inner', not {how!r}")
    keys = ["block_i", "block_j"]
    # Bit 1 marks a cell of ``left``, bit 2 one of ``right``; integer flags keep the aggregates
    # hash-based.
    side = F.when(F.col("matrix") == left, F.lit(1)).otherwise(F.lit(2))
    both = with_blocks(cells.where(F.col("matrix").isin(left, right)), rows, cols).repartition(*keys)
    per_cell = both.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"), F.bit_or(side).alias("_sides"))
    blocks = _tile(per_cell, rows, cols, (F.bit_or("_sides").alias("_sides"),))
    if how == "inner":
        blocks = blocks.where(F.col("_sides") == 3)
    return blocks.select("block_i", "block_j", "data")


def from_blocks(blocks: DataFrame, rows: int = ROWS, cols: int = COLS, keep_zeros: bool = False) -> DataFrame:
    """Turn blocks back into coordinate cells ``i, j, v`` (zeros dropped unless ``keep_zeros``)."""
    cells = blocks.select(
        "block_i", "block_j", F.posexplode("data").alias("pos", "v")
    ).select(
        (F.col("block_i") * rows + F.floor(F.col("pos") / cols)).cast("long").alias("i"),
        (F.col("block_j") * cols + F.pmod(F.col("pos"), F.lit(cols))).cast("long").alias("j"),
        "v",
    )
    return cells if keep_zeros else cells.where(F.col("v") != 0)


def block_add(a: DataFrame, b: DataFrame, how: str = "outer") -> DataFrame:
    """Add two block matrices cell by cell. ``'outer'`` keeps one-sided blocks, ``'inner'`` drops them."""
    if how not in ("outer", "inner"):
        raise ValueError(f"how must be 'outer' or 'inner', not {how!r}")
    joined = a.select("block_i", "block_j", F.col("data").alias("_a")).join(
        b.select("block_i", "block_j", F.col("data").alias("_b")), ["block_i", "block_j"], "full" if how == "outer" else "inner"
    )
    return joined.select("block_i", "block_j", add_arrays(F.col("_a"), F.col("_b")).alias("data"))


def block_sum(cells: DataFrame, rows: int = ROWS, cols: int = COLS) -> DataFrame:
    """Sum any number of matrices (``matrix, i, j, v``, one value per coordinate) as blocks:
    ``block_i, block_j, n_matrices, data``. Coordinates are summed first and tiled once.

    The cells are partitioned by block once. Each coordinate's sum carries the set of matrices
    that hold it, and the tiling aggregate merges those sets, so the input is read once and
    nothing after the block partitioning shuffles again.
    """
    keys = ["block_i", "block_j"]
    blocked = with_blocks(cells, rows, cols).repartition(*keys)
    per_cell = blocked.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"), F.collect_set("matrix").alias("_m"))
    blocks = _tile(per_cell, rows, cols, (F.array_distinct(F.flatten(F.collect_list("_m"))).alias("_m"),))
    return blocks.select("block_i", "block_j", F.size("_m").cast("long").alias("n_matrices"), "data")


def block_density(cells: DataFrame, rows: int = ROWS, cols: int = COLS) -> DataFrame:
    """Per matrix block: stored cells, density and total of values."""
    return (
        with_blocks(cells, rows, cols)
        .groupBy("matrix", "block_i", "block_j")
        .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("v").alias("total"))
        .select("matrix", "block_i", "block_j", "n_cells", (F.col("n_cells") / F.lit(rows * cols)).alias("density"), "total")
    )


def matrix_stats(cells: DataFrame) -> DataFrame:
    """Per matrix: distinct cells, shape from the largest indices, and value summary."""
    return cells.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_cells"),
        (F.max("i") + 1).alias("n_rows"),
        (F.max("j") + 1).alias("n_cols"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.sum("v").alias("sum_v"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"),
    )


def repeated_cells(cells: DataFrame) -> DataFrame:
    """Coordinates given by several lines, with the value the latest line sets."""
    return (
        cells.groupBy("matrix", "i", "j")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("v").alias("n_values"),
            F.max_by("v", "line_id").alias("last_v"),
        )
        .where(F.col("n_lines") >= 2)
    )


def random_matrix(spark, n_rows: int, n_cols: int, seed: int = 0) -> DataFrame:
    """All ``n_rows × n_cols`` cells of a dense test matrix as ``i, j, v``.

    Values are uniform on [0, 100) with three decimals, and rows and columns come in a shuffled
    order. Both derive from hashes of the coordinates and ``seed`` rather than a random stream,
    so the result does not depend on partitioning and reruns give the same matrix. The cells
    come from one ``range`` instead of a cross product of rows and columns.
    """
    cells = spark.range(n_rows * n_cols).select(
        F.floor(F.col("id") / F.lit(n_cols)).cast("long").alias("i"),
        F.pmod(F.col("id"), F.lit(n_cols)).cast("long").alias("j"),
    )
    valued = cells.withColumn("v", F.pmod(F.xxhash64("i", "j", F.lit(seed)), F.lit(100000)) / F.lit(1000.0))
    return valued.orderBy(F.xxhash64("i", F.lit(seed)), "i", F.xxhash64("j", F.lit(seed) + 1), "j")


def coordinate_lines(cells: DataFrame) -> DataFrame:
    """Cells rendered as ``I,J,V`` lines with three decimals: ``value``."""
    return cells.select(F.format_string("%d,%d,%.3f", "i", "j", "v").alias("value"))
