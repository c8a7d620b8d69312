"""Matrix jobs over a folder of tables holding ``cell_lines`` (coordinate lines of M, N, ...).

Each function takes ``(spark, tables)`` and returns a DataFrame. Repeated coordinates within a
matrix keep the value of the line with the largest ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions.blocks import block_text_lines
from tessellate.operators import matrix as mx
from tessellate.operators.product import multiply_transposed
from tessellate.session import read_table, scratch_path
from tessellate.sources import cells as src
from tessellate.sources.text import write_lines


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cell_lines").select("line_id", "matrix", "value")


def _resolved(spark: SparkSession, tables: str, matrix: str | None = None) -> DataFrame:
    lines = _lines(spark, tables)
    if matrix is not None:
        lines = lines.where(F.col("matrix") == matrix)
    return mx.resolve_repeats(src.parse_cells(lines))


def coo_read(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid line as a typed cell, repeats not resolved."""
    return src.parse_cells(_lines(spark, tables))


def coo_repeated_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinates given by more than one valid line."""
    return mx.repeated_cells(src.parse_cells(_lines(spark, tables)))


def matrix_ingest(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Validate every matrix into a typed cell table, replacing earlier output.

    Writes ``out_dir/cells`` (``matrix, i, j, v``), ``out_dir/quarantine`` (``line_id, matrix,
    value``) and ``out_dir/repeated`` (the repeated-coordinate report); returns the cells.
    """
    out = out_dir or scratch_path(spark, "matrix-ingest")
    lines = _lines(spark, tables)
    parsed = src.parse_cells(lines)
    mx.resolve_repeats(parsed).write.mode("overwrite").parquet(f"{out}/cells")
    src.invalid_cells(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    mx.repeated_cells(parsed).write.mode("overwrite").parquet(f"{out}/repeated")
    return spark.read.parquet(f"{out}/cells")


def matrix_add(spark: SparkSession, tables: str) -> DataFrame:
    """M + N on coordinates, keeping one-sided cells."""
    return mx.add_pair(_resolved(spark, tables), how="outer")


def matrix_add_inner(spark: SparkSession, tables: str) -> DataFrame:
    """M + N restricted to the 100 × 100 blocks that both matrices touch."""
    return mx.add_pair(_resolved(spark, tables), how="inner")


def to_blocks(spark: SparkSession, tables: str, matrix: str = "M") -> DataFrame:
    """One matrix tiled into zero-filled dense 100 × 100 blocks."""
    return mx.to_blocks(_resolved(spark, tables, matrix))


def blocks_roundtrip(spark: SparkSession, tables: str, matrix: str = "M") -> DataFrame:
    """One matrix tiled into blocks and turned back into its non-zero cells."""
    return mx.from_blocks(mx.to_blocks(_resolved(spark, tables, matrix)))


def block_add_outer(spark: SparkSession, tables: str) -> DataFrame:
    """M + N as dense blocks, keeping blocks only one matrix has."""
    return mx.add_pair_blocks(_resolved(spark, tables), how="outer")


def block_add_inner(spark: SparkSession, tables: str) -> DataFrame:
    """M + N as dense blocks, only for blocks both matrices have."""
    return mx.add_pair_blocks(_resolved(spark, tables), how="inner")


def block_sum(spark: SparkSession, tables: str) -> DataFrame:
    """All matrices of the cell table summed as dense blocks, with how many have each block."""
    return mx.block_sum(_resolved(spark, tables))


def block_lines(blocks: DataFrame, style: str = "tab") -> DataFrame:
    """The text layout of blocks as ``block_i, block_j, line, text`` (line 1-based)."""
    lines = block_text_lines(F.col("block_i"), F.col("block_j"), F.col("data"), mx.ROWS, mx.COLS, style)
    return blocks.select("block_i", "block_j", F.posexplode(lines).alias("_pos", "text")).select(
        "block_i", "block_j", (F.col("_pos") + 1).cast("int").alias("line"), "text"
    )


def block_text(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The outer block sum of M and N rendered as tab-layout text lines, also written sorted."""
    out = out_dir or scratch_path(spark, "block-text")
    lines = block_lines(block_add_outer(spark, tables), "tab")
    lines.write.mode("overwrite").parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    write_lines("text", stored, f"{out}/text", order=["block_i", "block_j", "line"])
    return stored


def block_density(spark: SparkSession, tables: str) -> DataFrame:
    """Stored cells, density and total of every matrix block."""
    return mx.block_density(_resolved(spark, tables))


def matrix_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Shape and value summary of each matrix."""
    return mx.matrix_stats(_resolved(spark, tables))


def matrix_multiply(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The transpose of M times N: ``i, j, v`` for all columns that share a row.

    Writes ``out_dir/cells`` (M and N with repeats resolved), ``out_dir/product`` (the result) and
    ``out_dir/blocks`` (the result as zero-filled dense blocks), replacing earlier output.
    """
    out = out_dir or scratch_path(spark, "matrix-multiply")
    _resolved(spark, tables).where(F.col("matrix").isin("M", "N")).write.mode("overwrite").parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    m, n = (cells.where(F.col("matrix") == name).select("i", "j", "v") for name in ("M", "N"))
    multiply_transposed(m, n).write.mode("overwrite").parquet(f"{out}/product")
    product = spark.read.parquet(f"{out}/product")
    mx.to_blocks(product).write.mode("overwrite").parquet(f"{out}/blocks")
    return product


def _strict_blocks(spark: SparkSession, tables: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Strictly parse M and N, tile each and store the tiles; return the stored blocks."""
    cells = src.parse_cells_strict(_lines(spark, tables).where(F.col("matrix").isin("M", "N")))
    for name in ("M", "N"):
        tiles = mx.to_blocks(cells.where(F.col("matrix") == name))
        tiles.write.mode("overwrite").parquet(f"{out}/tiles/{name}")
    return spark.read.parquet(f"{out}/tiles/M"), spark.read.parquet(f"{out}/tiles/N")


def matrix_sum_tab_text(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Strict whole job: tile and store M and N, add the blocks keeping one-sided ones, and write
    them as tab-layout text ascending by block key. Returns the summed blocks as stored."""
    out = out_dir or scratch_path(spark, "matrix-sum-tab")
    m, n = _strict_blocks(spark, tables, out)
    mx.block_add(m, n, "outer").write.mode("overwrite").parquet(f"{out}/sum")
    total = spark.read.parquet(f"{out}/sum")
    write_lines("text", block_lines(total, "tab"), f"{out}/text", order=["block_i", "block_j", "line"])
    return total


def matrix_sum_tuple_text(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Strict whole job: tile M and N, add only the blocks both have, and write them as
    tuple-layout text. Returns the summed blocks as stored."""
    out = out_dir or scratch_path(spark, "matrix-sum-tuple")
    m, n = _strict_blocks(spark, tables, out)
    mx.block_add(m, n, "inner").write.mode("overwrite").parquet(f"{out}/sum")
    total = spark.read.parquet(f"{out}/sum")
    lines = block_lines(total, "tuple")
    write_lines("text", lines.sortWithinPartitions("block_i", "block_j", "line"), f"{out}/text")
    return total
