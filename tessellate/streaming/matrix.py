"""Streaming sum of coordinate matrices, cell lines arriving in any order.

The state store keeps, per (matrix, i, j), the value of the line with the largest ``line_id``
seen so far, so a line that arrives late with a smaller id never overrides a newer value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellate.operators.matrix import matrix_add
from tessellate.sources.cells import parse_cells
from tessellate.streaming.common import read_changelog, read_landing, run_to_changelog

CELLS = "cells"


def _latest(cells: DataFrame) -> DataFrame:
    return cells.groupBy("matrix", "i", "j").agg(F.max(F.struct("line_id", "v")).alias("latest"))


def run_cell_stream(spark: SparkSession, landing: str, schema: StructType, state: str, files_per_trigger: int | None = None) -> None:
    """Keep the latest value of every matrix cell from the lines landed so far."""
    run_to_changelog(_latest(parse_cells(read_landing(spark, landing, schema, files_per_trigger))), f"{state}/{CELLS}")


def cells(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """Current cells: ``matrix, i, j, v``."""
    empty = _latest(parse_cells(spark.createDataFrame([], schema)))
    updates = read_changelog(spark, f"{state}/{CELLS}", empty.schema)
    return updates.groupBy("matrix", "i", "j").agg(F.max("latest").alias("latest")).select(
        "matrix", "i", "j", F.col("latest.v").alias("v")
    )


def sum_of(spark: SparkSession, state: str, schema: StructType, left: str = "M", right: str = "N") -> DataFrame:
    """The current sum of two matrices, one-sided cells kept."""
    current = cells(spark, state, schema)
    return matrix_add(current.where(F.col("matrix") == left), current.where(F.col("matrix") == right))
