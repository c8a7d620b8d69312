"""Readers for coordinate-format matrix lines ``I,J,V`` tagged with the matrix they belong to.

* valid mode: one trailing ',' is removed, there must be exactly three fields, which are trimmed
  of spaces, tabs and CR; i and j are non-negative integers and v a finite number (exponent
  allowed). Other lines are skipped, or quarantined by the ingest job.
* strict mode: trailing empty fields are dropped; i and j must be plain non-negative integers and
  v a number (white space, exponent and NaN accepted); any other line, or a coordinate repeated
  within a matrix, fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions.text import (
    LINE_TRIM,
    field,
    is_natural,
    is_scientific,
    split_all,
    strip_one_trailing_comma,
    strip_trailing_commas,
    trim_chars,
)

STRICT_VALUE_PATTERN = r"^\s*[+-]?(NaN|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"


def _valid_parts(lines: DataFrame) -> DataFrame:
    parts = split_all(strip_one_trailing_comma(F.col("value")))
    i_text, j_text, v_text = (field(parts, k, LINE_TRIM) for k in range(3))
    v = v_text.try_cast("double")
    ok = (
        (F.size(parts) == 3)
        & is_natural(i_text)
        & is_natural(j_text)
        & is_scientific(v_text)
        & i_text.try_cast("long").isNotNull()
        & j_text.try_cast("long").isNotNull()
        & v.isNotNull()
        & ~F.isnan(v)
        & (F.abs(v) < F.lit(float("inf")))
    )
    return lines.select(
        "*",
        i_text.try_cast("long").alias("i"),
        j_text.try_cast("long").alias("j"),
        v.alias("v"),
        ok.alias("_ok"),
    )


def parse_cells(lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, matrix, i, j, v``; repeated coordinates give several rows."""
    return _valid_parts(lines).where("_ok").select("line_id", "matrix", "i", "j", "v")


def invalid_cells(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor valid: ``line_id, matrix, value``."""
    blank = trim_chars(F.col("value"), LINE_TRIM) == ""
    return _valid_parts(lines).where(~F.col("_ok") & ~blank).select("line_id", "matrix", "value")


def parse_cells_strict(lines: DataFrame) -> DataFrame:
    """Every line as ``matrix, i, j, v``; the job fails on a bad line or a repeated coordinate."""
    parts = F.split(strip_trailing_commas(F.col("value")), ",", -1)
    i_text, j_text, v_text = (F.get(parts, k) for k in range(3))
    ok = (
        F.coalesce(i_text.rlike(r"^[0-9]+\z"), F.lit(False))
        & F.coalesce(j_text.rlike(r"^[0-9]+\z"), F.lit(False))
        & F.coalesce(v_text.rlike(STRICT_VALUE_PATTERN), F.lit(False))
        & i_text.try_cast("long").isNotNull()
        & j_text.try_cast("long").isNotNull()
    )
    message = F.concat(
        F.lit("unparsable cell line "), F.col("line_id").cast("string"), F.lit(": "), F.substring("value", 1, 200)
    )
    checked = lines.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    cells = checked.select(
        "matrix",
        i_text.cast("long").alias("i"),
        j_text.cast("long").alias("j"),
        F.trim(v_text).cast("double").alias("v"),
    )
    counted = cells.groupBy("matrix", "i", "j").agg(F.count(F.lit(1)).alias("_n"), F.first("v").alias("v"))
    repeat = F.format_string("coordinate (%d, %d) repeated in matrix %s", F.col("i"), F.col("j"), F.col("matrix"))
    return counted.where(F.when(F.col("_n") == 1, F.lit(True)).otherwise(F.raise_error(repeat))).select(
        "matrix", "i", "j", "v"
    )
