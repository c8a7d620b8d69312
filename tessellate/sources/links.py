"""Readers for adjacency-list lines: ``VERTEX,NEIGHBOR,...``, a vertex and its out-neighbours.

* valid mode: the value is trimmed of spaces, tabs and CR, one trailing ',' is removed, and every
  field, trimmed, must be an integer; other lines are skipped (or quarantined by the ingest job).
* strict mode: trailing empty fields are dropped and every field must be a plain integer, else
  the job fails naming a bad line (blank lines too).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions.text import LINE_TRIM, strip_one_trailing_comma, strip_trailing_commas, trim_chars

_FIELD = r"[ \t\r]*[+-]?[0-9]+[ \t\r]*"
VALID_LINE_PATTERN = rf"^{_FIELD}(,{_FIELD})*\z"
STRICT_LINE_PATTERN = r"^[+-]?[0-9]+(,[+-]?[0-9]+)*\z"


def _ids(text: F.Column) -> F.Column:
    return F.transform(F.split(text, ",", -1), lambda x: trim_chars(x, LINE_TRIM).try_cast("long"))


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, vertex_id, neighbors``; neighbours keep their order and repeats."""
    body = strip_one_trailing_comma(trim_chars(F.col("value"), LINE_TRIM))
    ids = _ids(body)
    parsed = lines.select(
        "line_id",
        F.when(F.coalesce(body.rlike(VALID_LINE_PATTERN), F.lit(False)), ids).alias("_ids"),
    )
    ok = F.col("_ids").isNotNull() & ~F.exists("_ids", lambda x: x.isNull())
    return parsed.where(ok).select(
        "line_id",
        F.get(F.col("_ids"), 0).alias("vertex_id"),
        F.slice(F.col("_ids"), 2, F.size(F.col("_ids"))).alias("neighbors"),
    )


def invalid_adjacency(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor valid: ``line_id, value``."""
    trimmed = trim_chars(F.col("value"), LINE_TRIM)
    valid_ids = parse_adjacency(lines).select("line_id")
    return lines.where(trimmed != "").join(valid_ids, "line_id", "left_anti").select("line_id", "value")


def parse_adjacency_strict(lines: DataFrame) -> DataFrame:
    """Every line as ``vertex_id, neighbors``; the job fails on any line that does not parse."""
    body = strip_trailing_commas(F.col("value"))
    ok = F.coalesce(body.rlike(STRICT_LINE_PATTERN), F.lit(False))
    ident = F.col("line_id").cast("string") if "line_id" in lines.columns else F.lit("?")
    message = F.concat(F.lit("unparsable adjacency line "), ident, F.lit(": "), F.substring("value", 1, 200))
    ids = F.transform(F.split(body, ",", -1), lambda x: x.cast("long"))
    checked = lines.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    keep = [c for c in lines.columns if c != "value"]
    return checked.select(
        *keep, F.get(ids, 0).alias("vertex_id"), F.slice(ids, 2, F.size(ids)).alias("neighbors")
    )
