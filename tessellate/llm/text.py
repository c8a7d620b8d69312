"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other characters stay as they are."""
    all_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it.

    The optimizer may copy an expression into every place that names it. Inside a lambda over an
    array that would compute it again for each element; a lambda's own argument is never copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def positions(count: Column) -> Column:
    """``[0, 1, ..., count - 1]``, empty for a count below one."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def sliding(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every run of ``length`` consecutive values, in order of position.

    Runs double in length from pass to pass and the last pass joins two that may overlap, so
    ``combine`` must give equal results for equal runs whichever way they are put together.
    Fewer than ``length`` values give an empty array.
    """
    def joined(step: int) -> Callable[[Column], Column]:
        return lambda v: F.when(
            F.size(v) > step,
            F.zip_with(F.slice(v, F.lit(1), F.size(v) - step), F.slice(v, F.lit(step + 1), F.size(v)), combine),
        ).otherwise(F.array().cast("array<bigint>"))

    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        reach += step
        values = bind(values, joined(step))
    return values


def word_runs(word_hashes: Column, length: int) -> Column:
    """A hash of every run of ``length`` consecutive words, in order of position."""
    return sliding(word_hashes, length, lambda a, b: F.xxhash64(a, b))


def with_row(df: DataFrame, **columns: Column) -> DataFrame:
    """``columns``, and all of ``df``'s own as the struct ``row``, where their names clash with nothing."""
    return df.select(*[value.alias(name) for name, value in columns.items()], F.struct("*").alias("row"))


def text_key(text: Column) -> Column:
    """A hash that tells apart rows of one id with different texts, null from empty too."""
    return F.xxhash64(text, text.isNull())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared scratch folder and read back.

    Later steps start from that table, so a lost executor repeats none of the work before it, and
    Spark plans them with the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
