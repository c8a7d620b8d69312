"""Field splitting, trimming and number recognition on text columns.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from rating dump fields: space, tab, carriage return and the byte-order mark.
RATING_TRIM = " \t\r\ufeff"
# Characters trimmed from link and cell lines: space, tab and carriage return.
LINE_TRIM = " \t\r"

# An integer: optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A non-negative integer: digits only.
NATURAL_PATTERN = r"^[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A decimal number that may carry an exponent, as in 7.5e1 or .5E-3.
SCIENTIFIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date in the form YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A decimal number from 1 to 5, whatever its number of digits.
ONE_TO_FIVE_PATTERN = r"^\+?0*([1-4](\.[0-9]+)?|5(\.0+)?)\z"

# Exact type for ratings, with 20 digits before and 18 after the point: sums and tenths buckets are
# computed without rounding.
EXACT_RATING = "decimal(38,18)"


def trim_chars(col: Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of ``col``."""
    return F.btrim(col, F.lit(chars))


def split_all(col: Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty fields (also trailing ones)."""
    return F.split(col, sep, -1)


def field(parts: Column, index: int, chars: str | None = None) -> Column:
    """Zero-based field of a split array, null when absent, optionally trimmed."""
    value = F.get(parts, index)
    return trim_chars(value, chars) if chars is not None else value


def is_integer(col: Column) -> Column:
    return F.coalesce(col.rlike(INTEGER_PATTERN), F.lit(False))


def is_natural(col: Column) -> Column:
    return F.coalesce(col.rlike(NATURAL_PATTERN), F.lit(False))


def is_decimal(col: Column) -> Column:
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def is_scientific(col: Column) -> Column:
    return F.coalesce(col.rlike(SCIENTIFIC_PATTERN), F.lit(False))


def real_date(text: Column) -> Column:
    """The first ten characters of ``text`` as a date when they form a real YYYY-MM-DD date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def strip_one_trailing_comma(col: Column) -> Column:
    """Remove one trailing comma, if there is one."""
    return F.regexp_replace(col, ",$", "")


def strip_trailing_commas(col: Column) -> Column:
    """Remove every trailing comma, as a split that drops trailing empty fields would."""
    return F.regexp_replace(col, ",+$", "")
