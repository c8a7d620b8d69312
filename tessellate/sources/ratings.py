"""Readers for the rating dump: ``ITEM:`` header lines followed by ``USER,RATING,DATE`` lines.

Three reading modes:

* permissive: any line whose first two fields, trimmed, are an integer and a decimal number is a
  rating; everything else is dropped silently.
* strict: every line holding a comma must parse, otherwise the read fails, naming a bad line.
* validated (``classify_dump``): every line is classified as blank, header, valid rating, or
  quarantined with a reason, and each rating gets the item of the nearest header above it.

The input is a DataFrame of lines with at least ``value``; ``line_id``, ``src_file`` and
``line_no`` are used where the mode needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions.text import (
    EXACT_RATING,
    INTEGER_PATTERN,
    ONE_TO_FIVE_PATTERN,
    RATING_TRIM,
    field,
    is_decimal,
    is_integer,
    real_date,
    split_all,
    trim_chars,
)

# Lines per chunk when attaching items to ratings. A chunk is the unit of the ordered scan, so
# it bounds the rows one task sorts, however large a single dump file is.
DEFAULT_CHUNK_LINES = 1 << 16
# Chunks that a task gets on average. Parsed lines compress so well that a shuffle sized by its
# bytes would give a task millions of lines to sort.
CHUNKS_PER_TASK = 4

HEADER_PATTERN = r"^([+-]?[0-9]+):\z"
STRICT_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"


def _fail_unless(ok: Column, message: Column) -> Column:
    """A predicate that is true where ``ok`` holds and stops the job with ``message`` elsewhere."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def _line_label(lines: DataFrame) -> Column:
    ident = F.col("line_id").cast("string") if "line_id" in lines.columns else F.lit("?")
    return F.concat(F.lit("line "), ident, F.lit(": "), F.substring(F.col("value"), 1, 200))


def parse_permissive(lines: DataFrame) -> DataFrame:
    """Rating lines read permissively: ``user_id``, ``rating`` and the exact ``rating_exact``.

    Fields are split on ',' and trimmed of spaces, tabs, CR and U+FEFF; field 1 must be an
    integer and field 2 a decimal number; further fields are ignored. Other lines are dropped.
    """
    parts = split_all(F.col("value"))
    user_text = field(parts, 0, RATING_TRIM)
    rating_text = field(parts, 1, RATING_TRIM)
    parsed = lines.select(
        *[c for c in lines.columns if c != "value"],
        user_text.try_cast("long").alias("user_id"),
        rating_text.try_cast("double").alias("rating"),
        rating_text.try_cast(EXACT_RATING).alias("rating_exact"),
        (is_integer(user_text) & is_decimal(rating_text)).alias("_ok"),
    )
    return parsed.where(
        F.col("_ok") & F.col("user_id").isNotNull() & F.col("rating_exact").isNotNull()
    ).drop("_ok")


def parse_strict(lines: DataFrame) -> DataFrame:
    """Lines holding a comma, each of which must parse, else the job fails naming a bad line.

    Field 1 must be an integer without white space and field 2 a decimal number, optionally
    surrounded by white space. Further fields are ignored.
    """
    parts = split_all(F.col("value"))
    user_text = F.get(parts, 0)
    rating_text = F.get(parts, 1)
    holds_comma = F.col("value").contains(",")
    ok = (
        is_integer(user_text)
        & F.coalesce(rating_text.rlike(STRICT_NUMBER_PATTERN), F.lit(False))
        & user_text.try_cast("long").isNotNull()
    )
    checked = lines.where(holds_comma).where(
        _fail_unless(~holds_comma | ok, F.concat(F.lit("unparsable rating "), _line_label(lines)))
    )
    return checked.select(
        *[c for c in lines.columns if c != "value"],
        user_text.cast("long").alias("user_id"),
        F.trim(rating_text).cast("double").alias("rating"),
        F.trim(rating_text).cast(EXACT_RATING).alias("rating_exact"),
    )


def parse_integer_pairs(lines: DataFrame) -> DataFrame:
    """Lines without ':' that must begin ``USER,RATING`` with both fields plain integers.

    Lines holding ':' (headers, or ratings with a time of day) are dropped; any other line that
    does not parse, blank ones included, stops the job.
    """
    parts = split_all(F.col("value"))
    user_text = F.get(parts, 0)
    rating_text = F.get(parts, 1)
    holds_colon = F.col("value").contains(":")
    ok = (
        F.coalesce(user_text.rlike(INTEGER_PATTERN), F.lit(False))
        & F.coalesce(rating_text.rlike(INTEGER_PATTERN), F.lit(False))
        & user_text.try_cast("long").isNotNull()
        & rating_text.try_cast("long").isNotNull()
    )
    checked = lines.where(~holds_colon).where(
        _fail_unless(holds_colon | ok, F.concat(F.lit("unparsable rating "), _line_label(lines)))
    )
    return checked.select(
        *[c for c in lines.columns if c != "value"],
        user_text.cast("long").alias("user_id"),
        rating_text.cast("double").alias("rating"),
        rating_text.cast(EXACT_RATING).alias("rating_exact"),
    )


def classify_dump(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Classify every dump line; no line is dropped.

    Columns: ``line_id, src_file, line_no, kind, header_item, user_id, rating, rating_exact,
    rated_on`` (and ``value`` when ``keep_value``). ``kind`` is ``blank``, ``header``, ``valid``,
    ``range`` (fields 1 and 2 parse but the rating is outside 1..5) or ``parse``.
    A valid rating has an integer user, a decimal rating from 1 to 5 and at most three fields;
    ``rated_on`` is the first ten characters of field 3 when they form a real date.
    """
    trimmed = trim_chars(F.col("value"), RATING_TRIM)
    parts = split_all(F.col("value"))
    user_text = field(parts, 0, RATING_TRIM)
    rating_text = field(parts, 1, RATING_TRIM)
    date_text = field(parts, 2, RATING_TRIM)
    header_item = F.when(
        trimmed.rlike(HEADER_PATTERN), F.regexp_extract(trimmed, HEADER_PATTERN, 1).try_cast("long")
    )
    user_id = user_text.try_cast("long")
    rating_exact = rating_text.try_cast(EXACT_RATING)
    parsed = is_integer(user_text) & is_decimal(rating_text) & user_id.isNotNull() & rating_exact.isNotNull()
    in_range = rating_text.rlike(ONE_TO_FIVE_PATTERN)
    kind = (
        F.when(trimmed == "", "blank")
        .when(header_item.isNotNull(), "header")
        .when(parsed & in_range & (F.size(parts) <= 3), "valid")
        .when(parsed & ~in_range, "range")
        .otherwise("parse")
    )
    extra = [F.col("value")] if keep_value else []
    out = lines.select(
        "line_id", "src_file", "line_no", *extra,
        kind.alias("kind"),
        header_item.alias("header_item"),
        user_id.alias("user_id"),
        rating_text.try_cast("double").alias("rating"),
        rating_exact.alias("rating_exact"),
        real_date(date_text).alias("rated_on"),
    )
    return out


def attach_items(
    classified: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, headers: DataFrame | None = None
) -> DataFrame:
    """Give every line ``item_id``: the item of the nearest header at or above it in its file.

    This is an as-of fill along ``line_no`` within ``src_file``. Rather than one ordered window
    per file, which would send a whole file to one task, lines are cut into chunks of
    ``chunk_lines``. A small per-chunk summary carries the last header of earlier chunks into
    each chunk, and an ordered window fills within the chunk only. The number of tasks grows with
    the lines, so what one task sorts does not.

    ``headers`` (default ``classified``) is where the summary finds the headers; passing the
    unfiltered lines lets the summary evaluate only the header pattern.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")
    source = (headers if headers is not None else classified).select("src_file", "line_no", "header_item")
    cores = classified.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-source.count() // (CHUNKS_PER_TASK * chunk_lines)))
    chunked = classified.withColumn("_chunk", chunk).repartition(tasks, "src_file", "_chunk")
    # Every chunk gets a row (null when it holds no header); max_by skips the null orderings of
    # other lines and keeps the summary a hash aggregate.
    last_header = F.max_by("header_item", F.when(F.col("header_item").isNotNull(), F.col("line_no")))
    summary = source.withColumn("_chunk", chunk).groupBy("src_file", "_chunk").agg(last_header.alias("_chunk_last"))
    earlier = Window.partitionBy("src_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "src_file", "_chunk", F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    within = Window.partitionBy("src_file", "_chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = chunked.join(F.broadcast(carry), ["src_file", "_chunk"], "left").withColumn(
        "item_id",
        F.coalesce(
            F.last(F.col("header_item"), ignorenulls=True).over(within),
            F.col("_carry"),
        ),
    )
    return filled.drop("_chunk", "_carry")


def valid_ratings(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, keep_value: bool = False) -> DataFrame:
    """Valid ratings with their item: ``line_id, src_file, line_no, item_id, user_id, rating,
    rating_exact, rated_on`` (and ``value`` when ``keep_value``). Repeated lines are kept;
    ``item_id`` is null before any header."""
    classified = classify_dump(lines, keep_value)
    # Lines are kept until after the fill: a filter on ``kind`` before the shuffle would be
    # evaluated there and the classification again after it. The few other lines cost less.
    with_items = attach_items(classified, chunk_lines, headers=classified)
    return with_items.where(F.col("kind") == "valid").select(
        "line_id", "src_file", "line_no", "item_id", "user_id", "rating", "rating_exact", "rated_on",
        *(["value"] if keep_value else []),
    )


def clean_line(value: Column, user_id: Column, rated_on: Column) -> Column:
    """A valid rating line in its plainest form: ``USER,RATING,DATE``, the date left out if null.

    All digits of the rating stay, apart from needless zeros.
    """
    rating = F.regexp_replace(field(split_all(value), 1, RATING_TRIM), r"^\+?0*|(\.0+|(?<=\.[0-9]{1,1000})0+)$", "")
    return F.concat_ws(",", user_id.cast("string"), rating, F.date_format(rated_on, "yyyy-MM-dd"))
