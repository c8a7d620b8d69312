"""Lines that repeat an earlier one, word for word or but for one word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.llm.text import stored, with_row

SPACES = " \t\n\x0b\f\r"


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line_no, key, words`` of all lines with a word; ``words`` are hashes."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    trimmed = lines.select("doc_id", "line_no", F.btrim("line", F.lit(SPACES)).alias("line")).where("line != ''")
    words = F.transform(F.split("line", f"[{SPACES}]+"), lambda w: F.xxhash64(w))
    return trimmed.select("doc_id", "line_no", words.alias("words")).select(
        "doc_id", "line_no", F.xxhash64("words").alias("key"), "words"
    )


def _halves(words: Column, n: Column) -> list[Column]:
    """Keys of which two lines share one if they differ in one word.

    The edit leaves the line's first or second half as it was. Halves are those of the shorter
    line, so each line has a pair of keys for its own length and one for a word less.
    """
    keys = []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        keys.append(F.xxhash64(length, F.lit("first"), F.slice(words, F.lit(1), half)))
        keys.append(F.xxhash64(length, F.lit("last"), F.slice(words, n - (length - half) + 1, length - half)))
    return keys


def _one_left_out(lines: DataFrame) -> DataFrame:
    """Hashes of each line without one of its words, and of the whole line (``place`` -1).

    A hash joins the words' own, each mixed with its place. Running joins over the line give every
    variant in one pass, however long the line is.
    """
    words = lines.select("key", "n", "first", F.posexplode("words").alias("place", "word"))
    line = Window.partitionBy("key").orderBy("place")
    until, whole = line.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("key")
    here, moved = F.xxhash64("word", "place"), F.xxhash64("word", F.col("place") - 1)
    joined = words.select(
        "key", "n", "first", "place",
        F.bit_xor(here).over(until).bitwiseXOR(here).alias("before"),
        F.bit_xor(moved).over(until).bitwiseXOR(F.bit_xor(moved).over(whole)).alias("after"),
        F.bit_xor(here).over(whole).alias("full"),
    )
    variants = joined.select("key", "first", "place", (F.col("n") - 1).alias("length"), F.col("before").bitwiseXOR(F.col("after")).alias("hash"))
    return variants.unionByName(
        joined.where("place = 0").select("key", "first", F.lit(-1).alias("place"), F.col("n").alias("length"), F.col("full").alias("hash"))
    )


def _earliest_near(value: Column) -> Column:
    """The least ``value`` among the lines within the bound of each, itself included.

    Lines with an equal hash, the word left out at the same place, differ in that word alone; a
    whole line is near every line that has it as a variant.
    """
    group, place = Window.partitionBy("length", "hash"), Window.partitionBy("length", "hash", "place")
    whole = F.min(F.when(F.col("place") < 0, value)).over(group)
    return F.when(F.col("place") >= 0, F.least(F.min(value).over(place), whole)).otherwise(F.min(value).over(group))


def _staying(links: DataFrame) -> DataFrame:
    """The ``key`` of each line that no earlier staying line is near.

    In each round a line goes if an earlier line that stays is near, and stays if no earlier line
    is left that could make it go.
    """
    state = links.withColumn("stays", F.lit(False))
    while True:
        near = state.select(
            "key", "first", "stays", _earliest_near(F.when(~F.col("stays"), F.col("first"))).alias("open"),
            _earliest_near(F.when(F.col("stays"), F.col("first"))).alias("kept"),
        ).groupBy("key", "first", "stays").agg(F.min("open").alias("open"), F.min("kept").alias("kept"))
        left = near.where("stays or kept is null or kept >= first").select("key", F.expr("stays or open >= first").alias("stays"))
        state = stored(state.drop("stays").join(left, "key"), "open-lines")
        if state.where("not stays").isEmpty():
            return state.select("key").distinct()


def _differ_by_one(a: Column, b: Column) -> Column:
    """Whether one word changed, added or left out turns ``a`` into ``b``."""
    def same_start(x: Column, y: Column) -> Column:
        shorter = F.least(F.size(x), F.size(y))
        unlike = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(unlike > 0, F.least(unlike - 1, shorter)).otherwise(shorter)

    return same_start(a, b) + same_start(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def find_repeated_lines(documents: DataFrame, least_words: int = 8) -> DataFrame:
    """The lines that an earlier line makes superfluous.

    ``documents`` has ``doc_id, text``. Lines are compared by their words between white space.
    A line repeats an earlier one if all words are equal or, from ``least_words`` words on, if one
    word was changed, added or left out. Only lines that stay make others superfluous. Earlier means a smaller ``doc_id``, then a smaller
    line number. Returns ``doc_id, line_no`` (from 0), ``kept_doc_id, kept_line_no`` (the
    earliest such line) and ``edited``. Blank lines, null texts and null ids have no rows, and of
    rows that repeat an id and a line one counts as the earliest.

    Only lines that share a half with a different line can be within the bound. These emit one hash
    per left-out word. Of the lines with an equal hash only the earliest matters, so no pairs are
    formed.
    """
    parsed = _lines(documents.where("doc_id is not null"))
    n = F.size("words")
    halves = [h.alias(f"half_{i}") for i, h in enumerate(_halves(F.col("words"), n))]
    lines = stored(parsed.select("doc_id", "line_no", "key", n.alias("n"), *halves), "line-keys")
    distinct = stored(
        lines.groupBy("key").agg(
            F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("times"), F.first("n").alias("n"),
            *[F.first(f"half_{i}").alias(f"half_{i}") for i in range(4)],
        ),
        "lines",
    )
    half = distinct.where(F.col("n") >= least_words).select("key", F.explode(F.array(*[f"half_{i}" for i in range(4)])).alias("half"))
    shared = half.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("half")
    likely = stored(half.join(shared, "half").select("key").distinct(), "likely-lines")
    texts = stored(
        parsed.join(distinct.select("key", "first", "n").join(likely, "key"), "key")
        .where((F.col("doc_id") == F.col("first.doc_id")) & (F.col("line_no") == F.col("first.line_no")))
        .select("key", "first", "n", "words").dropDuplicates(["key"]),
        "line-words",
    )
    group = Window.partitionBy("length", "hash")
    links = stored(
        _one_left_out(texts).withColumn("low", F.min("key").over(group)).withColumn("high", F.max("key").over(group))
        .where("low < high").drop("low", "high"),
        "line-links",
    )
    staying = links.join(_staying(links).withColumn("stays", F.lit(True)), "key", "left")
    earliest = (
        staying.select("key", "first", _earliest_near(F.when(F.col("stays"), F.col("first"))).alias("earlier"))
        .where("earlier < first").groupBy("key").agg(F.min("earlier").alias("earlier"))
    )
    words_of = texts.select(F.col("first").alias("earlier"), F.col("words").alias("earlier_words"))
    edited = stored(
        texts.join(earliest, "key").join(words_of, "earlier").where(_differ_by_one(F.col("words"), F.col("earlier_words")))
        .select("key", "earlier"),
        "edited-lines",
    )
    targets = distinct.join(edited, "key", "left").where("times > 1 or earlier is not null").select("key", "first", "earlier")
    found = lines.select("doc_id", "line_no", "key").join(targets, "key")
    here = F.struct("doc_id", "line_no")
    kept = F.coalesce("earlier", "first")
    return found.where(here != kept).select(
        "doc_id", "line_no", kept["doc_id"].alias("kept_doc_id"), kept["line_no"].alias("kept_line_no"), F.col("earlier").isNotNull().alias("edited")
    )


def remove_repeated_lines(documents: DataFrame, least_words: int = 8) -> DataFrame:
    """``documents`` without the lines that ``find_repeated_lines`` finds; all columns stay."""
    gone = find_repeated_lines(documents, least_words).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    joined = with_row(documents, doc_id=F.col("doc_id")).join(gone, F.col("doc_id") == F.col("_id"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
