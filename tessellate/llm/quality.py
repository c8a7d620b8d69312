"""Quality rules whose cutoffs are chosen on labelled documents, with a bound on good ones lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.llm.text import UPPER, bind, stored, word_runs

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
# What each rule takes for much, as a share of characters, lines or words. A document's noise is its
# largest share in these units; the cutoff on noise is chosen per group of documents.
MUCH = {"symbols": 0.1, "capitals": 0.5, "repeated_lines": 0.3, "repeated_words": 0.2}
# Cutoffs on noise are tried from the first to the last, each stricter than the one before.
CUTOFFS = [c / 10 for c in (50, 40, 30, 25, 20, 18, 16, 14, 12, 10, 9, 8, 7, 6, 5, 4, 3, 2)]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _covered_words(runs: Column, length: int) -> Column:
    """How many words lie in a run of ``length`` words whose hash occurs at least twice in ``runs``."""
    sorted_runs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))
        return F.filter(ordered, lambda r, i: F.when(i > 0, same(i, i - 1)).otherwise(F.lit(False)) | same(i, i + 1))

    starts = F.array_sort(F.transform(bind(sorted_runs, repeated), lambda r: r["i"]))
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(seen: Column, start: Column) -> Column:
        fresh = start + length - F.greatest(seen["end"], start)
        return F.struct((start + length).alias("end"), (seen["words"] + fresh).alias("words"))

    covered = F.aggregate(starts, state, add, lambda seen: seen["words"])
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(F.lit(0)).cast("long")


def text_signals(text: Column, run: int = 3) -> Column:
    """Counts by which the rules judge a text, as a struct; null counts as empty.

    Words are runs of anything but ASCII white space. ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (characters of ``SYMBOLS``), ``n_capitals`` (A to Z), ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words in runs
    of ``run`` words that the text has more than once, the first time included). Runs are compared by
    a hash of 64 bits.
    """
    def lines_of(t: Column) -> Column:
        return F.filter(F.split(t, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")

    def signals(t: Column) -> Column:
        words = F.filter(F.split(F.translate(t, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), lambda w: w != "")
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        counted = bind(hashes, lambda h: F.struct(
            F.size(h).cast("long").alias("n_words"),
            bind(word_runs(h, run), lambda runs: _covered_words(runs, run)).alias("n_repeat_words"),
        ))
        lines = bind(lines_of(t), lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        ))
        length = F.char_length(t)
        return F.struct(
            counted.alias("words"), lines.alias("lines"), _without(t, WHITE_SPACE).cast("long").alias("word_chars"),
            (length - _without(t, SYMBOLS)).cast("long").alias("n_symbols"), (length - _without(t, UPPER)).cast("long").alias("n_capitals"),
        )

    return bind(F.coalesce(text, F.lit("")), signals)


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(x * 6.283185307179586) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def chance_of_so_few(found: Column, of: Column, rate: float) -> Column:
    """The exact binomial chance of at most ``found`` hits in ``of`` trials that each hit at ``rate``.

    1 where as many hits as expected, or more, were found. Below that, the terms of the sum shrink
    from ``found`` downwards; those beyond ten standard deviations no longer change a double.
    """
    top = F.exp(
        _log_factorial(of) - _log_factorial(found) - _log_factorial(of - found)
        + found * F.log(F.lit(rate)) + (of - found) * F.log(F.lit(1 - rate))
    )
    terms = F.least(found, F.ceil(F.sqrt(of * rate) * 10) + 50).cast("int")

    def add(state: Column, step: Column) -> Column:
        hits = found - step + 1
        term = state["term"] * hits * (1 - rate) / ((of - hits + 1) * rate)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    steps = F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    return F.when(found >= of * rate, F.lit(1.0)).otherwise(top * F.aggregate(steps, one, add, lambda s: s["sum"]))


def choose_cutoffs(labelled: DataFrame, risk: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """Per stratum the cutoff on noise that finds most bad documents at a bounded loss of good ones.

    ``labelled`` has ``stratum, noise, good``. With a chance of at least ``1 - doubt``, in no stratum
    do the cutoffs reject more than the share ``risk`` of good documents like the labelled ones.
    Within a stratum cutoffs are tested from lenient to strict up to the first that fails, which
    needs no correction; between strata ``doubt`` is divided by their number. Returns ``stratum,
    cutoff, n_good, n_good_lost, n_bad_found``. A stratum without a safe and useful cutoff has no row;
    about 90 good documents are the fewest that can show a cutoff to be safe among five strata.
    """
    good, bad = F.col("good"), ~F.col("good")
    counts = labelled.where(F.col("good").isNotNull()).groupBy("stratum").agg(
        F.count_if(good).alias("n_good"),
        F.array(*[F.struct(
            F.lit(c).alias("cutoff"), F.count_if(good & (F.col("noise") > c)).alias("lost"), F.count_if(bad & (F.col("noise") > c)).alias("found"),
        ) for c in CUTOFFS]).alias("tried"),
    ).withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))  # one row per stratum
    tried = counts.select("stratum", "n_good", "strata", F.inline("tried"))
    tried = tried.withColumn("chance", chance_of_so_few(F.col("lost"), F.col("n_good"), risk))
    # Stricter cutoffs lose no fewer good documents, so all before the first failure have passed too.
    safe = tried.where((F.col("chance") <= doubt / F.col("strata")) & (F.col("found") > 0))
    best = F.max_by(F.struct("cutoff", "n_good", F.col("lost").alias("n_good_lost"), F.col("found").alias("n_bad_found")), F.struct("found", "cutoff"))
    return safe.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """Which documents to keep, by fixed base rules and by cutoffs learned from ``labels``.

    ``documents`` has ``doc_id, text`` and the column ``stratum``; ``labels`` has ``doc_id, quality``
    (1 good, 0 bad, null unknown). Other columns are ignored. Returns one row per row of
    ``documents``: ``doc_id, stratum``, the counts of ``text_signals``, ``noise``, ``base_failed``
    (fewer than 50 words, or more than half of them in repeated runs), ``cutoff`` and ``kept``.

    Null and empty texts have no words and fail. A null stratum is one of its own. Without labels, or
    with too few to bound the loss, only the base rules reject (``choose_cutoffs``). Texts are read
    once; only their counts are stored and joined.
    """
    found = documents.select("doc_id", F.col(stratum).cast("string").alias("stratum"), text_signals(F.col("text")).alias("s"))
    found = found.select("doc_id", "stratum", "s.words.*", "s.lines.*", "s.word_chars", "s.n_symbols", "s.n_capitals")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    shares = {
        "symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
    }
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    noise = F.greatest(*[s / MUCH[rule] for rule, s in shares.items()])
    found = stored(found.withColumn("noise", noise).withColumn("base_failed", failed), "text-signals")
    marks = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = found.where(~F.col("base_failed")).join(marks, "doc_id").select("stratum", "noise", "good")
    cutoffs = stored(choose_cutoffs(labelled, risk, doubt).select(F.col("stratum").alias("of"), "cutoff"), "cutoffs")
    judged = found.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("noise") <= F.col("cutoff"), F.lit(True)))
