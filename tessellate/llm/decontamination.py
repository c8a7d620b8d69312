"""Finding benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.llm.text import ascii_lower, bind, positions, sliding, stored, word_runs

# Words are of ASCII letters and digits and everything beyond ASCII; upper case is gone by then.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SET_BITS = 20


def _word_hashes(text: Column) -> Column:
    words = F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _fingerprints(word_hashes: Column, window: int, gram: int) -> Column:
    """Per window of ``window`` words the smallest hash of its runs of ``gram`` words."""
    return sliding(word_runs(word_hashes, gram), window - gram + 1, lambda a, b: F.least(a, b))


def _slot(fingerprint: Column) -> Column:
    return F.shiftrightunsigned(fingerprint, 64 - SET_BITS)


def _fingerprint_set(fingerprints: DataFrame) -> Column:
    """The fingerprints' leading bits as a bit set of 2**SET_BITS bits, whatever their number.

    Absence is certain and presence is only likely, so the set may only rule windows out.
    """
    slot = _slot(F.col("fingerprint"))
    rows = (
        fingerprints.groupBy(F.shiftright(slot, 6).cast("int").alias("at"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits"))
        .collect()
    )
    filled = dict(map(tuple, rows))
    return F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(1 << (SET_BITS - 6)))), ",").cast("array<bigint>")


def _in_set(members: Column, fingerprint: Column) -> Column:
    slot = _slot(fingerprint)
    return F.bit_get(F.get(members, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1


def _windows(word_hashes: Column, length: int, window: int, gram: int, keep=None) -> Column:
    """``(start, length, fingerprint, whole)`` of the windows whose fingerprint ``keep`` accepts.

    ``whole`` is a hash of all the window's words.
    """
    def build(prints: Column) -> Column:
        starts = positions(F.size(prints))
        if keep is not None:
            starts = F.when(F.exists(prints, keep), F.filter(starts, lambda i: keep(F.get(prints, i)))).otherwise(
                F.array().cast("array<int>")
            )
        return F.transform(
            starts,
            lambda i: F.struct(
                i.alias("start"),
                F.lit(length).alias("length"),
                F.get(prints, i).alias("fingerprint"),
                F.xxhash64(F.slice(word_hashes, i + 1, F.lit(length))).alias("whole"),
            ),
        )

    return bind(_fingerprints(word_hashes, window, gram), build)


def _covered(spans: Column) -> Column:
    """How many words the union of ``(start, length)`` spans covers."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["start"] + span["length"])
        fresh = end - F.greatest(state["end"], span["start"])
        return F.struct(end.alias("end"), (state["words"] + F.greatest(fresh, F.lit(0))).alias("words"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["words"])


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Which words of each document lie in a passage of ``window`` words that a benchmark item has.

    ``documents`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are
    ignored. Every window of ``window`` words is known by the smallest hash among its runs of
    ``gram`` words, so two equal windows always share that fingerprint. Documents and benchmark
    are joined on it, and a match is extended to the whole window by a second hash. An item of
    fewer words is one window of all its words.

    Returns one row per distinct ``(doc_id, text)``: ``doc_id, n_words, n_hit`` (words in a shared
    window, each counted once), ``items`` (sorted ids as strings of the items found), ``text_key``
    (a hash that tells apart rows of one id with different texts). Null and empty texts have no
    words and no hits, null item ids are ignored in ``items``, items that repeat count once, and
    an empty table of either kind gives no hits.

    Windows that the benchmark cannot have are left out before any row is made for them, by a bit
    set of a fixed 128 KB. Only likely hits are shuffled, never texts. A passage that a large
    share of the documents holds adds one small row per document and window.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), _word_hashes(F.col("text")).alias("words")
    ).where(F.size("words") > 0)
    n = F.size("words")
    shapes = [(window, window, gram)] + [
        (length, length, length)
        for (length,) in sorted(items.where(n < window).select(n).distinct().collect())  # below ``window`` values
    ]
    parts = [
        items.where(n >= window if length == window else n == length).select(
            "item_id", F.explode(_windows(F.col("words"), *shape)).alias("w")
        )
        for length, *_ in shapes
        for shape in [next(s for s in shapes if s[0] == length)]
    ]
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part)
    known = stored(
        known.groupBy("w.length", "w.fingerprint", "w.whole").agg(F.sort_array(F.collect_set("item_id")).alias("items")),
        "benchmark-windows",
    )
    members = _fingerprint_set(known)

    likely = bind(
        _word_hashes(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.concat(
                *[_windows(words, *shape, keep=lambda f: _in_set(members, f)) for shape in shapes]
            ).alias("windows"),
        ),
    )
    text_key = F.xxhash64(F.col("text"), F.col("text").isNull())
    found = documents.select("doc_id", text_key.alias("text_key"), likely.alias("found")).select(
        "doc_id", "text_key", "found.n_words", F.explode_outer("found.windows").alias("w")
    )
    # A document without a likely hit still needs its row; a key of its own spreads those rows.
    found = found.select(
        "doc_id", "text_key", "n_words", "w.start", "w.length",
        F.coalesce("w.fingerprint", F.col("text_key")).alias("fingerprint"), "w.whole",
    )
    hits = found.join(known, ["length", "fingerprint", "whole"], "left")
    hit = F.col("items").isNotNull()
    per_document = hits.groupBy("doc_id", "text_key").agg(
        F.first("n_words").alias("n_words"),
        F.collect_set(F.when(hit, F.struct("start", "length"))).alias("spans"),
        F.collect_set("items").alias("items"),
    )
    return per_document.select(
        "doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"), "text_key",
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4) -> DataFrame:
    """``documents`` without the rows whose text holds a benchmark passage; all columns stay.

    A row is judged by its own text, also where ids repeat or are null.
    """
    found = find_contamination(documents, benchmark, window, gram).where(F.col("n_hit") > 0)
    bad = found.select(F.col("doc_id").alias("_bad_id"), F.col("text_key").alias("_bad_key"))
    key = F.xxhash64(documents["text"], documents["text"].isNull())
    return documents.join(bad, documents["doc_id"].eqNullSafe(bad["_bad_id"]) & (key == bad["_bad_key"]), "left_anti")
