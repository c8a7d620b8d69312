"""Near-duplicate documents by HyperMinHash sketches, banded and then checked on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.llm.text import ascii_lower, bind, stored, text_key, with_row, word_runs
from tessellate.operators.graph import connected_components

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
BANDS, ROWS = 32, 4  # four 16-bit registers fill one 64-bit band key
MANTISSA_BITS = 10
SKETCH_SCHEMA = (
    "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, set_check bigint, sketch array<bigint>"
)


def shingles(text: Column, length: int = 5) -> Column:
    """Hashes of the distinct runs of ``length`` words; fewer words count as one run, none as no run."""
    words = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")
    return bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda w: F.when(F.size(w) >= length, F.array_distinct(word_runs(w, length)))
        .when(F.size(w) > 0, F.array(F.xxhash64(w)))
        .otherwise(F.array().cast("array<bigint>")),
    )


def _registers(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per set and bucket the smallest hash, kept as leading zeros and the next MANTISSA_BITS bits.

    ``values`` holds the sets one after the other, ``starts`` where each begins; none is empty.
    Every bucket has a hash function of its own, so small sets leave no bucket empty.
    """
    rng = np.random.default_rng(20240229)
    factors = rng.integers(1, 1 << 63, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.empty((len(starts), BANDS * ROWS), dtype=np.uint64)
    for j, factor in enumerate(factors):
        mixed = values * factor
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        least[:, j] = np.minimum.reduceat(mixed, starts)
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = ((2 * fraction - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return ((64 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def _sketched(batches: Iterator[pa.RecordBatch], values_at_once: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch.column("shingles")
        offsets = sets.offsets.to_numpy().astype(np.int64)
        values = sets.values.to_numpy().view(np.uint64)
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        keys = np.zeros((2, len(sizes)), dtype=np.uint64)
        sketch = np.zeros((len(sizes), BANDS), dtype=np.int64)
        ends = np.cumsum(sizes[full])
        for rows in np.split(full, np.flatnonzero(np.diff(ends // values_at_once)) + 1):
            if len(rows):
                own = values[offsets[rows[0]] : offsets[rows[-1] + 1]]
                starts = offsets[rows] - offsets[rows[0]]
                sketch[rows] = np.ascontiguousarray(_registers(own, starts)).view(np.int64)
                # Sums don't depend on the order of a set; two different ones tell sets apart.
                keys[0, rows] = np.add.reduceat((own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), starts)
                keys[1, rows] = np.add.reduceat((own ^ (own >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) >> np.uint64(3), starts)
        yield pa.record_batch(
            [
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, pa.array(sketch.ravel())),
            ],
            names=["doc_id", "text_key", "n_shingles", "set_key", "set_check", "sketch"],
        )


def estimated_likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two sketches.

    Registers of unrelated sets agree by chance about once in 2**MANTISSA_BITS; the estimate takes
    that share out.
    """
    lanes = [0xFFFF << (16 * i) for i in range(ROWS)]
    lanes = [x - (1 << 64) if x >= 1 << 63 else x for x in lanes]

    def equal(x: Column, y: Column) -> Column:
        differs = x.bitwiseXOR(y)
        return sum((differs.bitwiseAND(F.lit(lane)) == 0).cast("int") for lane in lanes)

    agree = F.aggregate(F.zip_with(a, b, equal), F.lit(0), lambda s, x: s + x) / F.lit(BANDS * ROWS)
    chance = 2.0**-MANTISSA_BITS
    return F.greatest((agree - chance) / (1 - chance), F.lit(0.0))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose full sets are at least ``percent`` percent alike."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def find_near_duplicates(documents: DataFrame, percent: int = 75, pivot_rounds: int = 3) -> DataFrame:
    """Groups of documents linked by ``percent`` percent common shingles of five words.

    ``documents`` has ``doc_id, text``; other columns are ignored. Returns one row per row:
    ``doc_id, text_key, n_shingles, component_id``, where ``component_id`` is the smallest id
    that links lead to. A document without words has no links. Rows that repeat an id are each
    judged by their own text. A null id takes part in a group but never names one that has
    another id. An empty table gives an empty result.

    Documents with equal sets are one class, seen once. Each class's sketch of 128 registers is
    cut into 32 bands; classes that agree in a band share a bucket. A pair exactly at the limit
    misses all buckets with probability 5e-6. Buckets are not expanded into pairs: every member
    is checked against one pivot, again with other pivots while a bucket still holds several
    components. Only then are pairs formed, of members of different components in one bucket, and
    only those whose sizes, scarce shingles and sketches leave a link possible.
    """
    text_key = F.xxhash64(F.col("text"), F.col("text").isNull())
    rows = stored(
        documents.select(F.col("doc_id").cast("long"), text_key.alias("text_key"), shingles(F.col("text")).alias("shingles"))
        .mapInArrow(_sketched, SKETCH_SCHEMA),
        "sketches",
    )
    classes = stored(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "set_check").agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n")
        ).select("set_key", "set_check", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("text_key"), "sketch", "n"),
        "classes",
    )
    banded = classes.select("id", F.posexplode("sketch").alias("band", "registers"))
    shared = banded.groupBy("band", "registers").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(banded.join(shared.drop("members"), ["band", "registers"]), "buckets")

    needed = members.select("id").distinct().join(classes.select("id", "text_key"), "id")
    sets = stored(
        documents.select("doc_id", text_key.alias("text_key"), "text")
        .join(needed.withColumnRenamed("id", "doc_id"), ["doc_id", "text_key"], "left_semi")
        .dropDuplicates(["doc_id", "text_key"])
        .select(F.col("doc_id").alias("id"), shingles(F.col("text")).alias("shingles")),
        "shingle-sets",
    )
    links, labels = None, classes.select("id", F.col("id").alias("label"))
    for turn in range(pivot_rounds + 1):
        labelled = members.join(labels, "id")
        bucket = labelled.groupBy("band", "registers").agg(
            F.min(F.struct(F.xxhash64(F.col("id"), F.lit(turn)).alias("order"), "id", "label")).alias("pivot"),
            F.min("label").alias("low"), F.max("label").alias("high"),
        ).where("low < high")
        mixed = labelled.join(bucket.select("band", "registers", "pivot"), ["band", "registers"])
        if turn < pivot_rounds:
            pairs = mixed.where(F.col("label") != F.col("pivot.label")).select(
                F.col("pivot.id").alias("a"), F.col("id").alias("b")
            )
        else:
            pairs = _remaining(mixed.select("band", "registers", "id", "label"), classes, sets, percent)
        found = stored(_links(pairs.distinct(), sets, percent), "links")
        links = found if links is None else links.unionByName(found)
        if found.isEmpty():
            continue
        ends = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
        labels = stored(connected_components(ends, classes.select("id").distinct()), "labels")
    grouped = classes.select("id", "set_key", "set_check").join(labels, "id").select(
        "set_key", "set_check", F.col("label").alias("component_id")
    )
    result = rows.join(grouped, ["set_key", "set_check"], "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "text_key", "n_shingles", own.alias("component_id"))


def _remaining(mixed: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, scarce: int = 8, margin: float = 0.2) -> DataFrame:
    """Pairs of different components in one bucket that may still be links.

    Edited copies of one text can fill a bucket and yet be just too far apart. Their edits leave
    shingles that at most ``scarce`` of the sets hold. Two sets have at most those scarce ones in
    common that both hold, and as many others as the set with fewer others has. That bound loses
    no link. Pairs with a scarce shingle in common are found by it, at most ``scarce`` to a
    shingle; all others are found in the buckets, among sets that have enough other shingles.
    There, sketches must agree to ``margin``, five standard errors of the estimate.
    """
    ids = mixed.select("id", "label").distinct()
    parts = sets.join(ids, "id").select("id", F.explode("shingles").alias("shingle"))
    held = parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") <= scarce)
    rare = stored(parts.join(held, "shingle"), "scarce-shingles")
    described = stored(
        ids.join(classes.select("id", "sketch", "n"), "id")
        .join(rare.groupBy("id").agg(F.count(F.lit(1)).alias("rare")), "id", "left")
        .withColumn("others", F.col("n") - F.coalesce("rare", F.lit(0))).drop("rare"),
        "described-sets",
    )

    def sides(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        own = [c for c in rows.columns if c not in keys]
        return tuple(rows.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in own]) for side in "ab")

    def may_link(common: Column) -> Column:
        return (100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))

    others = F.least("others_a", "others_b")
    ordered = F.col("label_a") < F.col("label_b")
    a, b = sides(rare.where("holders > 1").select("shingle", "id").join(described.drop("sketch"), "id"), ["shingle"])
    by_shingle = (
        a.join(b, (a["shingle"] == b["shingle"]) & ordered)
        .groupBy("id_a", "id_b", "n_a", "n_b", "others_a", "others_b").agg(F.count(F.lit(1)).alias("shared"))
        .where(may_link(F.col("shared") + others))
    )
    full = described.where(100 * F.col("others") >= percent * F.col("n"))
    a, b = sides(mixed.drop("label").join(full, "id"), ["band", "registers"])
    first_band = F.array_position(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), True) - 1
    near = ordered & may_link(others) & (first_band == a["band"]) & (
        estimated_likeness(F.col("sketch_a"), F.col("sketch_b")) >= percent / 100 - margin
    )
    by_bucket = a.join(b, (a["band"] == b["band"]) & (a["registers"] == b["registers"]) & near)
    return by_shingle.select("id_a", "id_b").unionByName(by_bucket.select("id_a", "id_b")).toDF("a", "b")


def keep_one_each(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` with one row of each group of near duplicates; all columns stay.

    The row with the smallest id stays; of rows that repeat id and text, any one.
    """
    found = find_near_duplicates(documents, percent)
    kept = (
        found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    )
    kept = stored(kept, "kept")
    rows = with_row(documents, doc_id=F.col("doc_id"), text_key=text_key(F.col("text")))
    joined = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    once = joined.where("_rows = 1").select("row")
    if not kept.where("_rows > 1").isEmpty():
        turn = F.row_number().over(Window.partitionBy("_id", "_key").orderBy(F.lit(0)))
        again = joined.where("_rows > 1").withColumn("turn", turn)
        once = once.unionByName(again.where("turn = 1").select("row"))
    return once.select("row.*")
