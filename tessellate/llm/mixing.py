"""Mixing document sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.llm.text import stored, text_key, with_row

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
MOST_COPIES = 2
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    inner = F.trim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, BETWEEN_WORDS))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source with its ``source_size``. Sources in code-point order, null
    last, take the ``weights`` in turn and share ``share`` times all words by weight. No target
    exceeds MOST_COPIES times its source; what is left over goes to the others by weight.

    With sources sorted by how soon they fill up, the level of words per unit of weight at which
    nothing is left over is the highest level found by assuming all earlier sources full.
    """
    in_turn = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(in_turn) - 1) % len(weights)
    weighted = sizes.select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
        (MOST_COPIES * F.col("source_size")).cast("double").alias("cap"),
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(after))
    return level.select(
        "source", "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def _tilts(cells: DataFrame, targets: DataFrame, steps: int, tolerance: float) -> DataFrame:
    """Solve each source's token constraint for its multiplier by Newton steps: ``source, tilt``.

    A step is one aggregation of ``cells`` by source. A bracket around the root replaces steps
    that would leave it. Raises if a source hasn't converged after ``steps`` steps.
    """
    state = targets.select(
        "source", "target", F.lit(0.0).alias("tilt"), F.lit(-700.0).alias("low"), F.lit(700.0).alias("high")
    )
    for _ in range(steps):
        odds = F.lit(1.0) / (1.0 + F.exp(-F.col("tilt") * F.col("x")))
        mass = F.col("n") * F.col("size") * MOST_COPIES
        sums = cells.join(state.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).groupBy(
            "source", "target", "tilt", "low", "high"
        ).agg(F.sum(mass * odds).alias("taken"), F.sum(mass * odds * (1.0 - odds) * F.col("x")).alias("slope"))
        over = F.col("taken") > F.col("target")
        moved = sums.withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high"))).withColumn(
            "low", F.when(over, F.col("low")).otherwise(F.col("tilt"))
        )
        newton = F.col("tilt") - (F.col("taken") - F.col("target")) / F.greatest("slope", F.lit(1e-300))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        off = F.abs(F.col("taken") - F.col("target")) > tolerance * F.col("target")
        state = stored(
            moved.select(
                "source", "target",
                F.when(~off, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
                "low", "high", off.alias("off"),
            ),
            "tilts",
        )
        if state.where("off").isEmpty():
            return state.select("source", "tilt")
        state = state.drop("off")
    raise RuntimeError(f"source weights did not converge within {steps} steps")


def _settle(cells: DataFrame, rounds: int) -> DataFrame:
    """Turn the cells' rates into whole ``copies`` whose words come near each source's target.

    Rounding carries the remainder from longer documents to shorter ones. Then single copies are
    added or taken back where their size best matches the words still missing or in excess.
    """
    source = Window.partitionBy("source")
    longest_first = source.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)
    due = F.sum(F.col("n") * F.col("rate")).over(longest_first)
    cells = cells.withColumn("due", F.floor(due + 0.5))
    cells = cells.withColumn(
        "copies",
        F.least(
            F.col("due") - F.coalesce(F.lag("due").over(source.orderBy(F.col("size").desc())), F.lit(0)),
            MOST_COPIES * F.col("n"),
        ),
    )
    for _ in range(rounds):
        missing = F.col("target") - F.sum(F.col("size") * F.col("copies")).over(source)
        cells = cells.withColumn("missing", missing)
        possible = F.when(F.col("missing") > 0, F.col("copies") < MOST_COPIES * F.col("n")).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("missing") - F.col("size"))
        helps = possible & (left < F.abs("missing"))
        best = F.min(F.when(helps, F.struct(left.alias("left"), F.col("size")))).over(source)
        cells = cells.withColumn("best", best["size"]).withColumn(
            "copies",
            F.col("copies") + F.when(F.col("size") == F.col("best"), F.signum("missing")).otherwise(0).cast("long"),
        )
    return cells.drop("due", "missing", "best")


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = 1.5,
    steps: int = 60,
    tolerance: float = 1e-6,
    group_rows: int = 10_000,
) -> DataFrame:
    """How many copies of each document bring every source to its target number of words.

    ``documents`` has ``doc_id, text, source``. Targets are those of ``source_targets``. Among all
    rates between 0 and MOST_COPIES that meet them, the result is closest to taking everything
    once, in relative entropy, where changing a document costs its words plus the mean length of
    its source. The dual of that problem is convex with one multiplier per source, and gives
    a document the odds ``exp(tilt * size / (size + mean))``: long documents carry most of the
    change, but none is ruled out. Rates are then rounded to whole copies.

    Returns one row per row of ``documents``: ``doc_id, size, source_size, target, copies, taken,
    text_key``, where ``taken = copies * size`` and ``text_key`` is a hash of the text. Documents
    without words get no copies. Null sources form a source of their own. Of documents of equal
    source and size, a hash of id and text decides which get the extra copy, so reruns agree; rows
    that repeat are separate documents. An empty table gives an empty result.

    Documents are first counted by source and size. The Newton steps and the rounding work on
    these counts, one row per size, so a source that holds most documents costs no more than others.
    """
    text_key = F.xxhash64(F.col("text"), F.col("text").isNull())
    sized = stored(
        documents.select("doc_id", "source", count_words(F.col("text")).alias("size"), text_key.alias("text_key")),
        "document-sizes",
    )
    counts = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    per_source = counts.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("documents")
    )
    targets = stored(source_targets(per_source.select("source", "source_size"), weights, share), "source-targets")
    means = per_source.select(
        F.col("source").alias("_source"), (F.col("source_size") / F.col("documents")).alias("mean")
    )
    cells = stored(
        counts.where("size > 0").join(means, F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "size", "n", (F.col("size") / (F.col("size") + F.col("mean"))).alias("x")),
        "size-cells",
    )
    # A source whose target is its limit takes every document MOST_COPIES times: no finite tilt.
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - tolerance)
    open_targets = targets.where(~full & (F.col("source_size") > 0))
    tilts = (
        None if open_targets.isEmpty() else _tilts(cells, open_targets, steps, tolerance)
    )
    goals = targets.withColumnRenamed("source", "_source")
    cells = cells.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    if tilts is None:
        cells = cells.withColumn("rate", F.lit(float(MOST_COPIES)))
    else:
        cells = cells.join(
            tilts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left"
        ).withColumn(
            "rate", F.coalesce(MOST_COPIES / (1.0 + F.exp(-F.col("tilt") * F.col("x"))), F.lit(float(MOST_COPIES)))
        ).drop("_source", "tilt")
    settled = stored(_settle(cells, rounds=8).select("source", "size", "n", "copies"), "copies")

    # Which documents of a cell get one copy more: the first by hash. Large cells are cut into
    # groups, which the extra copies fill one after the other. Documents without words are in no
    # cell and get no copies, so each is a group of its own.
    placed = sized.join(
        settled.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "copies"),
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left",
    ).drop("_source", "_size")
    order = F.xxhash64("doc_id", "text_key")
    placed = placed.withColumn("order", order).withColumn(
        "part",
        F.when(F.col("n").isNull(), F.col("order")).otherwise(
            F.pmod(F.xxhash64("order"), F.floor(F.col("n") / group_rows) + 1)
        ),
    )
    cell = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.where("n >= %d" % group_rows).groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("m"))
        .select(
            F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"),
            F.coalesce(F.sum("m").over(cell), F.lit(0)).alias("earlier"),
        )
    )
    placed = placed.join(
        parts,
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part")),
        "left",
    )
    rank = F.coalesce("earlier", F.lit(0)) + F.row_number().over(
        Window.partitionBy("source", "size", "part").orderBy("order", "doc_id")
    )
    each = F.floor(F.col("copies") / F.col("n"))
    copies = F.coalesce(each + (rank <= F.col("copies") - each * F.col("n")).cast("long"), F.lit(0))
    result = placed.select("doc_id", "text_key", "source", "size", copies.alias("copies"))
    return result.join(goals, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "text_key"
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with every row repeated as often as ``mix_sources`` says; all columns stay."""
    copies = (
        mix_sources(documents, **options).where(F.col("copies") > 0)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    )
    rows = with_row(documents, doc_id=F.col("doc_id"), text_key=text_key(F.col("text")))
    joined = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    times = F.ceil(F.col("_copies") / F.col("_rows")).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
