"""How tightly parts of a graph hold together: strongly connected components, triangles and core numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessellate.operators.graph import connected_components, distinct_links, propagate_min_label, undirected_links
from tessellate.session import stored


def _between(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct arcs between the labels of both ends; arcs within one label are gone."""
    ends = labels.select(F.col("id").alias("src"), F.col("label").alias("from"))
    named = arcs.join(ends, "src").join(ends.select(F.col("src").alias("dst"), F.col("from").alias("to")), "dst")
    return distinct_links(named.select(F.col("from").alias("src"), F.col("to").alias("dst")))


def _trimmed(arcs: DataFrame) -> DataFrame:
    """``arcs`` without those from a vertex that nothing points at or to one that points at nothing:
    no cycle runs through these."""
    entered, left = arcs.select(F.col("dst").alias("src")).distinct(), arcs.select(F.col("src").alias("dst")).distinct()
    return arcs.join(entered, "src", "left_semi").join(left, "dst", "left_semi")


def strongly_connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each vertex with the smallest id among those it can reach and be reached from: ``id, label``.

    ``edges`` are directed (``src, dst``; repeats and self-loops do no harm), ``vertices`` has ``id``.

    Vertices linked in both directions belong together whatever else there is, so they are joined
    first, in few rounds however long their chains are. The graph between these groups is small. In
    it, each round finds the smallest id that reaches a vertex and the smallest that it reaches. If
    both are one id, the vertex is in that id's component. Two vertices of one component agree in
    both ids, so only arcs whose ends agree, and are not settled yet, remain for the next round.
    Each round settles at least the smallest id left. Reaching ``max_rounds`` raises.
    """
    links = stored(distinct_links(edges), "links")
    pair = [F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")]
    mutual = links.groupBy(*pair).agg(F.count(F.lit(1)).alias("ways")).where(F.col("ways") == 2)
    groups = stored(connected_components(mutual.select("hi", "lo"), vertices), "mutual-groups")
    arcs = stored(_trimmed(_between(links, groups)), "arcs")
    settled = None
    rounds = 0
    while not arcs.isEmpty():
        if rounds >= max_rounds:
            raise RuntimeError(f"strongly connected components were not all found within {max_rounds} rounds")
        rounds += 1
        nodes = arcs.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("has_line", F.lit(True))
        reached_from = propagate_min_label(arcs, nodes, max_rounds=None)
        reaching = propagate_min_label(arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst")), nodes, max_rounds=None)
        both = reached_from.select("id", F.col("label").alias("above")).join(reaching.select("id", F.col("label").alias("below")), "id")
        both = stored(both, "reach")
        found = both.where(F.col("above") == F.col("below")).select("id", F.col("above").alias("label"))
        settled = found if settled is None else settled.unionByName(found)
        open_ends = both.where(F.col("above") != F.col("below"))
        src_end = open_ends.select(F.col("id").alias("src"), "above", "below")
        dst_end = open_ends.select(F.col("id").alias("dst"), F.col("above").alias("dst_above"), F.col("below").alias("dst_below"))
        alike = (F.col("above") == F.col("dst_above")) & (F.col("below") == F.col("dst_below"))
        arcs = stored(_trimmed(arcs.join(src_end, "src").join(dst_end, "dst").where(alike).select("src", "dst")), "arcs")
    if settled is None:
        return groups
    settled = settled.select(F.col("id").alias("label"), F.col("label").alias("smallest"))
    return groups.join(settled, "label", "left").select("id", F.coalesce("smallest", "label").alias("label"))


def triangle_counts(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per vertex ``id, degree, n_triangles, clustering``, links taken without their direction.

    ``clustering`` is the share of the pairs of a vertex's neighbours that are linked themselves,
    null for fewer than two neighbours. Each link points from the end with fewer links to the other
    one. No vertex then points at more than about ``sqrt(2 × links)`` others, so also a hub that
    everything links to forms few pairs, and each triangle is found once, at its lowest corner.
    """
    links = stored(undirected_links(edges), "undirected-links")
    degrees = links.select(F.explode(F.array("hi", "lo")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    degrees = stored(degrees, "degrees")
    weighed = links.join(degrees.select(F.col("id").alias("lo"), F.col("degree").alias("lo_degree")), "lo").join(
        degrees.select(F.col("id").alias("hi"), F.col("degree").alias("hi_degree")), "hi"
    )
    up = F.col("lo_degree") <= F.col("hi_degree")
    pointed = weighed.select(
        F.when(up, F.col("lo")).otherwise(F.col("hi")).alias("low"), F.when(up, F.col("hi")).otherwise(F.col("lo")).alias("top")
    )
    pointed = stored(pointed, "pointed-links")
    other = pointed.select("low", F.col("top").alias("hi"))
    pairs = pointed.select("low", F.col("top").alias("lo")).join(other, "low").where(F.col("lo") < F.col("hi"))
    corners = pairs.join(links, ["hi", "lo"]).select(F.explode(F.array("low", "lo", "hi")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    found = vertices.select("id").join(degrees, "id", "left").join(counts, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).alias("degree"), F.coalesce("n_triangles", F.lit(0)).alias("n_triangles")
    )
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("degree") >= 2, F.col("n_triangles") / possible))


def core_numbers(edges: DataFrame, vertices: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Core number of each vertex, links taken without their direction: ``id, core``.

    It is the largest ``k`` for which the vertex is in a set whose members are all linked to at
    least ``k`` others of the set; 0 without links. Every vertex starts at its number of links.
    In each round it falls to the largest ``k`` such that ``k`` neighbours still stand at ``k`` or
    more. The values at which nothing falls any more are the core numbers. Only the neighbours of
    vertices that fell are looked at again, so rounds shrink. Neighbours are counted per value
    before they meet, and values above a vertex's own count as its own, so a hub never gathers its
    list of neighbours. Reaching ``max_rounds`` raises.
    """
    links = undirected_links(edges)
    ends = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in (("hi", "lo"), ("lo", "hi"))]
    ways = stored(links.select(F.explode(F.array(*ends)).alias("end")).select("end.*"), "both-ways")
    state = ways.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("core")).withColumn("fell", F.lit(True))
    state = stored(state, "cores")
    falling = Window.partitionBy("dst").orderBy(F.col("value").desc())
    rounds = 0
    while not state.where("fell").isEmpty():
        if rounds >= max_rounds:
            raise RuntimeError(f"core numbers were not settled within {max_rounds} rounds")
        rounds += 1
        again = ways.join(state.where("fell").select(F.col("id").alias("src")), "src", "left_semi").select("dst").distinct()
        own = state.join(again.withColumnRenamed("dst", "id"), "id", "left_semi").select(F.col("id").alias("dst"), F.col("core").alias("own"))
        near = ways.join(own, "dst").join(state.select(F.col("id").alias("src"), "core"), "src")
        counts = near.groupBy("dst", F.least("core", "own").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        reached = counts.withColumn("n", F.sum("n").over(falling))
        lower = reached.groupBy(F.col("dst").alias("id")).agg(F.max(F.least("value", "n")).alias("new"))
        fell = F.coalesce(F.col("new") < F.col("core"), F.lit(False))
        state = stored(state.join(lower, "id", "left").select("id", F.coalesce("new", "core").alias("core"), fell.alias("fell")), "cores")
    return vertices.select("id").join(state, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
