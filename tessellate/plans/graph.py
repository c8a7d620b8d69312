"""Graph jobs over a folder of tables holding ``link_lines`` (adjacency-list lines).

Each function takes ``(spark, tables)`` and returns a DataFrame. Directed minimum-label
propagation follows edges from a line's vertex to its neighbours; components treat every link
as undirected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import cohesion
from tessellate.operators import graph as g
from tessellate.operators.ratings import first_ranks
from tessellate.session import read_table, scratch_path, stored
from tessellate.sources import links as src
from tessellate.sources.text import read_delimited, write_lines

SIZES_SCHEMA = "label long, size long"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "link_lines").select("line_id", "value")


def _adjacency(spark: SparkSession, tables: str) -> DataFrame:
    return src.parse_adjacency(_lines(spark, tables))


def _graph(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Edges (``src, dst``, repeats kept) and vertices (``id, has_line``) of the valid lines."""
    adjacency = _adjacency(spark, tables)
    vertices = g.vertex_table(adjacency).select(F.col("vertex_id").alias("id"), "has_line")
    return g.to_edges(adjacency), vertices


def adjacency_read(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid line as ``line_id, vertex_id, neighbors`` in line order."""
    return _adjacency(spark, tables)


def graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One directed edge per listed neighbour."""
    return g.to_edges(_adjacency(spark, tables))


def build_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Every vertex, neighbour-only ones included, with its number of lines."""
    return g.vertex_table(_adjacency(spark, tables))


def aggregate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One round of messages: the smallest id and number of vertices listing each vertex."""
    return g.incoming_min(g.to_edges(_adjacency(spark, tables)))


def _min_labels(spark: SparkSession, tables: str, max_rounds: int | None = 5) -> DataFrame:
    edges, vertices = _graph(spark, tables)
    return g.propagate_min_label(edges, vertices, max_rounds=max_rounds)


def min_label_5(spark: SparkSession, tables: str) -> DataFrame:
    """Five-hop directed minimum labels; neighbour-only vertices inherit the smallest reaching id."""
    return _min_labels(spark, tables).select(F.col("id").alias("vertex_id"), "label", "has_line")


def min_label_dangling_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Five-hop directed minimum labels of the vertices that have a line of their own."""
    return _min_labels(spark, tables).where("has_line").select(F.col("id").alias("vertex_id"), "label")


def min_label_dangling_zero(spark: SparkSession, tables: str) -> DataFrame:
    """Five-hop directed minimum labels, neighbour-only vertices labelled 0."""
    labels = _min_labels(spark, tables)
    return labels.select(
        F.col("id").alias("vertex_id"), F.when(F.col("has_line"), F.col("label")).otherwise(F.lit(0)).alias("label")
    )


def component_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices per label after five rounds of directed propagation."""
    return _min_labels(spark, tables).groupBy("label").agg(F.count(F.lit(1)).alias("size"))


def propagation_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """How many vertices change label in each round of uncapped directed propagation."""
    counts: list[tuple[int, int]] = []
    edges, vertices = _graph(spark, tables)
    g.propagate_min_label(
        edges, vertices, max_rounds=None, rounds_per_job=16,
        on_changes=lambda first, per_round: counts.extend((first + j, c) for j, c in enumerate(per_round)),
    )
    return spark.createDataFrame([c for c in counts if c[1] > 0], "round int, n_changed long")


def _components(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    edges, vertices = _graph(spark, tables)
    links = stored(g.undirected_links(edges), "undirected-links")  # read several times a round
    return g.connected_components(links, vertices), links


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest id of each vertex's undirected connected component, to the fixed point."""
    labels, _ = _components(spark, tables)
    return labels.select(F.col("id").alias("vertex_id"), "label")


def component_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of connected components of each size."""
    labels, _ = _components(spark, tables)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


def largest_components(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` largest components: smallest id, vertex count and distinct undirected links."""
    labels, links = _components(spark, tables)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    link_counts = (
        links.join(labels.select(F.col("id").alias("lo"), "label"), "lo")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )
    ranked = first_ranks(sizes, n, [F.col("size").desc(), F.col("label").asc()])
    return ranked.join(link_counts, "label", "left").select(
        "rank", "label", "size", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def vertex_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct out- and in-degree of every vertex, self-loops and repeats ignored."""
    edges, vertices = _graph(spark, tables)
    links = g.distinct_links(edges)
    outs = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    ins = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        vertices.select("id")
        .join(outs, "id", "left")
        .join(ins, "id", "left")
        .select(
            F.col("id").alias("vertex_id"),
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        )
    )


def in_degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Number of vertices per distinct in-degree."""
    degrees = vertex_degrees(spark, tables)
    return degrees.groupBy("in_degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def dangling_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbour-only vertices with the number of distinct other vertices listing them."""
    edges, vertices = _graph(spark, tables)
    dangling = vertices.where(~F.col("has_line")).select(F.col("id").alias("dst"))
    sources = edges.where(F.col("src") != F.col("dst")).join(dangling, "dst").groupBy("dst").agg(
        F.count_distinct("src").alias("n_sources")
    )
    return dangling.join(sources, "dst", "left").select(
        F.col("dst").alias("vertex_id"), F.coalesce("n_sources", F.lit(0)).alias("n_sources")
    )


def edge_reciprocity(spark: SparkSession, tables: str) -> DataFrame:
    """Share of distinct directed links whose reverse is also a link."""
    edges, _ = _graph(spark, tables)
    links = g.distinct_links(edges)
    pairs = links.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count(F.lit(1)).alias("k")
    )
    totals = pairs.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce(F.sum(F.when(F.col("k") == 2, 2).otherwise(0)), F.lit(0)).cast("long").alias("n_mutual"),
    )
    return totals.select(
        "n_edges", "n_mutual",
        F.when(F.col("n_edges") > 0, F.col("n_mutual") / F.col("n_edges")).alias("share"),
    )


def hops_from_source(spark: SparkSession, tables: str, source: int = 3) -> DataFrame:
    """Undirected hop distance from ``source`` to every vertex connected to it."""
    edges, vertices = _graph(spark, tables)
    reached = g.hop_distances(g.undirected_links(edges), source, vertices)
    return reached.select(F.col("id").alias("vertex_id"), F.col("hops").cast("int").alias("hops"))


def strongly_connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest id of each vertex's strongly connected component, links followed in their direction."""
    edges, vertices = _graph(spark, tables)
    return cohesion.strongly_connected_components(edges, vertices).select(F.col("id").alias("vertex_id"), "label")


def triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Links and triangles of every vertex, and how tightly its neighbours are linked."""
    edges, vertices = _graph(spark, tables)
    return cohesion.triangle_counts(edges, vertices).withColumnRenamed("id", "vertex_id")


def core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Core number of every vertex: how firmly the group around it holds together."""
    edges, vertices = _graph(spark, tables)
    return cohesion.core_numbers(edges, vertices).withColumnRenamed("id", "vertex_id")


def pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of every vertex over distinct directed links, to convergence."""
    edges, vertices = _graph(spark, tables)
    ranks = g.pagerank(g.distinct_links(edges), vertices)
    return ranks.select(F.col("id").alias("vertex_id"), "rank")


def graph_ingest(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Validate the lines into stored edge, vertex and quarantine tables; return the edges.

    Writes ``out_dir/edges`` (distinct ``src, dst``, no self-loops), ``out_dir/vertices``
    (``vertex_id, has_line``) and ``out_dir/quarantine`` (``line_id, value``), replacing any
    earlier output.
    """
    out = out_dir or scratch_path(spark, "graph-ingest")
    lines = _lines(spark, tables)
    adjacency = src.parse_adjacency(lines)
    g.distinct_links(g.to_edges(adjacency)).write.mode("overwrite").parquet(f"{out}/edges")
    g.vertex_table(adjacency).select("vertex_id", "has_line").write.mode("overwrite").parquet(f"{out}/vertices")
    src.invalid_adjacency(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


def _strict_graph(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    lines = read_table(spark, tables, "link_lines").select("line_id", "value")
    adjacency = src.parse_adjacency_strict(lines)
    vertices = g.vertex_table(adjacency).select(F.col("vertex_id").alias("id"), "has_line")
    return adjacency, g.to_edges(adjacency), vertices


def label_groups_inherit(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Strict five-round job: each round's labels are stored; sizes written as sorted
    ``LABEL\\tSIZE`` lines. Neighbour-only vertices take the smallest id reaching them."""
    out = out_dir or scratch_path(spark, "label-groups")
    _, edges, vertices = _strict_graph(spark, tables)
    labels = g.propagate_min_label(
        edges, vertices, max_rounds=5,
        on_round=lambda r, state: state.write.mode("overwrite").parquet(f"{out}/state/round={r}"),
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    write_lines(F.format_string("%d\t%d", "label", "size"), sizes, f"{out}/sizes", order=["label"])
    return read_delimited(spark, f"{out}/sizes", "\t", SIZES_SCHEMA)


def _tuple_sizes(spark: SparkSession, sizes: DataFrame, path: str, sort: bool) -> DataFrame:
    write_lines(F.format_string("(%d,%d)", "label", "size"), sizes, path, order=["label"] if sort else None)
    text = spark.read.text(path)
    parts = F.split(F.regexp_replace("value", r"[()]", ""), ",")
    return text.select(parts[0].cast("long").alias("label"), parts[1].cast("long").alias("size"))


def label_groups_by_line(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Strict five-round job that drops neighbour-only vertices and counts label groups by line:
    a vertex on two lines counts twice. Printed as ``(LABEL,SIZE)`` lines."""
    out = out_dir or scratch_path(spark, "label-groups-by-line")
    adjacency, edges, vertices = _strict_graph(spark, tables)
    labels = g.propagate_min_label(edges, vertices, max_rounds=5).where("has_line")
    per_line = adjacency.select(F.col("vertex_id").alias("id")).join(labels, "id")
    sizes = per_line.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return _tuple_sizes(spark, sizes, f"{out}/sizes", sort=False)


def label_groups_zero_fill(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Strict job of at most five rounds, stopping early, with neighbour-only vertices labelled
    0; sizes written as ``(LABEL,SIZE)`` lines sorted by label."""
    out = out_dir or scratch_path(spark, "label-groups-zero")
    _, edges, vertices = _strict_graph(spark, tables)
    labels = g.propagate_min_label(edges, vertices, max_rounds=5, rounds_per_job=1, on_changes=lambda r, c: None)
    zeroed = labels.select(F.when(F.col("has_line"), F.col("label")).otherwise(F.lit(0)).alias("label"))
    sizes = zeroed.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return _tuple_sizes(spark, sizes, f"{out}/sizes", sort=True)
