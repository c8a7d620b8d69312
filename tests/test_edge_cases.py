"""Small hand-made inputs for the parsing rules and the exact arithmetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessellate.operators import graph as g
from tessellate.operators import matrix as mx
from tessellate.operators import ratings as ops
from tessellate.sources import cells as cell_src
from tessellate.sources import links as link_src
from tessellate.sources import ratings as dump


def _lines(spark, values, src_file="f.txt"):
    rows = [(i + 1, src_file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, src_file string, line_no long, value string")


def test_floor_and_truncate_of_negative_means(spark):
    ratings = dump.parse_permissive(_lines(spark, ["1,-1", "1,-2", "1,-2", "2,3.5", "2,4.0"]))
    floor = {r.user_id: r.bucket for r in ops.user_average(ratings).collect()}
    trunc = {r.user_id: r.bucket for r in ops.user_average(ratings, "truncate").collect()}
    assert floor == {1: -17, 2: 37}
    assert trunc == {1: -16, 2: 37}


def test_five_thirds_lands_in_sixteen(spark):
    ratings = dump.parse_permissive(_lines(spark, ["7,1", "7,2", "7,2"]))
    assert ops.user_average(ratings).collect()[0].bucket == 16


def test_permissive_read_trims_and_skips(spark):
    values = ["7:", "1,4,2022-01-01 10:00", "", "x,3", "2,", "﻿ 3 , 5 ,d\r", "4,four,d", "5;3;d"]
    got = sorted((r.user_id, r.rating) for r in dump.parse_permissive(_lines(spark, values)).collect())
    assert got == [(1, 4.0), (3, 5.0)]


def test_strict_read_fails_naming_the_line(spark):
    lines = _lines(spark, ["7:", "1,4,2022-01-01", "x,3"])
    with pytest.raises(PySparkException, match="line 3"):
        dump.parse_strict(lines).collect()
    assert dump.parse_strict(_lines(spark, ["7:", "1, 4 ,d"])).collect()[0].rating == 4.0


def test_items_come_from_the_nearest_header_even_across_chunks(spark):
    values = ["10:", "1,3", "2,4", "11:", "3,5", "4,1", "5,2", "12 :", "6,3"]
    lines = _lines(spark, values).unionByName(_lines(spark, ["1,5", "20:", "2,2"], "g.txt"))
    for chunk in (1, 2, 3, 1 << 16):
        got = {(r.src_file, r.line_no): r.item_id for r in dump.valid_ratings(lines, chunk_lines=chunk).collect()}
        assert got == {
            ("f.txt", 2): 10, ("f.txt", 3): 10, ("f.txt", 5): 11, ("f.txt", 6): 11, ("f.txt", 7): 11,
            ("f.txt", 9): 11, ("g.txt", 1): None, ("g.txt", 3): 20,
        }


def test_classification_reasons_and_dates(spark):
    values = ["1,3,2019-02-30", "1,6,2019-03-02", "1,3,2019-03-02,promo", " ", "1,3,2099-12-31 10:15", "#N/A"]
    rows = {r.line_no: r for r in dump.classify_dump(_lines(spark, values)).collect()}
    assert [rows[k].kind for k in range(1, 7)] == ["valid", "range", "parse", "blank", "valid", "parse"]
    assert rows[1].rated_on is None and str(rows[5].rated_on) == "2099-12-31"


def test_adjacency_trailing_comma_and_lone_id(spark):
    lines = spark.createDataFrame(
        [(1, "5,6,"), (2, "7"), (3, "8, 9 ,\r"), (4, "n/a,1"), (5, ""), (6, "5,6,,")], "line_id long, value string"
    )
    got = {r.line_id: (r.vertex_id, r.neighbors) for r in link_src.parse_adjacency(lines).collect()}
    assert got == {1: (5, [6]), 2: (7, []), 3: (8, [9])}


def test_strict_adjacency_fails_on_blank(spark):
    lines = spark.createDataFrame([(1, "1,2"), (2, "")], "line_id long, value string")
    with pytest.raises(PySparkException, match="line 2"):
        link_src.parse_adjacency_strict(lines).collect()


def _graph(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    adjacency = link_src.parse_adjacency(df)
    vertices = g.vertex_table(adjacency).select(F.col("vertex_id").alias("id"), "has_line")
    return g.to_edges(adjacency), vertices


def test_min_label_directed_and_dangling(spark):
    edges, vertices = _graph(spark, ["5,2", "7,9", "2,1"])
    labels = {r.id: r.label for r in g.propagate_min_label(edges, vertices).collect()}
    assert labels == {5: 5, 2: 2, 7: 7, 9: 7, 1: 2}


def test_path_needs_more_than_five_rounds(spark):
    chain = ["0,1"] + [f"{k},{k - 1},{k + 1}" for k in range(1, 7)] + ["7,6"]
    edges, vertices = _graph(spark, chain)
    five = g.propagate_min_label(edges, vertices)
    sizes = sorted((r.label, r.size) for r in five.groupBy("label").agg(F.count("*").alias("size")).collect())
    assert sizes == [(0, 6), (1, 1), (2, 1)]
    comps = g.connected_components(g.undirected_links(edges), vertices)
    assert {r.label for r in comps.collect()} == {0}


def test_components_match_union_find(spark):
    import random

    rnd = random.Random(7)
    lines = []
    for v in range(300):
        nbrs = [rnd.randrange(300) for _ in range(rnd.choice([0, 0, 1, 1, 2]))]
        lines.append(",".join(str(x) for x in [v, *nbrs]))
    edges, vertices = _graph(spark, lines)
    parent = list(range(300))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for line in lines:
        ids = [int(x) for x in line.split(",")]
        for n in ids[1:]:
            a, b = find(ids[0]), find(n)
            parent[max(a, b)] = min(a, b)
    expected = {v: min(u for u in range(300) if find(u) == find(v)) for v in range(300)}
    got = {r.id: r.label for r in g.connected_components(g.undirected_links(edges), vertices).collect()}
    assert got == expected


def test_components_raise_at_the_round_cap(spark):
    edges, vertices = _graph(spark, [f"{k},{k + 1}" for k in range(40)])
    with pytest.raises(RuntimeError, match="did not converge"):
        g.connected_components(g.undirected_links(edges), vertices, max_rounds=1)


def test_hops_match_breadth_first_search(spark):
    lines = ["0,1", "1,2", "2,3", "3,0", "4,5", "2,6", "6,7"]
    edges, vertices = _graph(spark, lines)
    got = {r.id: r.hops for r in g.hop_distances(g.undirected_links(edges), 0, vertices).collect()}
    assert got == {0: 0, 1: 1, 3: 1, 2: 2, 6: 3, 7: 4}


def test_pagerank_matches_power_iteration(spark):
    import numpy as np

    lines = ["0,1,2", "1,2", "2,0", "3,2", "4"]
    edges, vertices = _graph(spark, lines)
    got = {r.id: r.rank for r in g.pagerank(g.distinct_links(edges), vertices).collect()}
    n, d = 5, 0.85
    out = {0: [1, 2], 1: [2], 2: [0], 3: [2], 4: []}
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = sum(r[v] for v in range(n) if not out[v])
        nxt = np.full(n, (1 - d) / n + d * dangling / n)
        for u, vs in out.items():
            for v in vs:
                nxt[v] += d * r[u] / len(vs)
        r = nxt
    for v in range(n):
        assert got[v] == pytest.approx(r[v], rel=1e-5)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "line_id long, matrix string, value string")


def test_cell_rules_and_latest_line_wins(spark):
    rows = [(1, "M", "0,0,1"), (2, "M", "0,0,2"), (3, "M", "-1,0,1"), (4, "M", "1.0,0,1"), (5, "M", "2,3,7.5e1,"),
            (6, "M", "2,4,NaN"), (7, "M", "2,5,"), (8, "M", " 3 , 4 , 5 \r")]
    cells = cell_src.parse_cells(_cells(spark, rows))
    assert {r.line_id for r in cells.collect()} == {1, 2, 5, 8}
    resolved = {(r.i, r.j): r.v for r in mx.resolve_repeats(cells).collect()}
    assert resolved == {(0, 0): 2.0, (2, 3): 75.0, (3, 4): 5.0}


def test_blocks_outer_inner_and_roundtrip(spark):
    m = spark.createDataFrame([(0, 0, 1.0), (100, 0, 2.0), (99, 99, 3.0)], "i long, j long, v double")
    n = spark.createDataFrame([(0, 1, 5.0)], "i long, j long, v double")
    outer = {(r.i, r.j): r.v for r in mx.matrix_add(m, n).collect()}
    inner = {(r.i, r.j): r.v for r in mx.matrix_add(m, n, "inner").collect()}
    assert outer == {(0, 0): 1.0, (100, 0): 2.0, (99, 99): 3.0, (0, 1): 5.0}
    assert inner == {(0, 0): 1.0, (0, 1): 5.0, (99, 99): 3.0}
    blocks = {(r.block_i, r.block_j): r.data for r in mx.to_blocks(m).collect()}
    assert set(blocks) == {(0, 0), (1, 0)}
    assert len(blocks[(0, 0)]) == 10000 and blocks[(0, 0)][0] == 1.0 and blocks[(0, 0)][9999] == 3.0
    assert sum(blocks[(0, 0)]) == 4.0 and blocks[(1, 0)][0] == 2.0
    back = {(r.i, r.j): r.v for r in mx.from_blocks(mx.to_blocks(m)).collect()}
    assert back == {(0, 0): 1.0, (100, 0): 2.0, (99, 99): 3.0}
    added = {(r.block_i, r.block_j): r.data for r in mx.block_add(mx.to_blocks(m), mx.to_blocks(n)).collect()}
    assert added[(0, 0)][1] == 5.0 and added[(1, 0)][0] == 2.0


def test_strict_cells_fail_on_repeat(spark):
    rows = [(1, "M", "0,0,1"), (2, "M", "0,0,2")]
    with pytest.raises(PySparkException, match="repeated"):
        cell_src.parse_cells_strict(_cells(spark, rows)).collect()


def test_random_matrix_is_complete_bounded_and_repeatable(spark):
    first = mx.random_matrix(spark, 7, 5, seed=11)
    rows = first.collect()
    assert sorted((r.i, r.j) for r in rows) == [(i, j) for i in range(7) for j in range(5)]
    assert all(0 <= r.v < 100 and round(r.v, 3) == r.v for r in rows)
    again = {(r.i, r.j): r.v for r in mx.random_matrix(spark, 7, 5, seed=11).repartition(3).collect()}
    assert again == {(r.i, r.j): r.v for r in rows}
    lines = [r.value for r in mx.coordinate_lines(first).collect()]
    parsed = cell_src.parse_cells(
        spark.createDataFrame([(k, "M", v) for k, v in enumerate(lines)], "line_id long, matrix string, value string")
    )
    assert parsed.count() == 35


def _random_lines(seed, n):
    import random

    rnd = random.Random(seed)
    return [",".join(str(x) for x in [v, *(rnd.randrange(n) for _ in range(rnd.choice([0, 1, 1, 2, 3])))])
            for v in range(n)]


def test_pregel_min_label_matches_propagation(spark):
    edges, vertices = _graph(spark, _random_lines(11, 200))
    start = vertices.select("id", F.when(F.col("has_line"), F.col("id")).alias("attr"))
    for rounds in (5, None):
        got = g.pregel(edges, start, None, lambda a, m: F.least(a, m), lambda a: a, "min", max_rounds=rounds)
        want = g.propagate_min_label(edges, vertices, max_rounds=rounds)
        assert {r.id: r.attr for r in got.collect()} == {r.id: r.label for r in want.collect()}


def test_pregel_max_label_stops_on_a_cycle(spark):
    edges, vertices = _graph(spark, ["1,2", "2,3", "3,1", "4,3", "5"])
    start = vertices.select("id", F.col("id").alias("attr"))
    got = g.pregel(edges, start, None, lambda a, m: F.greatest(a, m), lambda a: a, "max", rounds_per_job=1)
    assert {r.id: r.attr for r in got.collect()} == {1: 4, 2: 4, 3: 4, 4: 4, 5: 5}


def test_pregel_sum_gives_in_degrees(spark):
    edges, vertices = _graph(spark, ["1,2,3", "2,3", "3,3", "4"])
    start = vertices.select("id", F.lit(None).cast("long").alias("attr"))
    got = g.pregel(edges, start, 0, lambda a, m: m, lambda a: F.lit(1).cast("long"), "sum", max_rounds=1)
    assert {r.id: r.attr for r in got.collect()} == {1: 0, 2: 1, 3: 3, 4: 0}


def test_pregel_hops_match_frontier_expansion(spark):
    edges, vertices = _graph(spark, _random_lines(5, 150))
    links = g.undirected_links(edges)
    both = links.select(F.col("hi").alias("src"), F.col("lo").alias("dst")).unionByName(
        links.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    )
    start = vertices.select("id", F.when(F.col("id") == 0, F.lit(0)).alias("attr"))
    got = g.pregel(both, start, None, lambda a, m: F.least(a, m), lambda a: a + 1, "min")
    want = g.hop_distances(links, 0, vertices)
    assert {r.id: r.attr for r in got.where(F.col("attr").isNotNull()).collect()} == {
        r.id: r.hops for r in want.collect()
    }


def test_pair_blocks_match_cell_sums_then_tiling(spark):
    rows = [("M", 0, 0, 1.0), ("N", 0, 0, 2.5), ("M", 150, 20, 4.0), ("N", 5, 250, 0.0), ("N", 99, 99, -1.0),
            ("K", 0, 1, 9.0), ("M", 120, 130, 3.0), ("N", 199, 101, 6.0)]
    cells = spark.createDataFrame(rows, "matrix string, i long, j long, v double")

    def dense(blocks):
        return {(r.block_i, r.block_j): list(r.data) for r in blocks.collect()}

    for how in ("outer", "inner"):
        got = dense(mx.add_pair_blocks(cells, how=how))
        assert got == dense(mx.to_blocks(mx.add_pair(cells, how=how)))
        keys = {(0, 0), (1, 0), (0, 2), (1, 1)} if how == "outer" else {(0, 0), (1, 1)}
        assert set(got) == keys
    inner = dense(mx.add_pair_blocks(cells, how="inner"))
    assert inner[(0, 0)][0] == 3.5 and inner[(0, 0)][1] == 0.0 and inner[(0, 0)][9999] == -1.0
    assert inner[(1, 1)][20 * 100 + 30] == 3.0 and inner[(1, 1)][99 * 100 + 1] == 6.0


def test_block_sum_counts_matrices_and_adds_every_one(spark):
    rows = [("A", 0, 0, 1.0), ("B", 0, 0, 2.0), ("C", 0, 0, 4.0), ("A", 0, 5, 1.5), ("B", 250, 0, 3.0),
            ("C", 250, 1, 0.0), ("A", 199, 199, 7.0), ("C", 100, 100, -2.0)]
    cells = spark.createDataFrame(rows, "matrix string, i long, j long, v double")
    got = {(r.block_i, r.block_j): (r.n_matrices, list(r.data)) for r in mx.block_sum(cells).collect()}
    want = {}
    for name, i, j, v in rows:
        n, data, seen = want.setdefault((i // 100, j // 100), (0, [0.0] * 10000, set()))
        data[(i % 100) * 100 + j % 100] += v
        seen.add(name)
        want[(i // 100, j // 100)] = (len(seen), data, seen)
    assert got == {k: (n, data) for k, (n, data, _) in want.items()}


def test_pregel_on_salted_hot_sources_matches_plain_layout(spark):
    # Vertex 0 lists every other vertex, so a tiny per-key edge limit salts it.
    lines = _random_lines(3, 120)
    lines[0] = ",".join(str(v) for v in range(120))
    edges, vertices = _graph(spark, lines)
    start = vertices.select("id", (F.col("id") * 7 % 11).alias("attr"))
    runs = [
        g.pregel(edges, start, None, lambda a, m: F.greatest(a, m), lambda a: a, "max", max_edges_per_key=limit)
        for limit in (1 << 20, 4)
    ]
    plain, salted = ({r.id: r.attr for r in run.collect()} for run in runs)
    assert salted == plain and plain[5] == 10
