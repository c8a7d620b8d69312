"""Strongly connected components, triangles and core numbers against brute force on small random graphs."""

import itertools
import random

import pytest

from tessellate.operators.cohesion import core_numbers, strongly_connected_components, triangle_counts


def _frames(spark, edges, ids):
    return spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(i,) for i in ids], "id long")


def _reachable(edges, ids):
    out = {i: set() for i in ids}
    for a, b in edges:
        out[a].add(b)
    found = {}
    for start in ids:
        seen, todo = {start}, [start]
        while todo:
            new = out[todo.pop()] - seen
            seen |= new
            todo += new
        found[start] = seen
    return found


def _graphs():
    rng = random.Random(9)
    ids = list(range(1, 61))
    yield ids, [(rng.choice(ids), rng.choice(ids)) for _ in range(75)] + [(5, 5), (5, 5)]
    shuffled = rng.sample(ids, len(ids))
    chain = list(itertools.pairwise(shuffled[:40]))  # one way, so all are alone
    yield ids, chain + [(b, a) for a, b in itertools.pairwise(shuffled[45:60])] + list(itertools.pairwise(shuffled[45:60]))
    cycle = shuffled[:12]
    yield ids, list(zip(cycle, cycle[1:] + cycle[:1])) + [(cycle[3], shuffled[20]), (shuffled[21], cycle[5])]


@pytest.mark.parametrize("case", [0, 1, 2])
def test_components_reach_each_other(spark, case):
    ids, edges = list(_graphs())[case]
    reach = _reachable(edges, ids)
    expected = {v: min(u for u in ids if u in reach[v] and v in reach[u]) for v in ids}
    got = {r.id: r.label for r in strongly_connected_components(*_frames(spark, edges, ids)).collect()}
    assert got == expected
    if case == 0:
        turned = strongly_connected_components(*_frames(spark, [(b, a) for a, b in edges], ids))
        assert {r.id: r.label for r in turned.collect()} == expected


def test_components_raise_at_the_round_cap(spark):
    with pytest.raises(RuntimeError, match="within 0 rounds"):
        strongly_connected_components(*_frames(spark, [(1, 2), (2, 3), (3, 1)], [1, 2, 3]), max_rounds=0)


def test_graph_without_links(spark):
    edges, vertices = _frames(spark, [(4, 4)], [4, 7])
    assert sorted(map(tuple, strongly_connected_components(edges, vertices).collect())) == [(4, 4), (7, 7)]
    assert sorted(map(tuple, triangle_counts(edges, vertices).collect())) == [(4, 0, 0, None), (7, 0, 0, None)]


def test_triangles_equal_all_linked_pairs_of_neighbours(spark):
    rng = random.Random(2)
    ids = list(range(30))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(120)] + [(29, i) for i in ids]
    near = {i: {b for a, b in edges if a == i} | {a for a, b in edges if b == i} for i in ids}
    near = {i: n - {i} for i, n in near.items()}
    for r in triangle_counts(*_frames(spark, edges, ids)).collect():
        linked = sum(b in near[a] for a, b in itertools.combinations(near[r.id], 2))
        assert (r.degree, r.n_triangles) == (len(near[r.id]), linked)
        assert r.clustering == pytest.approx(linked / (r.degree * (r.degree - 1) / 2))


def _peeled(edges, ids):
    near = {i: ({b for a, b in edges if a == i} | {a for a, b in edges if b == i}) - {i} for i in ids}
    cores, left, k = {}, set(ids), 0
    while left:
        loose = {i for i in left if len(near[i] & left) <= k}
        cores |= dict.fromkeys(loose, k)
        left -= loose
        k += not loose
    return cores


def test_core_numbers_equal_peeling(spark):
    rng = random.Random(4)
    ids = list(range(80))
    dense = [(a, b) for a, b in itertools.combinations(range(9), 2)]
    edges = dense + [(rng.choice(ids[:60]), rng.choice(ids[:60])) for _ in range(130)] + [(59, i) for i in range(60)]
    edges += list(itertools.pairwise(range(60, 78))) + edges[:20] + [(b, a) for a, b in edges[:20]] + [(79, 79)]
    got = {r.id: r.core for r in core_numbers(*_frames(spark, edges, ids)).collect()}
    assert got == _peeled(edges, ids)
    assert got[79] == 0 and got[0] >= 8
    with pytest.raises(RuntimeError, match="within 2 rounds"):
        core_numbers(*_frames(spark, edges, ids), max_rounds=2)
