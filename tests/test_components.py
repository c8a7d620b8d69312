"""Connected components where most links share one end."""

from pyspark.sql import functions as F

from tessellate.operators import graph
from tessellate.operators.graph import Links, _lowered, connected_components, hop_distances, outgoing


def _links(spark, size):
    star = spark.range(10, size).select(F.col("id").alias("hi"), F.lit(5).cast("long").alias("lo"))
    others = [(5, 3), (3, 2), (size + 1, size), (size + 2, size + 1)]
    return star.unionByName(spark.createDataFrame(others, "hi long, lo long"))


def test_links_of_a_hub_are_spread_over_the_tasks(spark):
    links = _links(spark, 40_000)
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lowered = _lowered(links, smallest, 8).withColumn("task", F.spark_partition_id())
        sizes = [r.n for r in lowered.groupBy("task").agg(F.count("lo").alias("n"), F.min("lo")).collect()]
        assert {r.lo for r in lowered.where("hi between 10 and 39999").select("lo").distinct().collect()} == {3}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_hub_component_gets_its_smallest_id(spark):
    links = _links(spark, 40_000)
    ids = links.select(F.col("hi").alias("id")).union(links.select("lo")).distinct()
    labels = connected_components(links, ids).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in labels} == {2: 39_993, 40_000: 3}


def test_settled_vertices_meet_no_edges(spark):
    edges = spark.createDataFrame([(v, w) for v in (1, 2, 3) for w in range(10, 20)], "src long, dst long")
    state = spark.createDataFrame([(1, True), (2, False), (3, False), (10, False)], "id long, changed boolean")
    for limit in (1 << 20, 4):
        links = Links(edges, limit)
        asked = links.with_fan(state)
        rows = outgoing(asked, links, F.when(F.col("changed"), F.col("id")), ["changed"]).collect()
        links.release()
        assert sorted(r.id for r in rows if r._msg is not None) == list(range(10, 20))
        assert {r.id for r in rows if r._msg is None} == {1, 2, 3, 10}
        quiet = [r.id for r in rows if r._msg is None and r.id != 1]
        assert len(quiet) == (3 if limit > 10 else 7)


def test_hops_carry_on_only_the_last_two_distances(spark, monkeypatch):
    sizes = []
    stored = graph._stored
    monkeypatch.setattr(graph, "_stored", lambda df: (kept := stored(df), sizes.append(kept.count()))[0])
    links = spark.createDataFrame([(v + 1, v) for v in range(12)] + [(9, 2), (30, 29)], "hi long, lo long")
    ids = spark.createDataFrame([(v,) for v in [*range(13), 29, 30]], "id long")
    for limit in (1 << 20, 1):
        got = {r.id: r.hops for r in hop_distances(links, 0, ids, 2, limit).collect()}
        assert got == {0: 0, 1: 1, 2: 2, 3: 3, 9: 3, 4: 4, 8: 4, 10: 4, 5: 5, 7: 5, 11: 5, 6: 6, 12: 6}
    assert max(sizes) == 10
