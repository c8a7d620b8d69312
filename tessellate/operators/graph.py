"""Graph operators over an edge table ``src, dst`` and a vertex table ``id``.

Iterative operators (a general Pregel loop, label propagation, components, hop distances,
PageRank) are driver-side loops of DataFrame steps. Each round's state is checkpointed to the
session's shared checkpoint folder, which cuts the lineage, so plans stay flat across rounds and
a lost executor costs at most one round. Edges are hash-partitioned by ``src`` once and labels by ``id`` with the same
number of partitions, so a round shuffles only its (pre-aggregated) messages.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.session import checkpoint_root


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def static_plans(spark: SparkSession):
    """Run superstep loops with adaptive query execution off, restoring the setting after.

    A superstep chain has a fixed shape: skew is already handled by salting and partial
    aggregation, and the cached edges keep their partitioning. Re-planning every stage of a
    deep chain costs more than it saves there. Deriving filters from conditions is off too: it
    finds none in a chain, and its time grows many times over with every round of the plan.
    """
    keys = ["spark.sql.adaptive.enabled", "spark.sql.constraintPropagation.enabled"]
    previous = {key: spark.conf.get(key, None) for key in keys}
    for key in keys:
        spark.conf.set(key, "false")
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The frame is persisted first, so writing the checkpoint reads the cached rows instead of
    computing them a second time; the cache is released once the checkpoint exists.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One directed edge per listed neighbour: ``src, dst``. No reverse edges, repeats kept."""
    return adjacency.select(
        F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst")
    )


def distinct_links(edges: DataFrame) -> DataFrame:
    """Distinct directed edges without self-loops."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct undirected links as ``hi, lo`` with ``hi > lo``; self-loops dropped."""
    canon = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    )
    return canon.distinct()


def vertex_table(adjacency: DataFrame) -> DataFrame:
    """Every id in the adjacency lines: ``vertex_id, n_lines, has_line``."""
    own = adjacency.select(F.col("vertex_id"), F.lit(1).alias("_line"))
    named = adjacency.select(F.explode("neighbors").alias("vertex_id"), F.lit(0).alias("_line"))
    counted = own.unionByName(named).groupBy("vertex_id").agg(F.sum("_line").cast("long").alias("n_lines"))
    return counted.withColumn("has_line", F.col("n_lines") > 0)


def aggregate_messages(
    edges: DataFrame,
    send: Callable[[], Column],
    merge: Callable[[Column], Column],
    vertices: DataFrame | None = None,
) -> DataFrame:
    """One round of message passing: ``send`` builds a message per edge, ``merge`` combines the
    messages of each destination. With ``vertices`` (``id`` plus attributes), each edge sees its
    source's attributes as ``src_*`` columns. Returns ``id, msg``; silent vertices have no row.
    """
    if vertices is not None:
        attrs = vertices.select(
            F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in vertices.columns if c != "id"]
        )
        edges = edges.join(attrs, "src")
    messages = edges.select(F.col("dst").alias("id"), send().alias("_m"))
    return messages.groupBy("id").agg(merge(F.col("_m")).alias("msg"))


def incoming_min(edges: DataFrame) -> DataFrame:
    """Each vertex's smallest in-neighbour and message count: ``vertex_id, min_src, n_msgs``."""
    return edges.groupBy(F.col("dst").alias("vertex_id")).agg(
        F.min("src").alias("min_src"), F.count(F.lit(1)).alias("n_msgs")
    )


class Links:
    """Edges laid out once for repeated joins on ``src``.

    Edges are hash-partitioned by ``src`` and cached. When a source has more than ``max_edges_per_key``
    out-edges, its edges are spread over ``fan`` salted partitions and its state row is replicated
    ``fan`` times per round, so no single task receives a hot vertex's whole edge list. The salt
    is used only when the measured degrees need it.
    """

    def __init__(self, edges: DataFrame, max_edges_per_key: int = 1 << 20):
        spark = edges.sparkSession
        self.n = _partitions(spark)
        pairs = edges.select("src", "dst")
        degree = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
        fan = F.least(F.lit(self.n), F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(max_edges_per_key))))
        self.fan = degree.select(F.col("src").alias("id"), fan.cast("int").alias("fan")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self.salted = (self.fan.select(F.max("fan")).first()[0] or 1) > 1
        if self.salted:
            spread = pairs.join(self.fan.withColumnRenamed("id", "src"), "src").select(
                F.col("src").alias("_from"), "dst", F.pmod(F.xxhash64("dst"), F.col("fan")).cast("int").alias("_salt")
            )
            table = spread.repartition(self.n, "_from", "_salt").sortWithinPartitions("_from", "_salt")
        else:
            table = pairs.withColumnRenamed("src", "_from").repartition(self.n, "_from").sortWithinPartitions("_from")
        # Cached, not checkpointed: the edges are read every round, and a lost block is rebuilt
        # from the short lineage of the scan. They are sorted once here instead of in every round.
        self.table = table.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drop the cached edges and fan-outs once the rounds that read them are stored."""
        self.table.unpersist()
        self.fan.unpersist()

    def with_fan(self, state: DataFrame) -> DataFrame:
        """Add each vertex's fan-out (1 for vertices without out-edges) to ``state``."""
        return state.join(self.fan, "id", "left").withColumn("fan", F.coalesce("fan", F.lit(1)))


def outgoing(state: DataFrame, links: Links, message: Column, carry: list[str]) -> DataFrame:
    """The rows that one round shuffles: ``id, _msg, fan, *carry``.

    A vertex whose ``message`` is null meets none of its edges and yields a single row, its own
    state. Any other vertex yields a message per out-edge as well. So the rows of a round fall to
    the number of vertices as they settle.
    """
    types = {f.name: f.dataType for f in state.schema.fields}
    keep = ["fan", *carry]
    meets = (F.col("src") == F.col("_from")) & F.col("_msg").isNotNull()
    if links.salted:
        salt = [F.explode(F.sequence(F.lit(0), F.col("fan") - 1)).alias("salt")]
        meets = meets & (F.col("salt") == F.col("_salt"))
    else:
        salt = []
    sender = state.select(F.col("id").alias("src"), *salt, *keep, message.alias("_msg"))
    joined = sender.join(links.table, meets, "left")
    msg_type = sender.schema["_msg"].dataType
    own = F.struct(
        F.col("src").alias("id"), F.lit(None).cast(msg_type).alias("_msg"), *[F.col(c) for c in keep]
    )
    sent = F.struct(
        F.col("dst").alias("id"), F.col("_msg"), *[F.lit(None).cast(types[c]).alias(c) for c in keep]
    )
    return joined.select(F.explode(F.array(own, sent)).alias("_r")).select("_r.*").where(F.col("id").isNotNull())


def superstep(state: DataFrame, links: Links, message: Column, merge: str, carry: list[str]) -> DataFrame:
    """One round of message passing that reads ``state`` once.

    ``state`` has ``id``, ``fan`` and the ``carry`` columns; ``message`` is computed per vertex
    (null sends nothing) and delivered along every out-edge. Each vertex also emits a row for
    itself carrying its own columns, so one grouped aggregate yields the next state:
    ``id, msg, fan, *carry`` with ``msg`` the ``min``, ``max`` or ``sum`` of what arrived (null if
    nothing).
    Both the self rows and the messages are partially aggregated before the shuffle.
    """
    combine = {"min": F.min, "max": F.max, "sum": F.sum}[merge]
    rows = outgoing(state, links, message, carry)
    return rows.groupBy("id").agg(combine("_msg").alias("msg"), *[F.max(c).alias(c) for c in ["fan", *carry]])


def _min_rounds(
    links: Links,
    state: DataFrame,
    offer: Callable[[Column], Column],
    max_rounds: int | None,
    rounds_per_job: int,
    on_job: Callable[[int, DataFrame, int], bool] | None = None,
) -> DataFrame:
    """Run rounds of ``value = min(value, offers)`` where a vertex whose value changed in the
    previous round offers ``offer(value)`` to its out-neighbours.

    ``state`` has ``id, fan, value, changed`` and any other columns, which are carried along.
    Rounds are chained ``rounds_per_job`` at a time into one plan and then stored. ``mask`` bit
    ``j`` records a change in round ``j`` of the current job. ``on_job(first_round, state, k)``
    sees the state after ``k`` rounds and returns True to stop; without it, or with
    ``max_rounds=None``, the loop also stops once a round changes nothing.
    """
    with static_plans(state.sparkSession):
        return _run_min_rounds(links, state, offer, max_rounds, rounds_per_job, on_job)


def _run_min_rounds(links, state, offer, max_rounds, rounds_per_job, on_job) -> DataFrame:
    carry = [c for c in state.columns if c not in ("id", "fan", "changed", "mask")]
    done = 0
    state = state.withColumn("mask", F.lit(0).cast("long"))
    while max_rounds is None or done < max_rounds:
        k = rounds_per_job if max_rounds is None else min(rounds_per_job, max_rounds - done)
        current = state.withColumn("mask", F.lit(0).cast("long"))
        for j in range(k):
            step = superstep(
                current, links, F.when(F.col("changed"), offer(F.col("value"))), "min", [*carry, "mask"]
            )
            better = F.col("msg").isNotNull() & (F.col("value").isNull() | (F.col("msg") < F.col("value")))
            current = step.select(
                "id", "fan",
                *[F.when(better, F.col("msg")).otherwise(F.col("value")).alias("value") if c == "value" else F.col(c)
                  for c in carry],
                better.alias("changed"),
                F.col("mask").bitwiseOR(F.shiftleft(better.cast("long"), j)).alias("mask"),
            )
        state = _stored(current)
        first = done + 1
        done += k
        if on_job is not None and on_job(first, state, k):
            break
        if on_job is None and (max_rounds is None) and state.where("changed").isEmpty():
            break
    return state


def change_counts(state: DataFrame, k: int) -> list[int]:
    """Vertices changed in each of the ``k`` rounds recorded in ``mask``."""
    sums = [F.sum(F.shiftright("mask", j).bitwiseAND(F.lit(1))).alias(f"r{j}") for j in range(k)]
    row = state.agg(*sums).first()
    return [int(row[f"r{j}"] or 0) for j in range(k)]


def propagate_min_label(
    edges: DataFrame,
    vertices: DataFrame,
    max_rounds: int | None = 5,
    rounds_per_job: int = 5,
    on_round: Callable[[int, DataFrame], None] | None = None,
    on_changes: Callable[[int, list[int]], None] | None = None,
    max_edges_per_key: int = 1 << 20,
) -> DataFrame:
    """Directed minimum-label propagation.

    ``vertices`` has ``id`` and ``has_line``. Before round 1 a vertex with a line holds its own id
    and any other vertex holds nothing; in each round every vertex takes the minimum of its label
    and its in-neighbours' labels from the previous round. After ``r`` rounds a vertex holds the
    smallest id with a line that reaches it in at most ``r`` hops. Only vertices whose label
    changed in the previous round send, which gives the same labels as sending from all, and
    stopping once a round changes nothing leaves the labels as they are.

    ``max_rounds=None`` runs to the fixed point. ``on_round(r, state)`` sees each round's stored
    state (rounds then run one per job); ``on_changes(first_round, counts)`` gets the number of
    changed vertices per round. Returns ``id, label, has_line``.
    """
    links = Links(edges, max_edges_per_key)
    start = links.with_fan(
        vertices.select(
            "id", F.when(F.col("has_line"), F.col("id")).alias("value"), "has_line",
            F.col("has_line").alias("changed"),
        )
    )
    per_job = 1 if on_round is not None else rounds_per_job

    def observe(first: int, state: DataFrame, k: int) -> bool:
        if on_round is not None:
            on_round(first, state.select("id", F.col("value").alias("label"), "has_line", "changed"))
        if on_changes is not None or max_rounds is None:
            counts = change_counts(state, k)
            if on_changes is not None:
                on_changes(first, counts)
            return counts[-1] == 0
        return False

    observing = on_round is not None or on_changes is not None or max_rounds is None
    try:
        final = _min_rounds(links, start, lambda v: v, max_rounds, per_job, observe if observing else None)
    finally:
        links.release()
    return final.select("id", F.col("value").alias("label"), "has_line")


def pregel(
    edges: DataFrame,
    vertices: DataFrame,
    initial_msg: object,
    update: Callable[[Column, Column], Column],
    send: Callable[[Column], Column],
    merge: str = "min",
    max_rounds: int | None = None,
    rounds_per_job: int = 5,
    max_edges_per_key: int = 1 << 20,
) -> DataFrame:
    """Vertex-centric iteration in the Pregel style over ``edges`` (``src, dst``).

    ``vertices`` has ``id`` and ``attr``. Every vertex first takes ``update(attr, initial_msg)``.
    In each round, a vertex whose ``attr`` changed in the previous round (every vertex in the
    first round) sends ``send(attr)`` along all its out-edges; a null message sends nothing. The
    messages reaching a vertex are combined with ``merge`` (``min``, ``max`` or ``sum``) and the
    vertex takes ``update(attr, merged)``; a vertex without messages keeps its ``attr``. A vertex
    whose ``attr`` is unchanged stays quiet, so the loop ends once a round changes nothing, or
    after ``max_rounds`` rounds. ``update`` and ``send`` are Column expressions, so every round
    runs inside Spark's generated code. ``attr`` must be an orderable type. A ``dst`` missing
    from ``vertices`` joins the state with a null ``attr`` when its first message arrives.
    Returns ``id, attr``.

    Rounds are chained ``rounds_per_job`` at a time into one plan before the state is stored
    in the checkpoint folder; rounds after the last change are no-ops, so chaining does not
    change the result.
    """
    links = Links(edges, max_edges_per_key)
    initial = initial_msg if isinstance(initial_msg, Column) else F.lit(initial_msg)
    state = links.with_fan(vertices.select("id", update(F.col("attr"), initial).alias("attr"))).withColumn(
        "changed", F.lit(True)
    )
    done = 0
    try:
        with static_plans(edges.sparkSession):
            while max_rounds is None or done < max_rounds:
                k = rounds_per_job if max_rounds is None else min(rounds_per_job, max_rounds - done)
                current = state
                for _ in range(k):
                    step = superstep(current, links, F.when(F.col("changed"), send(F.col("attr"))), merge, ["attr"])
                    received = F.col("msg").isNotNull()
                    new = F.when(received, update(F.col("attr"), F.col("msg"))).otherwise(F.col("attr"))
                    current = step.select(
                        "id", "fan", new.alias("attr"), (received & ~new.eqNullSafe(F.col("attr"))).alias("changed")
                    )
                state = _stored(current)
                done += k
                if state.where("changed").isEmpty():
                    break
    finally:
        links.release()
    return state.select("id", "attr")


def _is_star_forest(links: DataFrame) -> bool:
    """True when every ``hi`` has exactly one ``lo`` and no ``lo`` is itself a ``hi``: then each
    component is a star centred on its smallest id."""
    ends = links.select(F.col("hi").alias("v"), F.lit(1).alias("h"), F.lit(0).alias("l")).unionByName(
        links.select(F.col("lo").alias("v"), F.lit(0).alias("h"), F.lit(1).alias("l"))
    )
    per_vertex = ends.groupBy("v").agg(F.sum("h").alias("h"), F.max("l").alias("l"))
    return per_vertex.where((F.col("h") > 1) | ((F.col("h") == 1) & (F.col("l") == 1))).isEmpty()


def _lowered(links: DataFrame, smallest: DataFrame, n: int) -> DataFrame:
    """``links`` with each ``lo`` replaced by its smallest neighbour ``m`` from ``smallest``
    (``hi, m``), where it has one.

    As components contract, most links may share one ``lo``. Fewer than ``n`` ids can each hold
    over an ``n``-th of all links, so those are broadcast with their ``m``, and their links are
    dealt by ``hi`` instead of meeting in one task.
    """
    heavy = links.groupBy("lo").agg(F.count(F.lit(1)).alias("_links")).where(F.col("_links") * n > links.count())
    heavy = heavy.join(smallest, F.col("lo") == smallest["hi"], "left").select(
        F.col("lo").alias("_heavy"), F.col("m").alias("_heavy_m")
    )
    smallest = smallest.select(F.col("hi").alias("_key"), "m")
    marked = links.join(F.broadcast(heavy), F.col("lo") == F.col("_heavy"), "left")
    is_heavy = F.col("_heavy").isNotNull()
    dealt = marked.withColumn("_key", F.when(is_heavy, F.col("hi")).otherwise(F.col("lo"))).join(smallest, "_key", "left")
    return dealt.select("hi", F.coalesce(F.when(is_heavy, F.col("_heavy_m")).otherwise(F.col("m")), "lo").alias("lo"))


def connected_components(links: DataFrame, vertices: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each vertex with the smallest id of its connected component: ``id, label``.

    ``links`` are undirected edges as ``hi, lo`` (``hi > lo``); ``vertices`` has ``id``. This is
    the alternating large-star / small-star contraction of Kiveris et al. (SoCC 2014), which needs
    O(log² n) rounds whatever the diameter. It stops when the links form a forest of stars, each
    centred on its component's smallest id. Reaching ``max_rounds`` raises instead of returning
    partial labels.
    """
    spark = links.sparkSession
    n = _partitions(spark)

    def by_hi(df: DataFrame) -> DataFrame:
        # Deduplicating after partitioning on ``hi`` leaves the links partitioned by ``hi``, so
        # the per-``hi`` minimum and the join on ``hi`` that follow need no further shuffle.
        return df.repartition(n, "hi").dropDuplicates()

    current = by_hi(links.select("hi", "lo"))
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")
        # Large star: every larger neighbour of u links to the smallest of u and its neighbours.
        smallest = current.groupBy("hi").agg(F.min("lo").alias("m"))
        large = by_hi(_lowered(current, smallest, n))
        # Small star: u and its smaller neighbours link to the smallest of them. The minimum is a
        # window over the ``hi`` partitions; the row holding it links ``hi`` itself, once.
        pointed = large.withColumn("m", F.min("lo").over(Window.partitionBy("hi")))
        small = by_hi(
            pointed.select(
                F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                F.col("m").alias("lo"),
            )
        )
        current = _stored(small)
        rounds += 1
        if _is_star_forest(current):
            break
    star = current.select(F.col("hi").alias("id"), F.col("lo").alias("label"))
    return vertices.select("id").join(star, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )


def hop_distances(
    links: DataFrame, source: int, vertices: DataFrame, rounds_per_job: int = 8, max_edges_per_key: int = 1 << 20
) -> DataFrame:
    """Fewest undirected hops from ``source`` to every vertex it reaches: ``id, hops``.

    Breadth-first frontier expansion until a round reaches nothing new. Neighbours of the vertices
    reached last lie at most one hop nearer or farther, so each job of ``rounds_per_job`` rounds
    starts from the last two distances only, and the rows of a round grow with its frontier.
    """
    both = links.select(F.col("hi").alias("src"), F.col("lo").alias("dst")).unionByName(
        links.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    )
    adjacency = Links(both, max_edges_per_key)
    start = vertices.where(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("value"), F.lit(True).alias("changed"))
    found, hops = [], 0
    try:
        with static_plans(links.sparkSession):
            state = _stored(adjacency.with_fan(start.distinct()))  # rounds are planned without the work before them
            while True:
                for _ in range(rounds_per_job):
                    step = superstep(state, adjacency, F.when(F.col("changed"), F.col("value") + 1), "min", ["value"])
                    state = step.select(
                        "id", F.coalesce("fan", F.lit(1)).alias("fan"),
                        F.coalesce("value", "msg").alias("value"), F.col("value").isNull().alias("changed"),
                    )
                    if adjacency.salted:
                        state = adjacency.with_fan(state.drop("fan"))
                state = _stored(state)
                found.append(state.where(F.col("value") > hops) if hops else state)
                hops += rounds_per_job
                if state.where("changed").isEmpty():
                    break
                state = state.where(F.col("value") >= hops - 1)
    finally:
        adjacency.release()
    return reduce(DataFrame.unionByName, found).select("id", F.col("value").alias("hops"))


def pagerank(
    links: DataFrame,
    vertices: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    max_iter: int = 1000,
    iters_per_job: int = 20,
    max_edges_per_key: int = 1 << 20,
) -> DataFrame:
    """PageRank over distinct directed links (``src, dst``), dangling rank spread evenly.

    The ranks are the fixed point of ``rank(v) = (1 - d) / N + d × (Σ rank(u) / out(u) + D / N)``
    over in-neighbours ``u``, with ``D`` the total rank of vertices without out-links. Because the
    dangling rank is spread like the teleport term, they equal ``x / Σx`` for the fixed point
    of ``x(v) = (1 - d) / N + d × Σ x(u) / out(u)`` (a linear system without the global ``D``).
    That iteration reads the state once per round, so ``iters_per_job`` rounds run as one plan.
    It stops once the largest relative change of a round is below ``tol``; the remaining error
    is then about ``tol × d / (1 - d)``. Reaching ``max_iter`` raises. Returns ``id, rank``.
    """
    graph = Links(links, max_edges_per_key)
    out_deg = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    state = graph.with_fan(
        vertices.select("id").join(out_deg, "id", "left").select("id", F.coalesce("out", F.lit(0)).alias("out"))
    )
    start = state.persist(StorageLevel.MEMORY_AND_DISK)
    n = start.count()
    if n == 0:
        return start.select("id", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    state = start.select("id", "fan", "out", F.lit(base).alias("x"), F.lit(base).alias("prev"))
    try:
        with static_plans(links.sparkSession):
            state = _power_rounds(state, graph, base, damping, tol, max_iter, iters_per_job)
    finally:
        start.unpersist()
        graph.release()
    total = state.select(F.sum("x")).scalar()
    return state.select("id", (F.col("x") / total).alias("rank"))


def _power_rounds(state, graph, base, damping, tol, max_iter, iters_per_job) -> DataFrame:
    done = 0
    while done < max_iter:
        current = state
        for _ in range(min(iters_per_job, max_iter - done)):
            step = superstep(
                current, graph, F.when(F.col("out") > 0, F.col("x") / F.col("out")), "sum", ["out", "x"]
            )
            current = step.select(
                "id", "fan", "out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("msg"), F.lit(0.0))).alias("x"),
                F.col("x").alias("prev"),
            )
            done += 1
        state = _stored(current)
        worst = state.select(F.max(F.abs(F.col("x") - F.col("prev")) / F.col("x"))).first()[0]
        if worst is not None and worst < tol:
            return state
    raise RuntimeError(f"ranks did not settle within {max_iter} rounds")
