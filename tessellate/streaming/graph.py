"""Streaming connected components over adjacency lines as they land.

The state is a versioned vertex table ``id, label``, one version per micro-batch. Each batch
finds the components that hold one of its vertices, links every member of those to its label
(a forest of stars with the same components as all links seen so far) together with the
batch's new links, and runs the batch components job over that graph only. A new link can
therefore merge components and relabel earlier vertices, while untouched components keep their
labels without being iterated over. A replayed batch rebuilds its version from the previous
one, so restarts give the same final labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellate.operators.graph import connected_components, to_edges, undirected_links, vertex_table
from tessellate.session import path_exists, stored
from tessellate.sources.links import parse_adjacency
from tessellate.streaming.common import read_landing, run_to_changelog

LABELS = "labels"


def _version(state: str, batch_id: int) -> str:
    return f"{state}/{LABELS}/batch_id={batch_id}"


def latest_labels(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    """The newest stored version of the labels (older than batch ``before``), or None."""
    spark_state = f"{state}/{LABELS}"
    if not path_exists(spark, spark_state):
        return None
    statuses = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark_state)
    fs = statuses.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(statuses):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and path_exists(spark, f"{status.getPath().toString()}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(_version(state, max(ids)))


def run_components_stream(
    spark: SparkSession, landing: str, schema: StructType, state: str, files_per_trigger: int | None = None
) -> None:
    """Fold every link file landed so far into the stored component labels."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        adjacency = parse_adjacency(batch)
        new_links = undirected_links(to_edges(adjacency))
        new_ids = vertex_table(adjacency).select(F.col("vertex_id").alias("id"))
        previous = latest_labels(spark, state, before=batch_id)
        if previous is not None:
            # Only components holding a vertex of this batch can change. Their members are
            # relabelled over their stars plus the new links; every other label is copied.
            touched = previous.join(new_ids, "id", "left_semi").select("label").distinct()
            affected = previous.join(touched, "label", "left_semi")
            kept = previous.join(touched, "label", "left_anti").select("id", "label")
            stars = affected.where(F.col("id") != F.col("label")).select(
                F.col("id").alias("hi"), F.col("label").alias("lo")
            )
            links = stored(new_links.unionByName(stars).distinct(), "touched-links")  # read several times by the first round
            ids = new_ids.unionByName(affected.select("id")).distinct()
            labels = kept.unionByName(connected_components(links, ids))
        else:
            labels = connected_components(stored(new_links, "new-links"), new_ids.distinct())
        labels.write.mode("overwrite").parquet(_version(state, batch_id))

    stream = read_landing(spark, landing, schema, files_per_trigger)
    run_to_changelog(stream, f"{state}/{LABELS}", output_mode="append", per_batch=merge)
