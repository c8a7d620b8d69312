"""Shared pieces of the streaming jobs: landing-folder sources and replay-safe changelog sinks.

A stream reads Parquet files as they land in a folder. Its stateful part (deduplication, latest
value per key) lives in Spark's state store under the job's checkpoint, so it survives restarts
and the loss of executors. Each micro-batch writes its updated rows to ``<table>/batch_id=N``,
replacing that folder if the batch is replayed, so every update is stored exactly once. The
current table is the changelog compacted per key, which is order-independent because every
update is a ``min`` or ``max``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessellate.session import path_exists


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files that arrive in ``landing``.

    A batch takes all files that have arrived, or ``files_per_trigger`` of them at most.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def run_to_changelog(
    stream: DataFrame,
    table: str,
    output_mode: str = "update",
    per_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process everything that has landed so far, then stop.

    Progress and operator state are kept in ``table/_checkpoint``; a later call resumes after
    the last committed batch. ``per_batch(rows, batch_id)`` replaces the default changelog write.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        if per_batch is not None:
            per_batch(rows, batch_id)
        else:
            rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table}/_checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_changelog(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batches written to a changelog table (empty if none has been written)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
