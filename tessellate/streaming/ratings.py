"""Streaming ingest of rating dump files into the typed ratings table.

Each dump file lands whole, so every header and the ratings below it arrive in the same
micro-batch and items are attached within the batch. Each batch writes its valid ratings and its
quarantined lines to ``batch_id=N`` folders, replaced if the batch is replayed, so every line is
written once however the stream is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellate.sources.ratings import attach_items, classify_dump
from tessellate.streaming.common import read_landing, run_to_changelog

RATINGS = "ratings"
QUARANTINE = "quarantine"
RATING_SCHEMA = "line_id long, item_id long, user_id long, rating double, rated_on date"


def run_lines_stream(spark: SparkSession, landing: str, schema: StructType, state: str, files_per_trigger: int | None = None) -> None:
    """Ingest every dump file landed so far."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = classify_dump(batch, keep_value=True).persist()
        rated = attach_items(classified.where(F.col("kind").isin("header", "valid")).drop("value"))
        rated.where(F.col("kind") == "valid").select("line_id", "item_id", "user_id", "rating", "rated_on").write.mode(
            "overwrite"
        ).parquet(f"{state}/{RATINGS}/batch_id={batch_id}")
        classified.where(F.col("kind").isin("range", "parse")).select(
            "line_id", "value", F.col("kind").alias("reason")
        ).write.mode("overwrite").parquet(f"{state}/{QUARANTINE}/batch_id={batch_id}")
        classified.unpersist()

    stream = read_landing(spark, landing, schema, files_per_trigger)
    run_to_changelog(stream, f"{state}/{RATINGS}", output_mode="append", per_batch=ingest)


def ratings_table(spark: SparkSession, state: str) -> DataFrame:
    """The typed ratings table as ingested so far."""
    return spark.read.schema(RATING_SCHEMA).parquet(f"{state}/{RATINGS}").select(
        "line_id", "item_id", "user_id", "rating", "rated_on"
    )
