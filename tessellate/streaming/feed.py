"""Streaming jobs over the rating feed, kept up to date as event files land.

The event stream deduplicates redeliveries in Spark's state store: per ``event_id`` it keeps the
copy with the earliest ``received_at`` (a ``min`` over a struct led by ``received_at``), however
late or out of order the copies arrive. Current ratings (the valid event with the latest
``rated_at`` per user and item) and the per-item, per-day and per-hour results are
grouped from the compacted events, so they do not depend on how the stream was cut into
batches or how often it was restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellate.sources.feed import EVENT_COLUMNS, is_valid_event, normalized_device
from tessellate.sources.feed import current_ratings as feed_current_ratings
from tessellate.streaming.common import read_changelog, read_landing, run_to_changelog

EVENTS = "events"


_OTHERS = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]


def _event_updates(stream: DataFrame) -> DataFrame:
    return stream.groupBy("event_id").agg(F.min(F.struct("received_at", *_OTHERS)).alias("first"))


def run_event_stream(spark: SparkSession, landing: str, schema: StructType, state: str, files_per_trigger: int | None = None) -> None:
    """Deduplicate the events that have landed so far into ``state/events``."""
    run_to_changelog(_event_updates(read_landing(spark, landing, schema, files_per_trigger)), f"{state}/{EVENTS}")


def events(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """Each event once, from its earliest delivery."""
    empty = _event_updates(spark.createDataFrame([], schema))
    updates = read_changelog(spark, f"{state}/{EVENTS}", empty.schema)
    compacted = updates.groupBy("event_id").agg(F.min("first").alias("first"))
    return compacted.select("event_id", *[F.col(f"first.{c}").alias(c) for c in _OTHERS], "first.received_at").select(
        *EVENT_COLUMNS
    )


def current_ratings(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """Each (user, item)'s current rating: ``user_id, item_id, rating, rated_at, event_id``."""
    return feed_current_ratings(events(spark, state, schema), deduplicated=True)


def item_average(current: DataFrame) -> DataFrame:
    """Per item: users with a current rating and the mean of those ratings."""
    return current.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating")
    )


def daily_counts(events_df: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per rating day: valid events on time and late, and the mean rating of on-time events."""
    valid = events_df.where(is_valid_event())
    late = F.col("received_at") > F.col("rated_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    days = valid.groupBy(F.window("rated_at", "1 day").alias("w")).agg(
        F.sum(F.when(~late, 1).otherwise(0)).cast("long").alias("n_on_time"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"),
        F.avg(F.when(~late, F.col("rating"))).alias("mean_rating"),
    )
    return days.select(F.to_date(F.col("w.start")).alias("day"), "n_on_time", "n_late", "mean_rating")


def hourly_device_counts(events_df: DataFrame) -> DataFrame:
    """Per arrival hour and normalised device: events and events without a rating."""
    hours = events_df.groupBy(F.window("received_at", "1 hour").alias("w"), normalized_device().alias("device")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(F.col("rating").isNull(), 1).otherwise(0)).cast("long").alias("n_null_rating"),
    )
    return hours.select(F.col("w.start").alias("hour"), "device", "n_events", "n_null_rating")
