"""Results of the rating feed that are right after every batch.

A batch looks up what earlier batches stored for its own events and users, and appends only what it
changes to tables with a folder per batch:

* ``copies``: events whose earliest copy is new, with the user and item that an earlier choice
  counted for. Redeliveries append nothing;
* ``users``: users whose number of rated items or bucket changes, with the bucket that they leave;
* ``histogram``: the users per bucket after the batch.

All lookups are joins and grouped aggregates, and a small batch is broadcast to what is stored. A
batch that is repeated after a failure replaces its own folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellate.session import path_exists
from tessellate.sources.feed import EVENT_COLUMNS, dedupe_events, is_valid_event, normalized_device
from tessellate.streaming.common import read_changelog, read_landing, run_to_changelog

MICROS = 1_000_000
USERS_SCHEMA = "user_id long, version long, n_items long, bucket long, old_bucket long"
HISTOGRAM_SCHEMA = "bucket long, n_users long"


def _known(spark: SparkSession, table: str, schema: StructType, batch_id: int, own: DataFrame) -> DataFrame:
    """The rows that batches before ``batch_id`` stored for the keys in the one column of ``own``."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields]).add("batch_id", "long")).parquet(table)
    keys = own.select(F.col(own.columns[0]).alias("_key")).distinct()
    earlier = stored.where(F.col("batch_id") < batch_id).select(*schema.fieldNames())
    return earlier.join(keys, F.col(own.columns[0]).eqNullSafe(F.col("_key")), "left_semi")


def new_copies(events: DataFrame, known: DataFrame) -> DataFrame:
    """Events whose earliest copy is among ``events`` and not among the ``known`` copies.

    Returns the columns of that copy and ``was_user_id, was_item_id``: whom and what the earliest
    known copy rated, null if there is none or it is invalid.
    """
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    copy = F.struct("received_at", *others)
    both = known.select("event_id", F.lit(True).alias("known"), copy.alias("copy")).unionByName(
        events.select("event_id", F.lit(False).alias("known"), copy.alias("copy"))
    )
    first = both.groupBy("event_id").agg(F.min("copy").alias("now"), F.min(F.when(F.col("known"), F.col("copy"))).alias("was"))
    changed = first.where(~F.col("now").eqNullSafe(F.col("was"))).select("event_id", "now.*", "was")
    was = changed.select("*", *[F.col(f"was.{c}").alias(f"was_{c}") for c in ("user_id", "item_id", "rating", "rated_at")])
    counted = is_valid_event("was_")
    return was.select(*EVENT_COLUMNS, *[F.when(counted, F.col(c)).alias(c) for c in ("was_user_id", "was_item_id")])


def _rating_rows(copies: DataFrame) -> DataFrame:
    """What each change of an event gives to or takes from the ratings of a user:
    ``user_id, item_id, event_id, change``. Of an event's changes, the largest one holds."""
    micros = (F.col("rating").cast("decimal(18,6)") * MICROS).cast("long")
    given = F.struct(F.col("batch_id"), F.lit(True).alias("held"), F.col("rated_at"), micros.alias("micros"))
    taken = F.struct(F.col("batch_id"), F.lit(False).alias("held"), F.lit(None).cast("timestamp_ntz").alias("rated_at"), F.lit(None).cast("long").alias("micros"))
    now = copies.where(is_valid_event()).select("user_id", "item_id", "event_id", given.alias("change"))
    was = copies.where(F.col("was_user_id").isNotNull()).select(
        F.col("was_user_id").alias("user_id"), F.col("was_item_id").alias("item_id"), "event_id", taken.alias("change")
    )
    return now.unionByName(was)


def user_totals(rating_rows: DataFrame) -> DataFrame:
    """Per user with a current rating ``user_id, n_items, bucket``, from all their ``rating_rows``."""
    latest = rating_rows.groupBy("user_id", "item_id", "event_id").agg(F.max("change").alias("c")).where("c.held")
    current = latest.groupBy("user_id", "item_id").agg(F.max(F.struct("c.rated_at", "event_id", "c.micros")).alias("c"))
    totals = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("c.micros").alias("micros"))
    return totals.select("user_id", "n_items", F.expr(f"10 * micros div (n_items * {MICROS})").alias("bucket"))


def run_user_stream(spark: SparkSession, landing: str, schema: StructType, table: str, files_per_trigger: int | None = None) -> None:
    """Bring the users and the histogram below ``table`` up to date with the events that have landed."""
    event_schema = StructType([schema[c] for c in EVENT_COLUMNS])
    copy_schema = StructType([*event_schema.fields]).add("was_user_id", "long").add("was_item_id", "long").add("batch_id", "long")
    users_schema = spark.createDataFrame([], USERS_SCHEMA).schema

    def publish(rows: DataFrame, batch_id: int) -> None:
        copies, users = f"{table}/copies", f"{table}/users"
        known = _known(spark, copies, event_schema, batch_id, rows.select("event_id"))
        new_copies(rows, known).write.mode("overwrite").parquet(f"{copies}/batch_id={batch_id}")

        changes = _rating_rows(spark.read.schema(copy_schema).parquet(copies).where(F.col("batch_id") <= batch_id))
        touched = changes.where(F.col("change.batch_id") == batch_id).select("user_id").distinct()
        totals = user_totals(changes.join(touched, "user_id", "left_semi"))
        before = latest_users(_known(spark, users, users_schema, batch_id, touched)).withColumnsRenamed(
            {"n_items": "old_items", "bucket": "old_bucket"}
        )
        found = touched.join(totals, "user_id", "left").join(before, "user_id", "left").withColumns(
            {"n_items": F.coalesce("n_items", F.lit(0)), "version": F.lit(batch_id).cast("long")}
        )
        same = (F.col("n_items") == F.coalesce("old_items", F.lit(0))) & F.col("bucket").eqNullSafe(F.col("old_bucket"))
        found.where(~same).select(*users_schema.fieldNames()).write.mode("overwrite").parquet(f"{users}/batch_id={batch_id}")

        changed = spark.read.schema(USERS_SCHEMA).parquet(f"{users}/batch_id={batch_id}")
        joined = changed.select("bucket", F.lit(1).cast("long").alias("n_users"))
        left = changed.select(F.col("old_bucket").alias("bucket"), F.lit(-1).cast("long").alias("n_users"))
        counts = _histogram_of(spark, table, batch_id - 1).unionByName(joined).unionByName(left)
        totals = counts.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.sum("n_users").alias("n_users"))
        totals.where(F.col("n_users") > 0).coalesce(1).write.mode("overwrite").parquet(f"{table}/histogram/batch_id={batch_id}")

    run_to_changelog(read_landing(spark, landing, schema, files_per_trigger), table, "append", publish)


def _histogram_of(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    path = f"{table}/histogram/batch_id={batch_id}"
    if batch_id < 0 or not path_exists(spark, path):
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    return spark.read.schema(HISTOGRAM_SCHEMA).parquet(path)


def latest_users(changes: DataFrame) -> DataFrame:
    """Each user's last ``n_items`` and ``bucket`` among their changes."""
    latest = changes.groupBy("user_id").agg(F.max(F.struct("version", "n_items", "bucket")).alias("_last"))
    return latest.select("user_id", "_last.n_items", "_last.bucket")


def user_average(spark: SparkSession, table: str) -> DataFrame:
    """Per user with a current rating: number of items rated and the floored mean in tenths."""
    changes = read_changelog(spark, f"{table}/users", spark.createDataFrame([], USERS_SCHEMA).schema)
    return latest_users(changes).where(F.col("n_items") > 0)


def user_histogram(spark: SparkSession, table: str) -> DataFrame:
    """Users per bucket as of the last batch."""
    if not path_exists(spark, f"{table}/histogram"):
        return spark.createDataFrame([], "avg_rating double, n_users long")
    versions = spark.read.schema(f"{HISTOGRAM_SCHEMA}, batch_id long").parquet(f"{table}/histogram")
    last = versions.select(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).select((F.col("bucket") / 10).alias("avg_rating"), "n_users")


def run_ingest_stream(spark: SparkSession, landing: str, schema: StructType, table: str, files_per_trigger: int | None = None) -> None:
    """Append the events that have landed to ``table/events``, or to ``table/quarantine`` if invalid.

    Each event is written once, when it first arrives. Landed files are taken in the order in which
    they arrived, so the copy written is the one received first.
    """

    ids = StructType([schema["event_id"]])

    def publish(rows: DataFrame, batch_id: int) -> None:
        batch = f"{table}/batches/batch_id={batch_id}"
        first = dedupe_events(rows)
        known = _known(spark, f"{table}/batches", ids, batch_id, rows.select("event_id")).select(F.col("event_id").alias("_known"))
        first.join(known, F.col("event_id").eqNullSafe(F.col("_known")), "left_anti").write.mode("overwrite").parquet(batch)
        new = spark.read.schema(first.schema).parquet(batch)
        valid = new.where(is_valid_event()).withColumn("device", normalized_device())
        valid.write.mode("overwrite").parquet(f"{table}/events/batch_id={batch_id}")
        new.where(~is_valid_event()).select("event_id").write.mode("overwrite").parquet(f"{table}/quarantine/batch_id={batch_id}")

    run_to_changelog(read_landing(spark, landing, schema, files_per_trigger), table, "append", publish)


def ingested_events(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The clean event table that ``run_ingest_stream`` appends to."""
    columns = StructType([schema[c] for c in EVENT_COLUMNS])
    return read_changelog(spark, f"{table}/events", columns)
