"""Rating events over time: how long each rating held, and which users stay active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(time: Column) -> Column:
    return F.trunc(time, "month")


def rating_periods(events: DataFrame) -> DataFrame:
    """From when until when each rating of an item by a user held:
    ``user_id, item_id, valid_from, valid_to, rating``.

    ``events`` has ``user_id, item_id, rated_at, event_id, rating``, in any order. Of several events
    of a pair at one time the largest ``event_id`` counts. Events that repeat the rating before
    them prolong its period; ``valid_to`` is the start of the pair's next period, null for the last.

    A user may rate one item without end, so events are ordered within a calendar month only.
    What the months before and after contribute, one last rating and one first start, comes from a
    table of one row per pair and month.
    """
    pair, slot = ["user_id", "item_id"], ["user_id", "item_id", "month"]
    within = Window.partitionBy(*slot).orderBy("rated_at")
    across = Window.partitionBy(*pair).orderBy("month")
    dealt = events.withColumn("month", _month(F.col("rated_at"))).repartition(*slot)
    single = dealt.groupBy(*slot, "rated_at").agg(F.max_by("rating", "event_id").alias("rating"))
    last = single.groupBy(*slot).agg(F.max_by("rating", "rated_at").alias("last"))
    earlier = last.select(*slot, F.lag("last").over(across).alias("earlier"))
    before = F.coalesce(F.lag("rating").over(within), F.col("earlier"))
    starts = single.join(earlier, slot).withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("rating")))
    first = starts.groupBy(*slot).agg(F.min("rated_at").alias("first"))
    later = first.select(*slot, F.lead("first").over(across).alias("later"))
    return starts.join(later, slot).select(
        *pair, F.col("rated_at").alias("valid_from"), F.coalesce(F.lead("rated_at").over(within), F.col("later")).alias("valid_to"), "rating"
    )


def signup_retention(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """How many users of each sign-up month rate in each later month:
    ``cohort, months_since, n_active, cohort_size, share``.

    ``profiles`` has ``user_id, joined_at``, one row per user; ``events`` has ``user_id, rated_at``.
    Events before the user joined do not count. Events are reduced to one row per user and month
    before they meet the profiles: the last event of a month tells whether any is late enough.
    """
    cohorts = profiles.select("user_id", "joined_at", _month(F.col("joined_at")).alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = events.groupBy("user_id", _month(F.col("rated_at")).alias("month")).agg(F.max("rated_at").alias("last"))
    joined = active.join(cohorts, "user_id").where(F.col("last") >= F.col("joined_at"))
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counted = joined.groupBy("cohort", months.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    return counted.join(sizes, "cohort").select(
        "cohort", "months_since", "n_active", "cohort_size", (F.col("n_active") / F.col("cohort_size")).alias("share")
    )
