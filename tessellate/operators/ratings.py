"""Rating aggregates: per-user tenths buckets, their histogram and per-item statistics.

Aggregates use Spark's partial (map-side) aggregation, so a user or item that holds a large
share of all ratings costs one pre-aggregated row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions.arith import tenths_bucket
from tessellate.session import scratch_path


def user_average(ratings: DataFrame, rounding: str = "floor", scale: int = 10) -> DataFrame:
    """Per-user mean in whole tenths: ``user_id, n_ratings, bucket``.

    ``ratings`` needs ``user_id`` and the exact decimal ``rating_exact``. Every row counts, so
    repeated ratings weigh as often as they occur. The bucket is exact (see ``tenths_bucket``).
    """
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating_exact").alias("_total")
    )
    return per_user.select(
        "user_id",
        "n_ratings",
        tenths_bucket(F.col("_total"), F.col("n_ratings"), rounding, scale).alias("bucket"),
    )


def bucket_histogram(scores: DataFrame, scale: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Users per bucket: ``*by, avg_rating, n_users``; buckets without users are absent."""
    counted = scores.groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("n_users"))
    return counted.select(*by, (F.col("bucket") / F.lit(scale)).alias("avg_rating"), "n_users")


def rating_histogram(ratings: DataFrame, rounding: str = "floor", scale: int = 10) -> DataFrame:
    """The histogram of per-user mean buckets: ``avg_rating, n_users``."""
    return bucket_histogram(user_average(ratings, rounding, scale), scale)


def first_ranks(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps its best ``n``), so only
    ``n`` rows per task reach the final step.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in top.columns])


def global_row_number(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """A 1-based position of every row in a total ``order``, computed without a single task.

    The sorted rows are stored with the number of their partition, so numbering and counting see
    the same partitions. Each partition numbers its own rows, and the offsets come from a table of
    per-partition counts (one row per partition).
    """
    path = scratch_path(df.sparkSession, "sorted")
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.schema).parquet(path)
    local = ordered.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + F.col("_pos")).drop(
        "_part", "_pos", "_off"
    )


def value_counts(ratings: DataFrame) -> DataFrame:
    """How often each rating value occurs: ``rating, n_lines, share``."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_lines"))
    total = ratings.select(F.count(F.lit(1))).scalar()
    return counts.select("rating", "n_lines", (F.col("n_lines") / total).alias("share"))


def activity_histogram(ratings: DataFrame) -> DataFrame:
    """Users by ``floor(log2(lines written))``: ``activity_bucket, n_users, n_lines``."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    # The length of the binary numeral minus one is floor(log2(n)), exactly.
    per_user = per_user.withColumn(
        "activity_bucket", (F.length(F.bin(F.col("n"))) - F.lit(1)).cast("int")
    )
    return per_user.groupBy("activity_bucket").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_lines")
    )


def top_users_by_lines(ratings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most lines: ``rank, user_id, n_lines, share``."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    total = ratings.select(F.count(F.lit(1))).scalar()
    with_share = per_user.withColumn("share", F.col("n_lines") / total)
    return first_ranks(with_share, n, [F.col("n_lines").desc(), F.col("user_id").asc()])


def item_statistics(ratings: DataFrame) -> DataFrame:
    """Per item: ``item_id, n_ratings, n_users, mean_rating``; ratings without an item skipped."""
    return (
        ratings.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            (F.sum("rating_exact").cast("double") / F.count(F.lit(1))).alias("mean_rating"),
        )
    )


def monthly_statistics(ratings: DataFrame) -> DataFrame:
    """Per calendar month of ``rated_on`` (null dates form one row): count, distinct users, mean."""
    return ratings.groupBy(F.trunc("rated_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        (F.sum("rating_exact").cast("double") / F.count(F.lit(1))).alias("mean_rating"),
    )


def genre_statistics(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per genre and year of ``rated_on``: ``genre, year, n_ratings, mean_rating``.

    ``titles`` has ``item_id, genres``, one row per item. Tags are trimmed and lower-cased; null,
    blank and repeated ones are ignored. A rating counts under each genre of its item, or under
    null if there is none. Ratings are summed per item and year before they meet the genres, so a
    popular item costs one row per year and task.
    """
    tags = F.transform(F.coalesce("genres", F.array().cast("array<string>")), lambda g: F.lower(F.btrim(g, F.lit(" \t\r\n"))))
    genres = titles.select("item_id", F.array_distinct(F.filter(tags, lambda g: g != "")).alias("genres"))
    per_item = ratings.groupBy("item_id", F.year("rated_on").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating_exact").cast("double").alias("total")
    )
    tagged = per_item.join(genres, "item_id", "left").select(F.explode_outer("genres").alias("genre"), "year", "n", "total")
    return tagged.groupBy("genre", "year").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs rated more than once: ``n_lines, n_values, first_line_id``."""
    return (
        ratings.where(F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("rating_exact").alias("n_values"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("n_lines") >= 2)
    )
