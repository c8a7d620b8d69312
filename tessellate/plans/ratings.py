"""Rating-dump jobs over a folder of tables holding ``rating_lines`` (and, where named,
``user_profiles``, ``titles`` and ``rating_feed``).

Each function takes ``(spark, tables)`` and returns a DataFrame. Jobs that write text take an
optional ``out_dir``; without one they write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import effects, history
from tessellate.operators import ratings as ops
from tessellate.operators import similarity
from tessellate.session import read_lines_table, read_table, scratch_path, stored
from tessellate.sources import feed as feed_src
from tessellate.sources import ratings as dump
from tessellate.sources.text import read_delimited, write_delimited, write_headed_blocks, write_lines

HISTOGRAM_SCHEMA = "avg_rating double, n_users long"
SCORES_SCHEMA = "user_id long, bucket long"


def _lines(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    return read_table(spark, tables, "rating_lines").select(*(cols or ("line_id", "value")))


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    lines = read_lines_table(spark, tables, "rating_lines").select("line_id", "src_file", "line_no", "value")
    return dump.valid_ratings(lines)


def ratings_read_permissive(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with a parsable user and rating, as ``line_id, user_id, rating``."""
    return dump.parse_permissive(_lines(spark, tables)).select("line_id", "user_id", "rating")


def ratings_read_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Lines holding a comma as ``line_id, user_id, rating``; any bad one fails the read."""
    return dump.parse_strict(_lines(spark, tables)).select("line_id", "user_id", "rating")


def user_average(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user floored mean in tenths: ``user_id, n_ratings, bucket``."""
    return ops.user_average(dump.parse_permissive(_lines(spark, tables, "value")))


def user_average_truncate(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user mean in tenths truncated toward zero: ``user_id, bucket``."""
    scores = ops.user_average(dump.parse_permissive(_lines(spark, tables, "value")), "truncate")
    return scores.select("user_id", "bucket")


def _read_histogram_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return read_delimited(spark, path, sep, HISTOGRAM_SCHEMA)


def ratings_histogram_lenient(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Permissive histogram job: written as sorted ``AVG N`` lines, then returned as read back."""
    hist = ops.rating_histogram(dump.parse_permissive(_lines(spark, tables, "value")))
    out = out_dir or scratch_path(spark, "ratings-histogram")
    write_lines(F.format_string("%.1f %d", "avg_rating", "n_users"), hist, out, order=["avg_rating"])
    return _read_histogram_text(spark, out, " ")


def ratings_histogram_strict(spark: SparkSession, tables: str, preview_rows: int = 20) -> DataFrame:
    """Strict histogram job in SQL over two named views, with a console preview.

    The scores view holds each user's bucket; the histogram is a query over that view. Any
    unparsable line holding a comma fails the job.
    """
    scores = ops.user_average(dump.parse_strict(_lines(spark, tables, "value")))
    scores.createOrReplaceTempView("user_scores")
    hist = spark.sql(
        "SELECT bucket / 10 AS avg_rating, count(*) AS n_users FROM user_scores GROUP BY bucket"
    )
    hist.createOrReplaceTempView("bucket_histogram")
    spark.sql("SELECT * FROM bucket_histogram ORDER BY avg_rating").show(preview_rows)
    return spark.table("bucket_histogram")


def ratings_histogram_two_stage(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Two-stage job: integer ratings only, ``USER\\tBUCKET`` scores truncated toward zero,
    read back for a second stage that writes the sorted ``AVG\\tN`` histogram."""
    out = out_dir or scratch_path(spark, "ratings-two-stage")
    scores = ops.user_average(dump.parse_integer_pairs(_lines(spark, tables, "value")), "truncate")
    write_delimited(scores.select("user_id", "bucket"), f"{out}/scores", "\t")
    stored = read_delimited(spark, f"{out}/scores", "\t", SCORES_SCHEMA)
    hist = ops.bucket_histogram(stored)
    write_lines(
        F.format_string("%.1f\t%d", "avg_rating", "n_users"), hist, f"{out}/histogram", order=["avg_rating"]
    )
    return _read_histogram_text(spark, f"{out}/histogram", "\t")


def user_scores_roundtrip(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Per-user floored buckets written as headerless ``USER\\tBUCKET`` text and read back."""
    out = out_dir or scratch_path(spark, "user-scores")
    scores = ops.user_average(dump.parse_permissive(_lines(spark, tables, "value")))
    write_delimited(scores.select("user_id", "bucket"), out, "\t")
    return read_delimited(spark, out, "\t", SCORES_SCHEMA)


def histogram_preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` histogram rows by ascending bucket: ``rank, avg_rating, n_users``."""
    hist = ops.rating_histogram(dump.parse_permissive(_lines(spark, tables, "value")))
    return ops.first_ranks(hist, n, [F.col("avg_rating").asc()])


def rating_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each parsed rating value, out-of-range values included."""
    return ops.value_counts(dump.parse_permissive(_lines(spark, tables, "value")))


def user_activity_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Users by powers of two of the number of rating lines they wrote."""
    return ops.activity_histogram(dump.parse_permissive(_lines(spark, tables, "value")))


def top_raters(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The ``n`` users with the most rating lines and their share of all lines."""
    return ops.top_users_by_lines(dump.parse_permissive(_lines(spark, tables, "value")), n)


def _country(col: F.Column) -> F.Column:
    cleaned = F.upper(F.trim(col))
    return F.when(cleaned != "", cleaned)


def histogram_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """The bucket histogram split by the rater's profile country (null without a profile)."""
    scores = ops.user_average(dump.parse_permissive(_lines(spark, tables, "value")))
    profiles = read_table(spark, tables, "user_profiles").select(
        "user_id", _country(F.col("country")).alias("country")
    )
    with_country = scores.join(profiles, "user_id", "left")
    return ops.bucket_histogram(with_country, by=("country",))


def ratings_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that are neither blank, headers nor valid ratings, with reason ``range`` or ``parse``."""
    classified = dump.classify_dump(_lines(spark, tables, "line_id", "src_file", "line_no", "value"), keep_value=True)
    return classified.where(F.col("kind").isin("range", "parse")).select(
        "line_id", "src_file", "line_no", "value", F.col("kind").alias("reason")
    )


def ratings_ingest(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Validate the dump into a typed ratings table and a quarantine, replacing earlier output.

    Writes ``out_dir/ratings`` (``line_id, item_id, user_id, rating, rated_on``) and
    ``out_dir/quarantine`` (``line_id, value, reason``); returns the ratings table as stored.
    """
    out = out_dir or scratch_path(spark, "ratings-ingest")
    typed = _valid(spark, tables).select("line_id", "item_id", "user_id", "rating", "rated_on")
    typed.write.mode("overwrite").parquet(f"{out}/ratings")
    ratings_quarantine(spark, tables).select("line_id", "value", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return spark.read.parquet(f"{out}/ratings")


def item_average(spark: SparkSession, tables: str) -> DataFrame:
    """Per-item count, distinct raters and mean over valid ratings with a header item."""
    return ops.item_statistics(_valid(spark, tables))


def _clean_title(col: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " ")


def top_items_by_mean(spark: SparkSession, tables: str, n: int = 10, min_ratings: int = 50) -> DataFrame:
    """The ``n`` best-rated items with at least ``min_ratings`` valid ratings, with titles."""
    stats = ops.item_statistics(_valid(spark, tables)).where(F.col("n_ratings") >= min_ratings)
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()]
    ranked = ops.first_ranks(stats, n, order)
    titles = read_table(spark, tables, "titles").select("item_id", _clean_title(F.col("title")).alias("title"))
    own_titles = titles.join(F.broadcast(ranked.select("item_id")), "item_id", "left_semi")  # ``n`` rows at most
    return ranked.join(F.broadcast(own_titles), "item_id", "left").select(
        "rank", "item_id", "title", "n_ratings", "mean_rating"
    )


def ratings_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly count, distinct users and mean of valid ratings; undated ones in a null month."""
    return ops.monthly_statistics(_valid(spark, tables)).select("month", "n_ratings", "n_users", "mean_rating")


def repeated_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """(user, item) pairs with several valid rating lines across files."""
    return ops.repeated_pairs(_valid(spark, tables))


def stored_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """One dump rating per (user, item): latest ``rated_on`` (nulls last), then largest line."""
    valid = _valid(spark, tables).where(F.col("item_id").isNotNull())
    order = F.struct(
        F.col("rated_on").isNotNull(), F.col("rated_on"), F.col("line_id")
    )
    best = F.max_by(F.struct("rating", "rated_on"), order).alias("_best")
    return valid.groupBy("user_id", "item_id").agg(best).select(
        "user_id", "item_id", "_best.rating", "_best.rated_on", F.lit("dump").alias("source")
    )


def merge_feed(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Upsert current feed ratings into stored ratings by (user, item).

    A feed rating replaces the stored one when the stored date is null or not after the feed
    rating's day; new pairs are inserted. The result keeps ``rated_on``, so merging the same feed
    into it again changes nothing.
    """
    feed_rows = current.select(
        "user_id", "item_id",
        F.col("rating").alias("_f_rating"),
        F.to_date("rated_at").alias("_f_on"),
    )
    joined = stored.join(feed_rows, ["user_id", "item_id"], "full")
    take_feed = F.col("_f_rating").isNotNull() & (
        F.col("rating").isNull() | F.col("rated_on").isNull() | (F.col("rated_on") <= F.col("_f_on"))
    )
    return joined.select(
        "user_id", "item_id",
        F.when(take_feed, F.col("_f_rating")).otherwise(F.col("rating")).alias("rating"),
        F.when(take_feed, F.col("_f_on")).otherwise(F.col("rated_on")).alias("rated_on"),
        F.when(take_feed, F.lit("feed")).otherwise(F.col("source")).alias("source"),
    )


def ratings_upsert(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store the dump's ratings, merge the feed's current ratings into them, store the result."""
    out = out_dir or scratch_path(spark, "ratings-upsert")
    stored_ratings(spark, tables).write.mode("overwrite").parquet(f"{out}/stored")
    current = feed_src.current_ratings(read_table(spark, tables, "rating_feed"))
    merged = merge_feed(spark.read.parquet(f"{out}/stored"), current)
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged").select("user_id", "item_id", "rating", "source")


def feed_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Each feed event once, with its earliest arrival time."""
    return feed_src.dedupe_events(read_table(spark, tables, "rating_feed"))


def feed_current_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's current rating of each item from the feed."""
    return feed_src.current_ratings(read_table(spark, tables, "rating_feed"))


def clean_dump(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the dump's valid ratings as clean dump files, one block per item.

    Writes the text below ``out_dir/text``, replacing earlier output; every file starts with a
    header. Returns the lines as ``item_id, line, value``, the header being line 0.
    """
    out = out_dir or scratch_path(spark, "clean-dump")
    lines = read_lines_table(spark, tables, "rating_lines").select("line_id", "src_file", "line_no", "value")
    valid = dump.valid_ratings(lines, keep_value=True).where(F.col("item_id").isNotNull())
    clean = dump.clean_line(F.col("value"), F.col("user_id"), F.col("rated_on"))
    blocks = write_headed_blocks(valid.select(F.col("item_id").alias("block"), F.col("line_id").alias("at"), clean.alias("value")), out)
    return blocks.withColumnRenamed("block", "item_id")


def genre_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Number and mean of the dump's valid ratings per genre and year."""
    return ops.genre_statistics(_valid(spark, tables), read_table(spark, tables, "titles").select("item_id", "genres"))


def _valid_events(spark: SparkSession, tables: str) -> DataFrame:
    return feed_src.dedupe_events(read_table(spark, tables, "rating_feed")).where(feed_src.is_valid_event())


def rating_history(spark: SparkSession, tables: str) -> DataFrame:
    """From when until when each rating of an item by a user held in the feed."""
    return history.rating_periods(_valid_events(spark, tables))


def signup_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each sign-up month's users who rate in each later month."""
    profiles = read_table(spark, tables, "user_profiles").select("user_id", "joined_at")
    return history.signup_retention(profiles, _valid_events(spark, tables))


def rating_predictor(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each user's current feed rating of an item from the dump's valid ratings.

    The effects of users and items count as far as they predict held-out ratings of the dump.
    Returns ``user_id, item_id, predicted`` in ``[1, 5]``.
    """
    rated = stored(similarity.mean_ratings(_valid(spark, tables)), "mean-ratings")
    targets = feed_src.current_ratings(read_table(spark, tables, "rating_feed")).select("user_id", "item_id")
    return effects.predict_ratings(rated, targets)


def adjusted_item_scores(spark: SparkSession, tables: str, damping: float = 5.0) -> DataFrame:
    """Score of each item in the dump, corrected for how kindly its raters rate in general:
    ``item_id, n_users, score``."""
    rated = stored(similarity.mean_ratings(_valid(spark, tables)), "mean-ratings")
    found = effects.additive_effects(rated, damping)
    return found["items"].select("item_id", "n_users", (F.lit(found["mu"]).cast("double") + F.col("b")).alias("score"))


def ratings_matrix(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The dump's ratings as a user by item matrix, for the matrix jobs.

    Users and items are numbered from 0 without gaps, by rising id. Writes ``out_dir/users``
    (``user_id, i``), ``out_dir/items`` (``item_id, j``), ``out_dir/cells`` (``user_id, item_id,
    i, j, v``) and the text lines ``I,J,V`` below ``out_dir/text``, replacing earlier output.
    ``v`` is the mean of a user's valid ratings of an item. Returns the cells.
    """
    out = out_dir or scratch_path(spark, "ratings-matrix")
    rated = stored(similarity.mean_ratings(_valid(spark, tables)), "mean-ratings")
    for key, index, name in (("user_id", "i", "users"), ("item_id", "j", "items")):
        numbered = ops.global_row_number(rated.select(key).distinct(), [F.col(key).asc()], index)
        numbered.select(key, (F.col(index) - 1).cast("long").alias(index)).write.mode("overwrite").parquet(f"{out}/{name}")
    cells = rated.join(spark.read.parquet(f"{out}/users"), "user_id").join(spark.read.parquet(f"{out}/items"), "item_id")
    cells.select("user_id", "item_id", "i", "j", F.col("r").alias("v")).write.mode("overwrite").parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    write_lines(F.format_string("%d,%d,%.3f", "i", "j", "v"), cells, f"{out}/text")
    return cells


def bulk_rater_detection(spark: SparkSession, tables: str, min_lines: int = 20) -> DataFrame:
    """Accounts whose rating behaviour looks automated.

    An account is flagged when it rates the same items over and over (at least ``min_lines`` dump
    lines of which half or more repeat an item it already rated), or when it writes a hundred
    times the median number of lines per user. Returns the flagged accounts with their profile:
    ``user_id, n_lines, n_items, max_same_item, repeat_ratio, n_feed_events, n_feed_items,
    has_profile, reason``.
    """
    from tessellate.operators.model import rater_profile

    dump_rows = _valid(spark, tables).where(F.col("item_id").isNotNull()).select("user_id", "item_id", "line_id")
    feed = read_table(spark, tables, "rating_feed").where(F.col("user_id").isNotNull())
    profile = rater_profile(dump_rows, feed.select("user_id", "item_id", "event_id"))
    median = profile.where(F.col("n_lines") > 0).select(F.percentile_approx("n_lines", 0.5, 10000)).scalar()
    repeats = (F.col("n_lines") >= min_lines) & (F.col("repeat_ratio") >= 0.5)
    volume = F.col("n_lines") >= median * 100
    accounts = read_table(spark, tables, "user_profiles").select("user_id", F.lit(True).alias("has_profile"))
    flagged = profile.where(repeats | volume).join(accounts, "user_id", "left")
    return flagged.select(
        "user_id", "n_lines", "n_items", "max_same_item", "repeat_ratio", "n_feed_events", "n_feed_items",
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        F.when(repeats & volume, "repeats and volume").when(repeats, "repeats").otherwise("volume").alias("reason"),
    )


def similar_items(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per item the ``k`` items most like it by the dump's ratings."""
    rated = stored(similarity.mean_ratings(_valid(spark, tables)), "mean-ratings")
    return similarity.similar_items(rated, k)


def item_recommendations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For every rater, the ``k`` catalog items they have not rated and would like best.

    Ratings are the dump's valid ratings with an item and the feed's current ratings. Items are
    scored by their mean pulled toward the global mean (so an item with few ratings cannot top
    the list). For each user, items similar to those they liked more than others did move up,
    and items similar to those they liked less move down.
    Returns ``user_id, rank, item_id, title, score``.
    """
    from tessellate.operators.model import damped_item_scores

    dump_rows = _valid(spark, tables).where(F.col("item_id").isNotNull()).select("user_id", "item_id", "rating")
    feed_rows = feed_src.current_ratings(read_table(spark, tables, "rating_feed")).select("user_id", "item_id", "rating")
    both = dump_rows.unionByName(feed_rows).groupBy("user_id", "item_id").agg(F.avg("rating").alias("r"))
    rated = stored(both, "mean-ratings")
    titles = read_table(spark, tables, "titles").select("item_id", _clean_title(F.col("title")).alias("title"))
    scores = damped_item_scores(rated.select("item_id", F.col("r").alias("rating"))).join(titles, "item_id")
    order = [F.col("score").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()]
    ranked = stored(ops.global_row_number(scores, order, "item_rank"), "ranked-items")
    similar = similarity.similar_items(rated, k)
    picks = similarity.recommended_items(rated, ranked.select("item_id", "item_rank", "score"), similar, k)
    return picks.join(ranked.select("item_id", "title"), "item_id").select("user_id", "rank", "item_id", "title", "score")
