"""Streaming jobs over the ratings, the raw feed and the follows.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder, and starts the query (``available_now=True`` processes what
has landed and stops; otherwise it keeps running).  Restarting with the same
checkpoint continues where the last run stopped.  The query functions
``streaming_*(spark, folder)`` run a job over a table of ``folder`` read as a
stream and return its final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.plans.feed import INGEST_RATING_LINES_SQL, TYPED_COLUMNS, parse_feed
from reelgraph.plans.quality import RATING_COLUMNS, UPSERT_LATEST_RATINGS_SQL, is_late
from reelgraph.plans.ratings import MOVIE_RATING_COUNTS_SQL
from reelgraph.session import workspace
from reelgraph.sources import tables
from reelgraph.streaming.io import ChangelogTable, run_to_end, table_stream


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _start_upsert(df: DataFrame, keys: list[str], out_dir: str, checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    table = ChangelogTable(df.sparkSession, out_dir, keys)
    return _writer(df, checkpoint, available_now, "update").foreachBatch(table.write_batch).start()


# --------------------------------------------------------------------------
# Ratings


def start_rating_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running rating rows per movie, upserted into ``out_dir``."""
    counts = stream.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return _start_upsert(counts, ["movie_id"], out_dir, checkpoint, available_now)


def start_movie_means(stream: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running count and mean of non-null ratings per movie, upserted into ``out_dir``."""
    agg = (stream.filter(F.col("rating").isNotNull()).groupBy("movie_id")
                 .agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("total")))
    means = agg.select("movie_id", "n_ratings",
                       (F.col("total").cast("double") / F.col("n_ratings")).alias("avg_rating"))
    return _start_upsert(means, ["movie_id"], out_dir, checkpoint, available_now)


def start_dedup_ratings(stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each distinct rating row once, however far apart its copies arrive.

    The de-duplication state keeps every row seen (no watermark, since copies
    may arrive at any distance); the file sink commits each batch exactly once.
    """
    distinct = stream.select(*RATING_COLUMNS).dropDuplicates(RATING_COLUMNS)
    return (_writer(distinct, checkpoint, available_now, "append")
            .format("parquet").option("path", out_dir).start())


def start_daily_counts_watermark(stream: DataFrame, out_dir: str, checkpoint: str,
                                 lateness_days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Rating rows per rating day, each day written once it closes.

    The event time is the rating day.  A day closes when the newest day seen
    is more than ``lateness_days`` past it; rows for a day older than that are
    dropped when they arrive.
    """
    events = (stream.filter(F.col("rated_on").isNotNull())
                    .withColumn("event_time", F.col("rated_on").cast("timestamp"))
                    .withWatermark("event_time", f"{lateness_days} days"))
    # Each rating day is one event-time instant (its midnight in the session
    # time zone), so grouping on it is exact in any zone; fixed-size windows
    # would be aligned to UTC days instead.
    daily = (events.groupBy("event_time")
                   .agg(F.count(F.lit(1)).alias("n_ratings"))
                   .select(F.to_date("event_time").alias("rated_on"), "n_ratings"))
    return (_writer(daily, checkpoint, available_now, "append")
            .format("parquet").option("path", out_dir).start())


def start_arrival_volume(stream: DataFrame, out_dir: str, checkpoint: str, max_days: int = 7,
                         available_now: bool = True) -> StreamingQuery:
    """Rows and late rows per hour of arrival, upserted into ``out_dir``."""
    t = F.col("loaded_at")
    # Built from the stored fields so no session time zone is involved.
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    hourly = (stream.groupBy(hour.alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_late(max_days)).alias("n_late")))
    return _start_upsert(hourly, ["hour_start"], out_dir, checkpoint, available_now)


def start_latest_ratings(stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Each account's latest rating per movie, merged into ``out_dir`` by key.

    The state keeps the greatest (loaded_at, rated_on, rating) per key, so a
    late row with an older load time never replaces a newer one.
    """
    best = (stream.filter(F.col("rating").isNotNull())
                  .groupBy("movie_id", "user_id")
                  .agg(F.max(F.struct("loaded_at", "rated_on", "rating")).alias("b"))
                  .select("movie_id", "user_id", "b.rating", "b.rated_on", "b.loaded_at"))
    return _start_upsert(best, ["movie_id", "user_id"], out_dir, checkpoint, available_now)


# --------------------------------------------------------------------------
# Feed and follows


def start_rating_lines_ingest(stream: DataFrame, out_dir: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Load good feed lines into ``out_dir/ratings`` and quarantine the others
    with their reason in ``out_dir/quarantine``.

    Both outputs of micro-batch N go to folders named after N and are
    overwritten if the batch is replayed after a failure, so every line lands
    exactly once in exactly one of the two.
    """
    root = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch).persist()
        try:
            (parsed.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)
                   .write.mode("overwrite").parquet(f"{root}/ratings/batch={batch_id:012d}"))
            (parsed.filter(F.col("reason").isNotNull())
                   .select("file_name", "line_no", "line", "reason")
                   .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id:012d}"))
        finally:
            parsed.unpersist()

    return _writer(stream, checkpoint, available_now, "append").foreachBatch(write).start()


def start_follower_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running distinct followers per account: repeated follows are dropped by
    a de-duplication state before they reach the count."""
    counts = (stream.select("user_id", "follower_id").dropDuplicates(["user_id", "follower_id"])
                    .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_followers")))
    return _start_upsert(counts, ["user_id"], out_dir, checkpoint, available_now)


# --------------------------------------------------------------------------
# Query functions over a folder of tables


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = workspace(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def streaming_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-movie rating counts after the ratings table is streamed."""
    out, ckpt = _paths(spark, "streaming_rating_counts")
    run_to_end(start_rating_counts(table_stream(spark, folder, tables.RATINGS, "movie_id"), out, ckpt))
    return ChangelogTable(spark, out, ["movie_id"]).read("movie_id bigint, n_ratings bigint")


def streaming_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-movie rating count and mean after the ratings are streamed."""
    out, ckpt = _paths(spark, "streaming_movie_means")
    run_to_end(start_movie_means(table_stream(spark, folder, tables.RATINGS, "movie_id", "rating"), out, ckpt))
    return ChangelogTable(spark, out, ["movie_id"]).read(
        "movie_id bigint, n_ratings bigint, avg_rating double")


def streaming_dedup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating row once, after the ratings are streamed."""
    out, ckpt = _paths(spark, "streaming_dedup_ratings")
    stream = table_stream(spark, folder, tables.RATINGS, *RATING_COLUMNS)
    run_to_end(start_dedup_ratings(stream, out, ckpt))
    return spark.read.schema(stream.schema).parquet(out)


def streaming_daily_counts_watermark(spark: SparkSession, folder: str, lateness_days: int = 30) -> DataFrame:
    """Closed rating days with their row counts, late rows beyond the bound dropped."""
    out, ckpt = _paths(spark, "streaming_daily_counts_watermark")
    stream = table_stream(spark, folder, tables.RATINGS, "rated_on")
    run_to_end(start_daily_counts_watermark(stream, out, ckpt, lateness_days))
    return spark.read.schema("rated_on date, n_ratings bigint").parquet(out)


def streaming_arrival_volume(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    """Rows and late rows per arrival hour after the ratings are streamed."""
    out, ckpt = _paths(spark, "streaming_arrival_volume")
    stream = table_stream(spark, folder, tables.RATINGS, "rated_on", "loaded_at")
    run_to_end(start_arrival_volume(stream, out, ckpt, max_days))
    return ChangelogTable(spark, out, ["hour_start"]).read(
        "hour_start timestamp_ntz, n_rows bigint, n_late bigint")


def streaming_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's latest rating per movie after the ratings are streamed."""
    out, ckpt = _paths(spark, "streaming_latest_ratings")
    stream = table_stream(spark, folder, tables.RATINGS, *RATING_COLUMNS)
    run_to_end(start_latest_ratings(stream, out, ckpt))
    return ChangelogTable(spark, out, ["movie_id", "user_id"]).read(
        "movie_id bigint, user_id bigint, rating int, rated_on date, loaded_at timestamp_ntz")


def streaming_rating_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Good feed lines loaded by the streaming ingest (bad ones quarantined)."""
    out, ckpt = _paths(spark, "streaming_rating_lines_ingest")
    run_to_end(start_rating_lines_ingest(table_stream(spark, folder, tables.RATING_LINES), out, ckpt))
    return spark.read.parquet(f"{out}/ratings").select(*TYPED_COLUMNS)


def streaming_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final distinct-follower counts per account after the follows are streamed."""
    out, ckpt = _paths(spark, "streaming_follower_counts")
    run_to_end(start_follower_counts(table_stream(spark, folder, tables.FOLLOWS), out, ckpt))
    return ChangelogTable(spark, out, ["user_id"]).read("user_id bigint, n_followers bigint")


# Final results of the streams equal these batch definitions (DuckDB dialect).

STREAMING_RATING_COUNTS_SQL = MOVIE_RATING_COUNTS_SQL

STREAMING_MOVIE_MEANS_SQL = """
SELECT movie_id, count(rating) AS n_ratings, sum(rating)::DOUBLE / count(rating) AS avg_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

STREAMING_DEDUP_RATINGS_SQL = """
SELECT DISTINCT movie_id, user_id, rating, rated_on, loaded_at FROM movie_ratings
"""

STREAMING_ARRIVAL_VOLUME_SQL = """
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (WHERE rated_on IS NOT NULL AND loaded_at > CAST(rated_on AS TIMESTAMP) + INTERVAL 7 DAY) AS n_late
FROM movie_ratings GROUP BY 1
"""

STREAMING_LATEST_RATINGS_SQL = UPSERT_LATEST_RATINGS_SQL

STREAMING_RATING_LINES_INGEST_SQL = INGEST_RATING_LINES_SQL

STREAMING_FOLLOWER_COUNTS_SQL = """
SELECT user_id, count(DISTINCT follower_id) AS n_followers FROM follows GROUP BY user_id
"""
