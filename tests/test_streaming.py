"""Streaming jobs over files that land between runs, with restarts."""

import datetime as dt
import os
from reelgraph.streaming import jobs
from reelgraph.streaming.io import ChangelogTable, parquet_stream, run_to_end

from table_schemas import RATING_SCHEMA


def land_frame(df, folder, name):
    """Writes ``df`` aside, then moves its data files into the watched folder,
    the way finished files appear in a landing folder."""
    staging = f"{folder}_staging/{name}"
    df.write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in sorted(os.listdir(staging)):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def land(spark, rows, schema, folder, name):
    land_frame(spark.createDataFrame(rows, schema).coalesce(1), folder, name)


def rows_at(day, n, movie=1, late_days=0, rating=4, user0=0):
    d = dt.date(2004, 1, 1) + dt.timedelta(days=day)
    load = dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=late_days)
    return [(movie, user0 + i, rating, d, load) for i in range(n)]


def test_counts_and_means_survive_restarts(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    mout, mckpt = str(tmp_path / "mout"), str(tmp_path / "mck")
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    batches = [rows_at(0, 3) + rows_at(0, 2, movie=2, rating=None),
               rows_at(1, 4, movie=2, rating=2), rows_at(2, 1) + rows_at(2, 1)]
    for i, b in enumerate(batches):
        land(spark, b, RATING_SCHEMA, src, f"part{i}")
        # Each run processes what has landed, then stops; the next run restarts.
        run_to_end(jobs.start_rating_counts(parquet_stream(spark, src, schema), out, ckpt))
        run_to_end(jobs.start_movie_means(parquet_stream(spark, src, schema), mout, mckpt))
    counts = {r.movie_id: r.n_ratings for r in ChangelogTable(spark, out, ["movie_id"]).read().collect()}
    assert counts == {1: 5, 2: 6}
    means = {r.movie_id: (r.n_ratings, r.avg_rating) for r in ChangelogTable(spark, mout, ["movie_id"]).read().collect()}
    assert means == {1: (5, 4.0), 2: (4, 2.0)}
    # A restart with nothing new changes nothing.
    run_to_end(jobs.start_rating_counts(parquet_stream(spark, src, schema), out, ckpt))
    again = {r.movie_id: r.n_ratings for r in ChangelogTable(spark, out, ["movie_id"]).read().collect()}
    assert again == counts


def test_dedup_and_latest_across_batches(spark, tmp_path):
    src = str(tmp_path / "in")
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    first = rows_at(0, 2)
    # Made-up re-delivery: the same records again, much later, plus a
    # re-rating and a late row with an older load time.
    newer = [(1, 0, 1, dt.date(2004, 1, 3), dt.datetime(2004, 1, 3, 9))]
    older = [(1, 1, 5, dt.date(2003, 12, 1), dt.datetime(2003, 12, 2))]
    land(spark, first, RATING_SCHEMA, src, "p0")
    out, ck = str(tmp_path / "dedup"), str(tmp_path / "dck")
    lout, lck = str(tmp_path / "latest"), str(tmp_path / "lck")
    run_to_end(jobs.start_dedup_ratings(parquet_stream(spark, src, schema), out, ck))
    run_to_end(jobs.start_latest_ratings(parquet_stream(spark, src, schema), lout, lck))
    land(spark, first + newer + older, RATING_SCHEMA, src, "p1")
    run_to_end(jobs.start_dedup_ratings(parquet_stream(spark, src, schema), out, ck))
    run_to_end(jobs.start_latest_ratings(parquet_stream(spark, src, schema), lout, lck))
    distinct = spark.read.parquet(out).collect()
    assert len(distinct) == 4
    latest = {(r.movie_id, r.user_id): r.rating for r in
              ChangelogTable(spark, lout, ["movie_id", "user_id"]).read().collect()}
    assert latest == {(1, 0): 1, (1, 1): 4}


def test_watermark_drops_rows_past_the_bound(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    land(spark, rows_at(0, 2) + rows_at(1, 1), RATING_SCHEMA, src, "p0")
    run_to_end(jobs.start_daily_counts_watermark(parquet_stream(spark, src, schema), out, ck, lateness_days=5))
    land(spark, rows_at(20, 1), RATING_SCHEMA, src, "p1")
    run_to_end(jobs.start_daily_counts_watermark(parquet_stream(spark, src, schema), out, ck, lateness_days=5))
    # Day 1 arrives again after the watermark moved past it: dropped.
    land(spark, rows_at(1, 3, user0=10, late_days=30), RATING_SCHEMA, src, "p2")
    run_to_end(jobs.start_daily_counts_watermark(parquet_stream(spark, src, schema), out, ck, lateness_days=5))
    land(spark, rows_at(40, 1), RATING_SCHEMA, src, "p3")
    run_to_end(jobs.start_daily_counts_watermark(parquet_stream(spark, src, schema), out, ck, lateness_days=5))
    days = {str(r.rated_on): r.n_ratings for r in spark.read.parquet(out).collect()}
    assert days == {"2004-01-01": 2, "2004-01-02": 1, "2004-01-21": 1}


def test_follower_counts_ignore_repeats(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "user_id bigint, follower_id bigint"
    land(spark, [(1, 2), (1, 3)], schema, src, "p0")
    stream_schema = spark.createDataFrame([], schema).schema
    run_to_end(jobs.start_follower_counts(parquet_stream(spark, src, stream_schema), out, ck))
    land(spark, [(1, 2), (1, 4), (2, 1)], schema, src, "p1")
    run_to_end(jobs.start_follower_counts(parquet_stream(spark, src, stream_schema), out, ck))
    got = {r.user_id: r.n_followers for r in ChangelogTable(spark, out, ["user_id"]).read().collect()}
    assert got == {1: 3, 2: 1}
