"""Validity periods and running context of ratings, on rows worked out by hand."""

from datetime import date, datetime

from reelgraph.plans import history

SCHEMA = "movie_id bigint, user_id bigint, rating int, rated_on date, loaded_at timestamp_ntz"


def row(rating, day, loaded, movie=1, user=1):
    return movie, user, rating, day and date(2004, 1, day), datetime(2004, 2, 1 + loaded // 24, loaded % 24, 0, 0, loaded)


def test_periods(spark):
    rows = [row(3, 1, 5), row(3, 1, 5),             # delivered twice
            row(3, 4, 6),                           # the same stars again: no new period
            row(5, 9, 2), row(2, 9, 1),             # the last to arrive counts
            row(3, 12, 0), row(None, 13, 9), row(1, None, 9),
            row(4, 2, 3, user=2)]
    rows.append((1, 1, 1, date(1900, 1, 1), datetime(2004, 3, 1)))
    got = sorted(tuple(r) for r in history.periods(spark.createDataFrame(rows, SCHEMA)).collect())
    day = lambda d: d and date(2004, 1, d)
    assert sorted(got, key=str) == sorted(
        [(1, 1, 3, day(1), day(9)), (1, 1, 5, day(9), day(12)), (1, 1, 3, day(12), None), (1, 2, 4, day(2), None)], key=str)


def test_context_counts_only_what_arrived_before(spark):
    rows = [row(4, 1, 0), row(2, 1, 0, user=2), row(2, 1, 0, user=2),       # arrived together
            row(5, 1, 1), row(1, 1, 30, movie=2), row(None, 1, 2), row(3, None, 50)]
    got = {(r.movie_id, r.user_id, r.rating): tuple(r)[5:]
           for r in history.in_context(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 1, 4): (0, None, 0, None), (1, 2, 2): (0, None, 0, None), (1, 1, 5): (3, 8 / 3, 1, 4.0),
                   (2, 1, 1): (0, None, 2, 4.5), (1, 1, 3): (4, 13 / 4, 3, 10 / 3)}


def test_context_runs_on_from_month_to_month(spark):
    rows = [(1, user, stars, date(2004, 1, 1), datetime(2004 + month // 12, month % 12 + 1, 3, 0, 0, second))
            for month, second, user, stars in [(0, 0, 1, 5), (0, 1, 2, 3), (2, 0, 1, 1), (2, 0, 1, 2), (11, 0, 2, 4), (12, 0, 1, 4)]]
    got = sorted(tuple(r)[4:] for r in history.in_context(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [r[1:] for r in got] == [(0, None, 0, None), (1, 5.0, 0, None), (2, 4.0, 1, 5.0), (2, 4.0, 1, 5.0),
                                    (4, 11 / 4, 1, 3.0), (5, 3.0, 3, 8 / 3)]


def test_context_never_deals_ratings_out_by_moment(spark):
    # Nearly every rating has a moment of its own, so each such exchange moves the whole table again.
    plan = history.in_context(spark.createDataFrame([row(4, 1, 0)], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert exchanges and not [line for line in exchanges if "loaded_at" in line.split("hashpartitioning(")[1]]


def test_no_ratings(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert history.periods(none).collect() == history.in_context(none).collect() == []
