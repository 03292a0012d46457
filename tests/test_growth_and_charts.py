"""Charts and the growth of the follower graph, on small tables worked out by hand or by brute force."""

import random
from datetime import date, datetime, timedelta

from reelgraph.plans import charts, growth

RATED = "movie_id bigint, user_id bigint, rated_on date"
LOADED = "user_id bigint, follower_id bigint, loaded_at timestamp_ntz"


def test_charts_remember_earlier_weeks(spark):
    monday = date(2004, 3, 1)
    rows = []
    for week, movies in {0: {1: 3, 2: 2, 3: 2}, 1: {2: 3, 1: 2}, 3: {1: 1, 3: 1}}.items():
        for movie, raters in movies.items():
            for user in range(raters):
                rows += [(movie, user, monday + timedelta(7 * week + user * 3))] * 2
    rows += [(9, user, day) for user in range(9) for day in (None, date(1900, 1, 1))]
    got = charts.chart_positions(spark.createDataFrame(rows, RATED), 2)
    weeks = [((r.week - monday).days // 7, *tuple(r)[1:]) for r in got.orderBy("week", "position").collect()]
    assert weeks == [(0, 1, 1, 3, None, 1, 1), (0, 2, 2, 2, None, 2, 1),
                     (1, 1, 2, 3, 2, 1, 2), (1, 2, 1, 2, 1, 1, 2),
                     (3, 1, 1, 1, None, 1, 3), (3, 2, 3, 1, None, 2, 1)]


def reached(edges, sources, max_hops):
    """Breadth-first distances over the follows that are there."""
    out = {s: 0 for s in sources if any(a == s for a, _ in edges)}
    for hop in range(max_hops):
        for a, b in edges:
            if out.get(a) == hop:
                out.setdefault(b, hop + 1)
    return out


def test_history_equals_a_search_after_every_load(spark, tables):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(40), datetime(2001, 1, 1 + k // 6)) for k in range(150)]
    folder = tables(follow_loads=(rows + rows[:9], LOADED))
    want, before = set(), {}
    for day in sorted({r[2] for r in rows}):
        now = reached({(f, u) for u, f, t in rows if t <= day}, (3, 5), 4)
        want |= {(v, day, d) for v, d in now.items() if d < before.get(v, 99)}
        before = now
    got = [tuple(r) for r in growth.hop_history(spark, folder, (3, 5), 4).collect()]
    assert len(got) == len(want) and set(got) == want


def test_accuracy_of_most_followed_accounts(spark, tables):
    early, late = datetime(2005, 5, 1), datetime(2006, 5, 1)
    # 1 has three followers, 2 and 3 have two, 4 has one
    known = [(1, 2), (1, 3), (1, 4), (2, 1), (2, 4), (3, 1), (3, 9), (4, 9), (7, 7)]
    new = [(3, 2), (4, 4), (2, 9), (4, 8), (1, 2)]
    folder = tables(follow_loads=([(*p, early) for p in known] + [(*p, late) for p in new], LOADED))
    rows = {r.predictor: r for r in growth.suggestion_accuracy(spark, folder, k=1).collect()}
    popular = rows["most_followed"]     # 2 is shown 3, 9 is shown 1, 8 is shown 1
    assert (popular.n_accounts, popular.n_new, popular.n_suggested, popular.n_hits) == (3, 3, 3, 1)
    friends = rows["suggestions"]       # 2 follows 1, who follows 2 and 3; 9 follows 3 and 4, who follow 1
    assert (friends.n_suggested, friends.n_hits, friends.precision) == (2, 1, 0.5)


def test_nothing_loaded(spark, tables):
    folder = tables(follow_loads=([], LOADED))
    assert growth.hop_history(spark, folder).count() == 0
    rows = growth.suggestion_accuracy(spark, folder).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, None, None)] * 2
    assert charts.chart_positions(spark.createDataFrame([], RATED)).count() == 0
