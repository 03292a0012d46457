"""Tables as folders of part files, hot accounts, and state that belongs to its run."""

import re
import tracemalloc

import numpy as np
import pytest

from reelgraph.operators import graph as G
from reelgraph.plans import catalog, follows, ratings
from reelgraph.sources import text
from reelgraph.streaming import jobs
from table_schemas import RATING_SCHEMA, TITLE_SCHEMA


def test_streams_read_folders_of_part_files(spark, tmp_path):
    rows = [(m, u, 3, None, None) for m in range(3) for u in range(m + 2)]
    df = spark.createDataFrame(rows, RATING_SCHEMA).selectExpr(
        "movie_id", "user_id", "rating", "date'2001-01-01' AS rated_on", "timestamp_ntz'2001-01-01 10:00:00' AS loaded_at")
    df.repartition(3).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    got = {tuple(r) for r in jobs.streaming_rating_counts(spark, str(tmp_path)).collect()}
    assert got == {tuple(r) for r in ratings.movie_rating_counts(spark, str(tmp_path)).collect()} and len(got) == 3


def test_unrated_titles_aggregate_ratings_before_the_join(spark, tables):
    folder = tables(movie_ratings=([(1, u, 5, None, None) for u in range(9)], RATING_SCHEMA),
                    movie_titles=([(1, "1999", "Rated"), (2, "2000", "Unrated")], TITLE_SCHEMA))
    df = catalog.unrated_titles(spark, folder)
    assert [r.title for r in df.collect()] == ["Unrated"]
    assert "Aggregate" in df._jdf.queryExecution().optimizedPlan().toString()


def test_suggestions_with_split_accounts(spark):
    links = {(a, 0) for a in range(1, 8)} | {(0, c) for c in range(5, 12)} | {(1, 2), (2, 9), (3, 2)}
    e = spark.createDataFrame(sorted(links), "src bigint, dst bigint")
    score = {}
    for a, b in links:
        for b2, c in links:
            if b == b2 and c != a and (a, c) not in links:
                score[a, c] = score.get((a, c), 0) + 1
    got = {(r.account_id, r.suggested_id): r.score for r in follows.suggestions(e, 100, max_paths=2).collect()}
    assert got == score


def _joined_rows(node, kind="Join"):
    """The most rows that any join of an executed plan made."""
    inner = [getattr(node, m)() for m in {"AdaptiveSparkPlanExec": ["executedPlan"], "ShuffleQueryStageExec": ["plan"], "ResultQueryStageExec": ["plan"],
                                          "BroadcastQueryStageExec": ["plan"]}.get(node.getClass().getSimpleName(), [])]
    below = inner + [node.children().apply(i) for i in range(node.children().size())]
    own = node.metrics().apply("numOutputRows").value() if kind in node.nodeName() else 0
    return max([own, *(_joined_rows(n, kind) for n in below)])


def test_suggestions_do_not_form_every_path_through_a_hub(spark):
    links = [(a, 0) for a in range(1, 401)] + [(0, c) for c in range(301, 701)] + [(1, 2), (2, 500), (3, 301), (3, 302)]
    df = follows.suggestions(spark.createDataFrame(links, "src bigint, dst bigint"), 3)
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.account_id, r.position)):
        got.setdefault(r.account_id, []).append((r.suggested_id, r.score))
    assert got[1] == [(500, 2), (301, 1), (302, 1)]
    assert got[3] == [(303, 1), (304, 1), (305, 1)] and got[301] == [(302, 1), (303, 1), (304, 1)] and len(got) == 400
    assert _joined_rows(df._jdf.queryExecution().executedPlan()) < 20_000     # of 160,000 paths


@pytest.mark.parametrize("max_hubs", [0, 2, 16])
def test_suggestions_are_the_same_with_any_number_of_hubs(spark, max_hubs):
    links = {(a, b) for a in range(40) for b in range(40) if a != b and (a * 7 + b * b) % (3 if b < 4 or a < 4 else 17) == 0}
    paths = {}
    for a, b in links:
        for b2, c in links:
            if b == b2 and c != a and (a, c) not in links:
                paths.setdefault(a, {}).setdefault(c, []).append(b)
    want = {(a, i + 1, c, -n) for a, found in paths.items()
            for i, (n, c) in enumerate(sorted((-len(mids), c) for c, mids in found.items())[:4])}
    e = spark.createDataFrame(sorted(links), "src bigint, dst bigint")
    assert {tuple(r) for r in follows.suggestions(e, 4, max_paths=20, max_hubs=max_hubs).collect()} == want
    few = follows.suggestions(e, 4, max_paths=20, max_hubs=max_hubs, accounts=spark.range(5, 9).toDF("src"))
    assert {tuple(r) for r in few.collect()} == {r for r in want if 5 <= r[0] < 9}


def test_restartable_state_belongs_to_its_run(spark, tmp_path):
    e = spark.createDataFrame([(i, i + 1) for i in range(1, 8)], "src bigint, dst bigint")
    state = str(tmp_path / "state")
    assert follows.restartable_distances(e, state, [1], 5).count() == 6
    assert follows.restartable_distances(e, state, [1], 2).count() == 3
    with pytest.raises(ValueError, match="other sources"):
        follows.restartable_distances(e, state, [4], 5)
    with pytest.raises(ValueError, match="other sources"):
        follows.restartable_distances(e.filter("src < 5"), state, [1], 5)


def test_strict_text_returns_no_row_of_a_bad_file(spark, tmp_path):
    path = tmp_path / "ratings.txt"
    path.write_text("1,2,3,2001-01-01\n" * 50 + "1,2,x,2001-01-01\n")
    with pytest.raises(ValueError, match="1,2,x"):
        text.scan_ratings(spark, str(path)).take(1)


def test_small_generated_graphs_keep_the_degree_distribution(spark):
    n = 30
    edges = G.lognormal_edges(spark.range(n), n, seed=5)
    degrees = [r["count"] for r in edges.groupBy("src").count().collect()]
    assert max(degrees) < n and degrees.count(n - 1) <= 4


def test_growth_and_retention_of_small_tables(spark, tables):
    folder = tables(
        follow_loads=([(1, 2, "2001-01-01"), (1, 2, "2001-01-01"), (1, 3, "2001-02-01"), (1, 2, "2001-02-01"),
                       (1, 1, "2001-02-01")], "user_id bigint, follower_id bigint, loaded_at string"),
        days=([(1, "2001-01-30"), (1, "2001-03-01"), (2, "2001-01-02"), (3, "2001-03-05"), (4, "1900-01-01"), (5, None)],
              "user_id bigint, day string"))
    assert sorted(tuple(r) for r in follows.follower_growth(spark, folder).collect()) == [
        (1, "2001-01-01", 1, 1), (1, "2001-02-01", 2, 3)]
    (spark.read.parquet(f"{folder}/days.parquet").selectExpr("user_id", "CAST(day AS date) AS rated_on")
          .write.parquet(f"{folder}/movie_ratings.parquet"))
    rows = {(str(r.cohort_month), r.months_since): (r.n_active, r.cohort_size, r.retention)
            for r in ratings.rater_retention(spark, folder).collect()}
    assert rows == {("2001-01-01", 0): (2, 2, 1.0), ("2001-01-01", 2): (1, 2, 0.5), ("2001-03-01", 0): (1, 1, 1.0)}


def test_graph_loops_without_broadcasts_give_the_same_distances(spark):
    edges = G.lognormal_edges(spark.range(60), 60, mu=0.7, sigma=0.5, seed=2)
    for loop in (lambda n: G.shortest_paths(edges, 1, max_broadcast_rows=n),
                 lambda n: G.hop_distances(edges, [1, 2], max_broadcast_rows=n)):
        small, shuffled = (sorted(tuple(r) for r in loop(n).collect()) for n in (1_000_000, 0))
        assert small == shuffled and len(small) > 10


def test_components_never_gather_the_links_of_a_hub(spark, monkeypatch):
    rounds, write = [], G.next_round
    monkeypatch.setattr(G, "next_round", lambda df: rounds.append(df) or write(df))
    links = [(0, k) for k in range(1, 401)] + [(k, k + 1) for k in range(500, 505)] + [(900, k) for k in range(600, 700)]
    e = spark.createDataFrame(links, "src bigint, dst bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r.id: r.component_id for r in G.connected_components(e, max_edges_per_task=50).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {v: 0 if v < 500 else 500 if v < 600 else 600 for link in links for v in link}
    assert max(_joined_rows(df._jdf.queryExecution().executedPlan(), "SortMergeJoin") for df in rounds) < 200


def test_components_linked_by_vertices_between_hubs(spark):
    e = spark.createDataFrame([(5, 3), (5, 1), (6, 3), (6, 2)], "src bigint, dst bigint")
    assert {tuple(r) for r in G.connected_components(e).collect()} == {(v, 1) for v in (1, 2, 3, 5, 6)}


def test_components_look_at_both_ends_of_few_links(spark, monkeypatch):
    rounds, write = [], G.next_round
    monkeypatch.setattr(G, "next_round", lambda df: rounds.append(df) or write(df))
    e = spark.createDataFrame([(hub, k) for hub in range(10) for k in range(100, 400)], "src bigint, dst bigint")
    assert {tuple(r) for r in G.connected_components(e).collect()} == {(v, 0) for v in (*range(10), *range(100, 400))}
    assert max(_joined_rows(df._jdf.queryExecution().executedPlan(), "Generate") for df in rounds) < 1000   # of 3,000 links
