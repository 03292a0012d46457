"""Points, staff joins, text sources, report sinks and the command line."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgraph import cli
from reelgraph.plans import points, staff
from reelgraph.sources import text
from reelgraph.sources.sinks import write_delimited

CENTROIDS = [(1, 0.0, 0.0), (2, 10.0, 0.0), (3, 0.0, 10.0)]
# Made-up points: a tie between centres 1 and 2, a repeated row, null coordinates.
POINTS = [(1, 1.0, 1.0), (2, 5.0, 0.0), (3, 9.0, 1.0), (3, 9.0, 1.0), (4, None, 2.0),
          (5, 0.5, 9.0), (6, 2.0, None), (7, 11.0, -1.0)]


@pytest.fixture
def point_tables(tables):
    return tables(points=(POINTS, "point_id bigint, x double, y double"),
                  centroids=(CENTROIDS, "centroid_id bigint, x double, y double"))


def test_nearest_and_pairs(spark, point_tables):
    rows = points.nearest_centroids(spark, point_tables).collect()
    assert len(rows) == len(POINTS)
    got = sorted((r.point_id, r.centroid_id) for r in rows)
    assert got == [(1, 1), (2, 1), (3, 2), (3, 2), (4, None), (5, 3), (6, None), (7, 2)]
    pairs = points.point_centroid_pairs(spark, point_tables).collect()
    first = [r for r in pairs if r.point_id == 1][0]
    assert [c.centroid_id for c in first.candidates] == [1, 2, 3]
    assert first.candidates[1].distance == pytest.approx(math.hypot(9, 1))
    nulls = [r for r in pairs if r.point_id == 4][0]
    assert all(c.distance is None for c in nulls.candidates)


def lloyd(pts, centres, rounds=20):
    pts = np.array([(x, y) for _, x, y in pts if x is not None and y is not None])
    ids = [c[0] for c in centres]
    cen = np.array([(c[1], c[2]) for c in centres], dtype=float)
    prev = None
    for _ in range(rounds):
        d = np.sqrt(((pts[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2))
        assign = d.argmin(axis=1)
        counts = np.bincount(assign, minlength=len(ids))
        for k in range(len(ids)):
            if counts[k]:
                cen[k] = pts[assign == k].mean(axis=0)
        if prev is not None and (prev == assign).all():
            break
        prev = assign
    return {ids[k]: (cen[k, 0], cen[k, 1], counts[k]) for k in range(len(ids))}


def test_kmeans_matches_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    p = spark.read.parquet(f"{folder}/points.parquet").select("point_id", "x", "y").collect()
    c = spark.read.parquet(f"{folder}/centroids.parquet").orderBy("centroid_id").collect()
    expected = lloyd([tuple(r) for r in p], [tuple(r) for r in c])
    got = {r.centroid_id: r for r in points.kmeans_centroids(spark, folder).collect()}
    for cid, (x, y, n) in expected.items():
        assert got[cid].n_points == n
        assert got[cid].x == pytest.approx(x) and got[cid].y == pytest.approx(y)
    clusters = points.kmeans_clusters(spark, folder).collect()
    assert len(clusters) == len(p)
    ids = sorted(expected)
    centres = np.array([[got[c].x, got[c].y] for c in ids])
    want = {}
    for r in p:
        if r.x is None or r.y is None:
            want.setdefault(r.point_id, []).append(None)
        else:
            d = np.sqrt(((centres - np.array([r.x, r.y])) ** 2).sum(axis=1))
            want.setdefault(r.point_id, []).append(ids[int(d.argmin())])
    have = {}
    for r in clusters:
        have.setdefault(r.point_id, []).append(r.centroid_id)
    assert {k: sorted(v, key=str) for k, v in have.items()} == {k: sorted(v, key=str) for k, v in want.items()}


STAFF = [("Smith", 1, "23 Park Ave"), ("Jones", 2, "100 Main St"), ("Mary", 1, "35 S. Center Str")]
DEPTS = [("CSE", 1), ("EE", 2)]


def test_staff_examples(spark, tables):
    folder = tables(employees=(STAFF + [("Nobody", None, "x"), ("Lost", 9, "y, z")],
                               "ename string, dno int, address string"),
                    departments=(DEPTS + [("EE2", 2)], "dname string, dno int"))
    lines = sorted(",".join(r) for r in staff.employee_departments(spark, folder).collect())
    assert lines == ["Jones,EE,100 Main St", "Jones,EE2,100 Main St",
                     "Mary,CSE,35 S. Center Str", "Smith,CSE,23 Park Ave"]
    labels = sorted(r.label for r in staff.employee_labels(spark, folder).collect())
    assert labels == ["Jones EE", "Jones EE2", "Mary CSE", "Smith CSE"]
    unmatched = sorted(r.ename for r in staff.unmatched_employees(spark, folder).collect())
    assert unmatched == ["Lost", "Nobody"]


def test_text_scans_and_errors(spark, tmp_path):
    path = tmp_path / "ratings.txt"
    # Made-up lines; the second is deliberately malformed.
    path.write_text("1,2,4,2020-01-01\n1,2,x,2020-01-01\n3,4,5,2020-02-02\r\n")
    dropped = text.scan_ratings(spark, str(path), on_error="drop").collect()
    assert [(r.movie_id, r.rating) for r in dropped] == [(1, 4), (3, 5)]
    nulled = text.scan_ratings(spark, str(path), on_error="null").collect()
    assert [r.rating for r in nulled] == [4, None, 5]
    assert [r.line for r in text.rejects(spark, str(path), text.RATING_FIELDS).collect()] == ["1,2,x,2020-01-01"]
    with pytest.raises(Exception, match="malformed line"):
        text.scan_ratings(spark, str(path)).collect()
    titles = tmp_path / "titles.txt"
    titles.write_text("1,NULL,A, B\n2,1999,Plain")
    t = {r.movie_id: r for r in text.scan_titles(spark, str(titles)).collect()}
    assert t[1].title == "A, B" and t[1].year_raw == "NULL"
    assert text.scan_titles(spark, str(titles), whole_title=False).filter("movie_id = 1").first().title == "A"
    graph = tmp_path / "g.csv"
    graph.write_text("2,1\n3,1\n")
    assert sorted(tuple(r) for r in text.scan_follow_edges(spark, str(graph)).collect()) == [(1, 2), (1, 3)]


def test_delimited_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(2, "b", None), (1, "a, c", 1.5)], "id bigint, s string, v double")
    out = str(tmp_path / "out")
    write_delimited(df, out, sep="\t", order_by=[df.id], single_file=True)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    assert open(os.path.join(out, files[0])).read().splitlines() == ["1\ta, c\t1.5", "2\tb\t"]


def test_command_line_report(spark, tmp_path, data_dir):
    follows_txt = tmp_path / "small-graph.csv"
    follows_txt.write_text("2,1\n3,1\n3,2\n4,2\n4,3\n5,3\n6,4\n1,5\n3,7\n")
    out = str(tmp_path / "hist")
    args = cli.main.__globals__["argparse"].Namespace(
        follows=str(follows_txt), out=out, k=None, max_hops=None, source=None, print=False)
    cli.run(spark, "hop_histogram", args)
    lines = spark.read.text(out).collect()
    assert [r.value for r in lines] == ["(0,1)", "(1,2)", "(2,2)", "(3,1)"]
    out2 = str(tmp_path / "top")
    args2 = cli.main.__globals__["argparse"].Namespace(
        ratings=f"{data_dir}/sf0.001/movie_ratings.parquet",
        titles=f"{data_dir}/sf0.001/movie_titles.parquet", out=out2, k=5, print=False)
    cli.run(spark, "top_titles", args2)
    top = [r.value for r in spark.read.text(out2).collect()]
    assert len(top) == 5 and all("\t" in line and "   " in line for line in top)


def test_command_line_rank_and_staff_lines(spark, tmp_path):
    import argparse

    graph = tmp_path / "g.csv"
    graph.write_text("2,1\n3,1\n3,2\n4,2\n4,3\n5,3\n6,4\n1,5\n3,7\n")
    out = str(tmp_path / "rank")
    cli.run(spark, "pagerank_top", argparse.Namespace(follows=str(graph), out=out, k=3, print=False))
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["           3\t0.262676", "           4\t0.172891", "           6\t0.172502"]
    emp, dep = tmp_path / "e.txt", tmp_path / "d.txt"
    emp.write_text("Smith,1,23 Park Ave\nJones,2,100 Main St\nMary,1,35 S. Center Str, Apt 4\n")
    dep.write_text("CSE,1\nEE,2\n")
    out2 = str(tmp_path / "staff")
    cli.run(spark, "employee_departments",
            argparse.Namespace(employees=str(emp), departments=str(dep), out=out2, print=False))
    assert sorted(r.value for r in spark.read.text(out2).collect()) == [
        "Jones,EE,100 Main St", "Mary,CSE,35 S. Center Str, Apt 4", "Smith,CSE,23 Park Ave"]


def test_centres_in_several_arrays_give_the_same_distances(spark):
    rng = random.Random(8)
    centres = [(i, rng.uniform(-5, 5), rng.uniform(-5, 5)) for i in range(10)]
    rows = [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(60)] + [(None, 1.0)]
    x, y = F.col("x"), F.col("y")
    got = spark.createDataFrame(rows, "x double, y double").select(
        "x", "y", points.nearest(x, y, centres, 3).alias("best"), points.candidates(x, y, centres, 3).alias("all")).collect()
    for r in got:
        assert [(c.centroid_id, c.x, c.y) for c in r["all"]] == centres
        want = None if r.x is None else min((math.hypot(r.x - cx, r.y - cy), i) for i, cx, cy in centres)
        assert r.best is None if want is None else (r.best.centroid_id, r.best.distance) == (want[1], pytest.approx(want[0]))
