"""Command-line entry points for the report jobs.

    python -m reelgraph JOB --ratings PATH --titles PATH ... --out FOLDER

Inputs are Parquet (``*.parquet``) or headerless comma-separated text read by
position.  Each job writes its report lines (or, for nested results, Parquet)
to the output folder.  ``--print`` also prints small reports.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.text import delimited, fixed
from reelgraph.operators import graph as G
from reelgraph.plans import feed as feed_plans
from reelgraph.plans import follows as follow_plans
from reelgraph.plans import points as point_plans
from reelgraph.plans import quality as quality_plans
from reelgraph.plans import ratings as rating_plans
from reelgraph.plans import staff as staff_plans
from reelgraph.session import get_session
from reelgraph.sources import text
from reelgraph.sources.sinks import write_report

TEXT_FIELDS = {
    "ratings": text.RATING_FIELDS, "titles": text.TITLE_FIELDS, "follows": text.EDGE_FIELDS,
    "edges": text.WEIGHTED_FIELDS, "employees": text.EMPLOYEE_FIELDS,
    "departments": text.DEPARTMENT_FIELDS, "points": text.POINT_FIELDS,
    "centroids": text.CENTROID_FIELDS,
}
REST_IN_LAST = {"titles", "employees"}


def _hops(args) -> int:
    return follow_plans.MAX_HOPS if args.max_hops is None else args.max_hops


def load(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A table from Parquet, or from delimited text with the kind's schema."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return text.scan_delimited(spark, path, TEXT_FIELDS[kind], rest_in_last=kind in REST_IN_LAST)


@dataclass
class Job:
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    line: Callable[[], Column] | None
    order: Callable[[], list[Column]] | None = None
    single_file: bool = False


def _edges(f: DataFrame) -> DataFrame:
    return G.follow_edges(f)


def _weighted(e: DataFrame) -> DataFrame:
    return e.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight")


JOBS: dict[str, Job] = {
    "movie_rating_counts": Job(
        ("ratings",), lambda r, a: rating_plans.rating_counts(r),
        lambda: delimited("movie_id", "n_ratings"), lambda: [F.col("movie_id")]),
    "movie_year_means": Job(
        ("ratings",), lambda r, a: rating_plans.yearly_means(r),
        lambda: delimited("movie_year", "avg_rating"), lambda: [F.col("movie_year")]),
    "title_means_report": Job(
        ("ratings", "titles"), lambda r, t, a: rating_plans.title_report(r, t),
        lambda: F.concat_ws("  ", F.concat(F.col("year_raw"), F.lit(": "), F.col("title")),
                            F.col("avg_rating").cast("string")),
        lambda: [F.col("movie_id")]),
    "title_means_labeled": Job(
        ("ratings", "titles"), lambda r, t, a: rating_plans.labeled_means(r, t),
        lambda: delimited("label", "avg_rating")),
    "ranked_titles": Job(
        ("ratings", "titles"), lambda r, t, a: rating_plans.ranked_title_rows(r, t),
        lambda: F.concat(fixed("avg_rating", 2), F.lit("\t"), F.col("label")),
        lambda: [F.col("position")], single_file=True),
    "top_titles": Job(
        ("ratings", "titles"), lambda r, t, a: rating_plans.best_title_groups(r, t, a.k or 100),
        lambda: F.concat(fixed("avg_rating", 3), F.lit("\t"), F.col("year").cast("string"),
                         F.lit("   "), F.col("title")),
        lambda: [F.col("position")], single_file=True),
    "employee_departments": Job(
        ("employees", "departments"),
        lambda e, d, a: staff_plans.staff_pairs(e, d).select("ename", "dname", "address"),
        lambda: delimited("ename", "dname", "address", sep=",")),
    "employee_labels": Job(
        ("employees", "departments"),
        lambda e, d, a: staff_plans.staff_pairs(e, d).select(
            F.concat("ename", F.lit(" "), "dname").alias("label")),
        lambda: F.col("label")),
    "hop_distances": Job(
        ("follows",), lambda f, a: G.hop_distances(_edges(f), follow_plans.SOURCES, _hops(a)),
        lambda: delimited("id", "distance")),
    "hop_histogram": Job(
        ("follows",),
        lambda f, a: follow_plans.histogram_of(G.hop_distances(_edges(f), follow_plans.SOURCES,
                                                               _hops(a))),
        lambda: F.format_string("(%d,%d)", F.col("distance"), F.col("n_vertices")),
        lambda: [F.col("distance")], single_file=True),
    "pagerank_top": Job(
        ("follows",),
        lambda f, a: _top_ranks(G.pagerank(_edges(f)), a.k or 30),
        lambda: F.format_string("%12d\t%.6f", F.col("id"), F.col("rank")),
        lambda: [F.col("position")], single_file=True),
    "shortest_paths": Job(
        ("edges",), lambda e, a: G.shortest_paths(_weighted(e), a.source if a.source is not None else 42),
        lambda: delimited("id", "distance")),
    "point_centroid_pairs": Job(
        ("points", "centroids"),
        lambda p, c, a: p.select("point_id", "x", "y", point_plans.candidates(
            F.col("x"), F.col("y"), point_plans.centre_list(c)).alias("candidates")),
        None),
}


def _top_ranks(ranks: DataFrame, k: int) -> DataFrame:
    from reelgraph.operators.ranking import top_k

    best = top_k(ranks.withColumn("_r9", F.round("rank", 9)), k, [F.desc("_r9"), F.asc("id")])
    return best.select("position", "id", "rank")


def _write_jobs(spark: SparkSession, job_name: str, args: argparse.Namespace) -> bool:
    """Jobs that write tables rather than report lines."""
    if job_name == "load_follow_edges":
        edges = load(spark, args.follows, "follows").select(
            F.col("follower_id").alias("src_id"), F.col("user_id").alias("dst_id"))
        edges.write.mode("overwrite").parquet(args.out)
    elif job_name == "ingest_rating_lines":
        result = feed_plans.ingest(spark.read.parquet(args.lines), args.out)
        print(f"loaded {result.n_loaded} lines, quarantined {result.n_quarantined}")
    elif job_name == "clean_ratings":
        quality_plans.write_clean_ratings(load(spark, args.ratings, "ratings"), args.out)
    elif job_name == "restartable_hop_distances":
        if not args.state:
            raise SystemExit("restartable_hop_distances needs --state")
        edges = _edges(load(spark, args.follows, "follows"))
        result = follow_plans.restartable_distances(edges, args.state, follow_plans.SOURCES,
                                                    _hops(args))
        write_report(result, delimited("id", "distance"), args.out)
    else:
        return False
    return True


WRITE_JOBS = ["load_follow_edges", "ingest_rating_lines", "clean_ratings", "restartable_hop_distances"]


def run(spark: SparkSession, job_name: str, args: argparse.Namespace) -> DataFrame | None:
    if _write_jobs(spark, job_name, args):
        return None
    job = JOBS[job_name]
    frames = []
    for kind in job.inputs:
        path = getattr(args, kind)
        if path is None:
            raise SystemExit(f"{job_name} needs --{kind}")
        frames.append(load(spark, path, kind))
    result = job.build(*frames, args)
    if job.line is None:
        result.write.mode("overwrite").parquet(args.out)
        return result
    order = job.order() if job.order else None
    write_report(result, job.line(), args.out, order, job.single_file)
    if args.print:
        for row in spark.read.text(args.out).collect():
            print(row.value)
    return result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelgraph", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*JOBS, *WRITE_JOBS]))
    for kind in TEXT_FIELDS:
        parser.add_argument(f"--{kind}", help=f"{kind} table (.parquet or delimited text)")
    parser.add_argument("--lines", help="raw feed table (.parquet with file_name, line_no, line)")
    parser.add_argument("--state", help="state folder of a restartable job")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--k", type=int, help="rows to keep in top-k reports")
    parser.add_argument("--max-hops", dest="max_hops", type=int)
    parser.add_argument("--source", type=int, help="source vertex of shortest paths")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--print", action="store_true", help="print the written lines")
    args = parser.parse_args(argv)
    spark = get_session(f"reelgraph-{args.job}", master=args.master)
    run(spark, args.job, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
