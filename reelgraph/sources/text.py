"""Headerless, unquoted delimited text, read by position.

Fields are split on the delimiter and cast to the declared types.  The last
field may take the rest of the line (titles and addresses may hold commas).
A row whose fields do not parse is handled by ``on_error``:

* ``"fail"``: the job stops at the first such row, naming it;
* ``"drop"``: the row is skipped (``rejects`` lists those rows);
* ``"null"``: the row is kept with the bad fields set to null.

Parsing uses built-in string functions only, so it runs inside generated code
and splits across as many tasks as the input has splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.feed import rows_where
from reelgraph.operators.graph import follow_edges

Field = tuple[str, str]

RATING_FIELDS: list[Field] = [("movie_id", "bigint"), ("user_id", "bigint"), ("rating", "int"),
                              ("rated_on", "date")]
TITLE_FIELDS: list[Field] = [("movie_id", "bigint"), ("year_raw", "string"), ("title", "string")]
EDGE_FIELDS: list[Field] = [("user_id", "bigint"), ("follower_id", "bigint")]
WEIGHTED_FIELDS: list[Field] = [("src_id", "bigint"), ("dst_id", "bigint"), ("weight", "double")]
EMPLOYEE_FIELDS: list[Field] = [("ename", "string"), ("dno", "int"), ("address", "string")]
DEPARTMENT_FIELDS: list[Field] = [("dname", "string"), ("dno", "int")]
POINT_FIELDS: list[Field] = [("point_id", "bigint"), ("x", "double"), ("y", "double")]
CENTROID_FIELDS: list[Field] = [("centroid_id", "bigint"), ("x", "double"), ("y", "double")]

_BAD = "_bad"


def _typed(parts: Column, fields: Sequence[Field]) -> tuple[list[Column], Column]:
    cols, bad = [], F.size(parts) < F.lit(len(fields))
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        value = raw if dtype == "string" else raw.try_cast(dtype)
        cols.append(value.alias(name))
        if dtype != "string":
            bad = bad | (raw.isNotNull() & value.isNull())
    return cols, bad


def scan_delimited(spark: SparkSession, path: str, fields: Sequence[Field], sep: str = ",",
                   rest_in_last: bool = False, on_error: str = "fail") -> DataFrame:
    """Read delimited text by position (see the module docstring)."""
    if on_error not in ("fail", "drop", "null"):
        raise ValueError("on_error must be 'fail', 'drop' or 'null'")
    lines = spark.read.text(path)
    clean = F.regexp_replace("value", r"\r\z", "")
    limit = len(fields) if rest_in_last else -1
    parts = F.split(clean, _quote(sep), limit)
    cols, bad = _typed(parts, fields)
    if not rest_in_last:
        bad = bad | (F.size(parts) > F.lit(len(fields)))
    rows = lines.filter(clean != "").select(*cols, bad.alias(_BAD), F.col("value").alias("_line"))
    names = [n for n, _ in fields]
    if on_error == "drop":
        return rows_where(rows, ~F.col(_BAD)).select(*names)
    if on_error == "fail":
        for first in rows_where(rows, F.col(_BAD)).take(1):  # before any row is returned
            raise ValueError(f"malformed line: {first['_line']}")
    return rows.select(*names)


def rejects(spark: SparkSession, path: str, fields: Sequence[Field], sep: str = ",",
            rest_in_last: bool = False) -> DataFrame:
    """The lines ``scan_delimited(..., on_error="drop")`` would skip, as ``line``."""
    lines = spark.read.text(path)
    clean = F.regexp_replace("value", r"\r\z", "")
    limit = len(fields) if rest_in_last else -1
    parts = F.split(clean, _quote(sep), limit)
    _, bad = _typed(parts, fields)
    if not rest_in_last:
        bad = bad | (F.size(parts) > F.lit(len(fields)))
    return lines.filter((clean != "") & bad).select(F.col("value").alias("line"))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def scan_ratings(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """``movie_id,user_id,rating,yyyy-MM-dd`` lines."""
    return scan_delimited(spark, path, RATING_FIELDS, on_error=on_error)


def scan_titles(spark: SparkSession, path: str, whole_title: bool = True, on_error: str = "drop") -> DataFrame:
    """``movie_id,year,title`` lines; the title is the rest of the line, or only
    its part before the first comma when ``whole_title`` is false."""
    t = scan_delimited(spark, path, TITLE_FIELDS, rest_in_last=True, on_error=on_error)
    return t if whole_title else t.withColumn("title", F.substring_index("title", ",", 1))


def scan_edges(spark: SparkSession, path: str) -> DataFrame:
    """``user,follower`` lines as ``user_id, follower_id`` (the second field is
    the edge's start); see ``follow_edges`` for the directed form."""
    return scan_delimited(spark, path, EDGE_FIELDS)


def scan_follow_edges(spark: SparkSession, path: str) -> DataFrame:
    """``user,follower`` lines as directed edges ``src`` -> ``dst``."""
    return follow_edges(scan_edges(spark, path))
