"""Writing reports as plain text lines: no header, no quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from reelgraph.functions.text import delimited


def write_report(df: DataFrame, line: Column, path: str, order_by: Sequence[Column] | None = None,
                 single_file: bool = False) -> None:
    """Write one ``line`` per row to ``path``.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in order give the total order.  ``single_file`` merges the
    sorted partitions into one file (for small reports only).
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out = out.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t",
                    order_by: Sequence[Column] | None = None, single_file: bool = False) -> None:
    """Write every column of ``df`` joined by ``sep``; nulls as empty fields."""
    write_report(df, delimited(*df.columns, sep=sep), path, order_by, single_file)
