"""Rendering typed rows as report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delimited(*cols: Column | str, sep: str = "\t") -> Column:
    """Fields joined by ``sep``; a null field is written as empty text.

    No quoting or escaping, like the plain text the reports have always been.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws(sep, *parts)


def fixed(value: Column | str, places: int) -> Column:
    """A number with exactly ``places`` decimals."""
    return F.format_string(f"%.{places}f", F.col(value) if isinstance(value, str) else value)
