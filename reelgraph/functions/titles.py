"""Title catalog columns: release year and the three title forms.

The catalog is raw text.  A release year counts only when it is one to four
ASCII digits and nothing else (no spaces, signs or decimal points).  Titles
may carry commas; the reports show them in three forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_PATTERN = r"^[0-9]{1,4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(year_raw: Column | str) -> Column:
    """The year as an INT, or null when the text is not a plain number."""
    raw = _col(year_raw)
    return F.when(raw.rlike(YEAR_PATTERN), raw.cast("int"))


def release_year_or_zero(year_raw: Column | str) -> Column:
    """The year as an INT, with 0 standing for an unknown year."""
    return F.coalesce(release_year(year_raw), F.lit(0))


def title_whole(title: Column | str) -> Column:
    """The title with trailing commas removed; inner commas stay."""
    return F.regexp_replace(_col(title), r",+\z", "")


def title_first(title: Column | str) -> Column:
    """The title cut before its first comma (the whole title if it has none)."""
    return F.substring_index(_col(title), ",", 1)


def title_plain(title: Column | str) -> Column:
    """The title with every comma removed."""
    return F.regexp_replace(_col(title), ",", "")
