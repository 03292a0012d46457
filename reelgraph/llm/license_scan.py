"""Licence scan by canonical digest.

A text and every known licence are brought to one canonical form: lower case,
copyright lines dropped, equivalent spellings unified, everything but letters
and digits turned into single spaces.  The digests of the whole text and of each
of its lines are then hash-joined to the digests of the known licences, so only
entire texts or entire lines match.  Line breaks and the parties that a text names
make no difference to the digest of a whole text.  The table of known digests holds a few
hundred rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.license_texts import known_licenses
from reelgraph.sources.tables import read_table

#: A notice such as "Copyright 2001 Somebody", but no sentence of a licence that goes on with "copyright" in a new line.
COPYRIGHT_LINE = (r"^\s*(copyright(:|\s)(?!\s*(notices?|holders?|owners?|ownership|licen[sc]es?|disclaimer|laws?|interest|statement|"
                  r"rights|permission|treaty|doctrines|resulting|including|and|or|on|if|are|in|the software|the library)\b)"
                  r"|\(c\)(?=.*\b\d{4}\b)|©).*")
#: Who made the software, in canonical form, between the words that licences put around it.
PARTY = r"\b(neither the name of|software is provided by|in no event shall) .{1,150}? (nor the names?|as is|be liable)\b"
#: Spellings that licence texts use for the same word.
SPELLINGS = [("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
             ("acknowledgement", "acknowledgment"), ("per cent", "percent"), ("copyright holder", "copyright owner"),
             ("https://", "http://")]


def canonical_line(line: Column) -> Column:
    out = F.regexp_replace(F.lower(line), COPYRIGHT_LINE, "")
    for spelling, same in SPELLINGS:
        out = F.replace(out, F.lit(spelling), F.lit(same))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def canonical_text(lines: Column) -> Column:
    """The whole text of canonical ``lines``, where a spelling or a party can go over a line's end."""
    out = F.array_join(lines, " ")
    for spelling, same in SPELLINGS:
        if " " in spelling:
            out = F.replace(out, F.lit(spelling), F.lit(same))
    return F.regexp_replace(out, PARTY, "$1 $2")


def digests(docs: DataFrame) -> DataFrame:
    """doc_id with one row for its whole text and one for each different line."""
    lines = docs.select("doc_id", F.filter(
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), canonical_line),
        lambda x: x != "").alias("lines"))
    whole = F.struct(F.xxhash64(canonical_text(F.col("lines"))).alias("digest"), F.lit(True).alias("whole"))
    each = F.transform(F.array_distinct("lines"),
                       lambda x: F.struct(F.xxhash64(x).alias("digest"), F.lit(False).alias("whole")))
    return lines.select("doc_id", F.explode(F.concat(F.array(whole), each)).alias("d")).select("doc_id", "d.*")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per doc_id: the sorted ids of the licences it states, and of a licence
    that its whole text equals.

    ``known`` has license_id and text and defaults to the bundled licences.  Documents
    without a match, null and empty texts have an empty list; rows that share a doc_id
    are scanned together.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(known_licenses(), "license_id string, text string")
    table = (digests(known.select(F.col("license_id").alias("doc_id"), "text")).filter("whole")
             .select(F.col("doc_id").alias("license_id"), "digest").distinct())
    matched = digests(docs.select("doc_id", "text")).join(F.broadcast(table), "digest", "left")
    return matched.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license_id")).alias("license_ids"),
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("whole_text_license"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """``scan_licenses`` of the ``documents`` table."""
    return scan_licenses(read_table(spark, folder, "documents", "doc_id", "text"))
