"""Line-first quality rules.

A document is cleaned line by line: lines without any sentence mark, lines made
of navigation separators or symbol noise, and short boilerplate lines go.  The marks
of all scripts count; a line of Thai or Lao, which write none, needs enough letters.  Then
the document is rejected when the removed lines held more than ``MAX_LOST`` of
its text.  Before that, a document fails outright when it has fewer than
``MIN_WORDS`` words or when more than ``MAX_REPEATED`` percent of its words lie
in word windows that occur again in the same text.

Everything is a column expression over one row, so no text is ever shuffled.
Words are runs of characters other than the space and tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30       # percent of the words
MAX_LOST = 0.5          # share of the text in removed lines
SEPARATORS = "|»›•·"
BOILERPLATE_WORDS = 30  # longer lines are prose that mentions such a phrase
#: Marks outside ASCII, but for bullets, quotation signs and references; or a long line of Thai or Lao.
OTHER_SENTENCES = (r"[\p{Po}&&[^\x00-\x7F·•‣§¶†‡※¡¿]]"
                   r"|(?:[\p{IsThai}\p{IsLao}][^\p{IsThai}\p{IsLao}]*){40}")
#: Scripts without spaces between words, where two characters count as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BOILERPLATE = (r"(?i)all rights reserved|©|\bcopyright\b|\bcookies?\b|privacy policy|terms of (use|service)"
               r"|enable javascript|subscribe to|sign up for|follow us|share this|read more"
               r"|\b(licensed|released|distributed|available) under\b"
               r"|rechte vorbehalten|(derechos|direitos) reservados")
OTHER_BOILERPLATE = (r"droits réservés|права защищены|版权所有|版權所有|保留所有权利|無断転載|저작권자|무단 전재"
                     r"|सर्वाधिकार सुरक्षित|الحقوق محفوظة|สงวนลิขสิทธิ์")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def line_passes(line: Column) -> Column:
    """True for blank lines and for lines that no rule removes."""
    words = _occurrences(F.trim(line), " ") + 1
    # The costlier patterns run only where the plain test before them leaves the answer open.
    beyond_ascii = F.octet_length(line) > F.length(line)
    all_words = words + F.when(beyond_ascii, F.regexp_count(line, F.lit(UNSPACED)) / 2).otherwise(0)
    separators, symbols = _occurrences(line, SEPARATORS) * 5, _occurrences(line, SYMBOLS) * 3
    blank = F.length(_without(line, SPACES)) == 0
    no_sentence = ~line.rlike(r"[.!?…。:;]") & ~(beyond_ascii & line.rlike(OTHER_SENTENCES))
    navigation = (separators >= words) & (separators >= all_words)
    noise = (symbols >= words) & (symbols >= all_words)
    boilerplate = ((words <= BOILERPLATE_WORDS)
                   & (line.rlike(BOILERPLATE) | (beyond_ascii & line.rlike(OTHER_BOILERPLATE)))
                   & (all_words <= BOILERPLATE_WORDS))
    return blank | ~(no_sentence | navigation | noise | boilerplate)


def measure(docs: DataFrame) -> DataFrame:
    """Keep ``doc`` (a struct with ``text``) and add the measures and the cleaned text.

    Null texts count as empty: no words, so they fail the base rule.
    """
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    out = docs.select("doc", F.coalesce("doc.text", F.lit("")).alias("text"))
    out = out.select(
        "doc",
        F.length(_without(text, SPACES)).cast("bigint").alias("word_chars"),
        _occurrences(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "").alias("words"),
        F.split(text, "\n").alias("lines"))
    out = out.select(
        "doc", "word_chars", "n_symbols", "lines", F.size("words").cast("bigint").alias("n_words"),
        F.filter(lines, lambda x: F.length(_without(x, SPACES)) > 0).alias("full_lines"),
        F.filter(lines, line_passes).alias("clean_lines"),
        F.when(F.size(words) >= WINDOW,
               F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                           lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)])))
         .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # Windows sorted by content: equal ones are neighbours. Most texts repeat none.
    out = out.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    out = out.withColumn("starts", F.sort_array(F.transform(
        F.filter("sorted", lambda x, k: same(x, F.get("sorted", k - 1)) | same(x, F.get("sorted", k + 1))),
        lambda x: x["i"])))
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))),
                   lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    out = out.select(
        "doc", "n_words", "word_chars", "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.array_join("clean_lines", "\n").alias("clean_text"))
    lost = F.col("word_chars") - F.length(_without(F.col("clean_text"), SPACES))
    out = out.withColumns({
        "lost_share": F.when(F.col("word_chars") > 0, lost / F.col("word_chars")).otherwise(0.0),
        "base_failed": (F.col("n_words") < MIN_WORDS)
                       | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))})
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and whether the rules keep it.

    Repeated rows each get a row; other columns of ``docs`` are ignored.
    """
    return measure(docs.select(F.struct("doc_id", "text").alias("doc"))).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_share")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the failing lines removed from ``text``.

    All columns stay, whatever their names; ``n_chars``, where present, follows the new text.
    """
    # An array of no or one row: a filter would be pushed down and compute every measure twice.
    kept = (measure(docs.select(F.struct("*").alias("doc")))
            .select(F.inline(F.filter(F.array(F.struct("doc", "clean_text", "kept")), lambda x: x["kept"]))))
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")}
    return kept.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``quality_report`` of the ``documents`` table."""
    return quality_report(read_table(spark, folder, "documents", "doc_id", "text"))
