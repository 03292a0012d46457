"""Chat formatting by perspective rotation.

Every participant of a conversation becomes the assistant once: their turns are
rendered under the assistant role and marked as training targets, all other
speakers appear as named users, and system turns stay context for everybody.

Long dialogues are cut into segments of ``SEGMENT_TURNS`` turn numbers, so one
conversation never has to fit one task; each segment is rendered for each
participant of the whole conversation, after the system turns that opened it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.sources.tables import read_table

SEGMENT_TURNS = 64
SYSTEM = "system"
UNNAMED = "unknown"
OPEN, CLOSE = "<|turn|>", "<|end|>\n"


def _header(speaker: Column, target: Column) -> Column:
    role = (F.when(target, F.lit("assistant")).when(speaker == SYSTEM, F.lit(SYSTEM))
             .otherwise(F.concat(F.lit("user name="), speaker)))
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def _openings(said: DataFrame) -> DataFrame:
    """The system turns before anybody spoke, of conversations that go on in a later segment."""
    place = F.struct("turn", "speaker")
    first = said.groupBy(F.col("conv_id").alias("of")).agg(
        F.min(F.when(F.col("speaker") != SYSTEM, place)).alias("speech"), F.max("segment").alias("last"))
    first = first.filter(F.col("speech").isNotNull())
    return (said.filter(F.col("speaker") == SYSTEM).join(first, F.col("conv_id").eqNullSafe(F.col("of")))
                .filter((F.col("segment") < F.col("last")) & (place < F.col("speech")))
                .groupBy(F.col("conv_id").alias("opened"))
                .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("opening")))


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per conversation, segment and participant.

    ``turns`` has conv_id, turn, role and text.  ``rendered`` is the dialogue and
    ``targets`` lists the [start, end) code points that the participant wrote, with
    their end mark.  Later segments begin with the opening system turns, which
    ``n_turns`` does not count again.  Null or blank roles speak as ``unknown``, null texts are
    empty, null turn numbers come first, equal turn numbers are ordered by
    speaker and text, and repeated rows are repeated turns.  A conversation of
    system turns alone has no participant and gives no row.  Turn marks inside a
    text are defused, so a text can't open a turn.
    """
    speaker = F.regexp_replace(F.lower(F.trim("role")), r"\s+", "_")
    said = turns.select(
        "conv_id", F.col("turn").alias("turn"),
        F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(0)).cast("bigint").alias("segment"),
        F.when(speaker != "", speaker).otherwise(UNNAMED).alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    segments = said.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    people = (said.filter(F.col("speaker") != SYSTEM)
                  .select(F.col("conv_id").alias("of"), F.col("speaker").alias("participant")).distinct())
    people = people.join(_openings(said), F.col("of").eqNullSafe(F.col("opened")), "left")
    views = segments.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
    before = F.filter("opening", lambda t: t < F.col("turns")[0])
    shown = F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat(before, "turns"))
    views = views.withColumn("parts", F.transform(shown, lambda t: F.struct(
        _header(t["speaker"], t["speaker"] == F.col("participant")).alias("head"),
        F.concat(t["text"], F.lit(CLOSE)).alias("body"),
        (t["speaker"] == F.col("participant")).alias("target"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"),
                     F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["target"], F.concat(seen["spans"], F.array(span)))
                                          .otherwise(seen["spans"]).alias("spans"))

    return views.select(
        "conv_id", "segment", "participant", F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
        F.aggregate("parts", start, step)["spans"].alias("targets"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """``rotate_perspectives`` of the ``conversations`` table."""
    return rotate_perspectives(read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text"))
