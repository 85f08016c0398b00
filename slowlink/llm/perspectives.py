"""Conversations rendered from every participant's point of view, as training text for chat models.

Each speaker in turn becomes the assistant, all others are users with their names, and the mask
marks the characters the model shall learn: what that speaker said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import read_texts

#: Turns rendered into one text; a longer conversation continues in further parts, each of which
#: begins with the conversation's first system turn.
PART_TURNS = 512
SYSTEM, UNKNOWN = "system", "unknown"
END = "<|end|>\n"


def escape(words: Column) -> Column:
    """Words in which nothing reads as a mark: a backslash goes into every ``<|`` and ``|>``, one more
    where there are some already, so that taking one out of each gives the words back."""
    return F.regexp_replace(F.regexp_replace(words, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def _opening(role: Column, speaker: Column) -> Column:
    return (F.when(role == SYSTEM, f"<|{SYSTEM}|>\n").when(role == speaker, "<|assistant|>\n")
            .otherwise(F.concat(F.lit("<|user name="), escape(role), F.lit("|>\n"))))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) once for every participant.

    Returns conv_id, speaker, part, n_turns, text and mask: start and end of the speaker's words in
    text, each with the end mark that follows, in characters. ``system`` turns are nobody's words
    and stay system turns. A null role is an unknown user and no point of view; a null text is
    empty, a null turn counts as 0. Equal turn numbers are ordered by role and text, repeated rows
    are said repeatedly. Marks inside names and texts are escaped (see :func:`escape`). Conversations
    without a participant give no row. Other columns are ignored.
    """
    turns = turns.select(
        "conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN)).alias("role"),
        F.coalesce("text", F.lit("")).alias("said")).where("conv_id is not null")
    speakers = (turns.where(~F.col("role").isin(SYSTEM, UNKNOWN))
                .select("conv_id", F.col("role").alias("speaker")).distinct())
    parts = (turns.groupBy("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "said"))).alias("turns"))
             .join(speakers, "conv_id"))
    told = (turns.where(F.col("role") == SYSTEM).groupBy("conv_id")
            .agg(F.min(F.struct("turn", "role", "said")).alias("told")))
    again = F.floor(F.col("told.turn") / PART_TURNS) < F.col("part")
    parts = parts.join(told, "conv_id", "left").withColumn("n_turns", F.size("turns")).withColumn(
        "turns", F.when(again, F.concat(F.array("told"), "turns")).otherwise(F.col("turns")))
    speaker = F.col("speaker")
    pieces = F.transform("turns", lambda t: F.struct(
        _opening(t["role"], speaker).alias("open"),
        F.concat(escape(t["said"]), F.lit(END)).alias("said"),
        (t["role"] == speaker).alias("own")))

    def mark(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["open"])
        end = start + F.length(piece["said"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["own"], F.array_append(state["mask"], span))
                        .otherwise(state["mask"]).alias("mask"))

    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["open"], p["said"])), "")
    return parts.withColumn("pieces", pieces).select(
        "conv_id", "speaker", "part", "n_turns", text.alias("text"),
        F.aggregate("pieces", empty, mark, lambda s: s["mask"]).alias("mask"))


def render_all_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation from every participant's point of view."""
    return rotate_perspectives(read_texts(spark, source_dir, "conversations"))
