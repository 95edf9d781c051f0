"""Dialogues rendered once per participant, for training on every speaker's turns.

In each rendering one participant is the assistant and the others are named
users; only what the assistant says counts for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    context_speakers: tuple[str, ...] = ("system",),
    turns_per_record: int = 64,
    context_turns: int = 16,
) -> DataFrame:
    """Training records of each conversation from the view of each participant.

    Returns a row per conversation, participant and part: the conversation, assistant (the
    participant), part, piece, n_turns, rendered (the dialogue in turn order)
    and loss_spans (begin and end of the assistant's words in `rendered`, in
    characters, end marks included). Part p holds the turns numbered from
    p * turns_per_record on, so no record grows with its conversation. Every later part begins with
    what it follows on: the earlier turns of `context_speakers` and the last `context_turns` turns before
    it. These have no loss spans and do not count in n_turns.

    `context_speakers` are rendered under their own name and take no
    perspective. A repeated row counts once. Turns with the same number are ordered by
    speaker and text; if they crowd a part, it is dealt out over several pieces. Turns
    without a number form a part of their own (null). A missing text is empty, a
    missing speaker is the user "unknown", and neither it nor a conversation of
    context alone takes a perspective. Rows without a conversation are one conversation,
    but no context to each other.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.col(speaker).alias("speaker"),
        # Marks inside a text must not read as turns.
        F.replace(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(OPEN), F.lit("<im_start>")), F.lit(CLOSE), F.lit("<im_end>")).alias("text"),
    ).distinct()
    rows = rows.withColumn("part", F.floor(F.col("turn") / turns_per_record))
    slot = F.coalesce(F.col("part"), F.lit(-1))
    crowded = (
        rows.groupBy(F.struct("conversation", slot.alias("slot")).alias("place"))
        .agg(F.count(F.lit(1)).alias("size"))
        .where(F.col("size") > 2 * turns_per_record)
    )
    dealt = rows.withColumn("place", F.struct("conversation", slot.alias("slot"))).join(crowded, "place", "left")
    piece = F.when(F.col("size").isNull(), 0).otherwise(F.pmod(F.xxhash64("turn", "speaker", "text"), F.ceil(F.col("size") / turns_per_record)))
    records = dealt.groupBy("conversation", "part", piece.cast("bigint").alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")
    )
    participants = (
        rows.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*context_speakers))
        .select(F.struct("conversation").alias("key"), F.col("speaker").alias("assistant"))
        .distinct()
    )
    records = records.join(_earlier_turns(rows, context_speakers, turns_per_record, context_turns), ["conversation", "part"], "left")
    views = records.withColumn("key", F.struct("conversation")).join(participants, "key")

    def head(t: Column) -> Column:
        name = F.coalesce(t["speaker"], F.lit("unknown"))
        role = (
            F.when(t["speaker"] == F.col("assistant"), F.lit("assistant"))
            .when(t["speaker"].isin(*context_speakers), name)
            .otherwise(F.concat(F.lit("user name="), name))
        )
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    def segment(t: Column, own: Column) -> Column:
        return F.struct(head(t).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    segments = F.transform("turns", lambda t: segment(t, F.coalesce(t["speaker"] == F.col("assistant"), F.lit(False))))
    context = F.transform("earlier", lambda t: segment(t, F.lit(False)))
    views = views.withColumn("segments", F.when(F.col("earlier").isNull(), segments).otherwise(F.concat(context, segments)))
    span = "struct<begin: bigint, end: bigint>"

    def advance(state: Column, s: Column) -> Column:
        begin = state["at"] + F.length(s["head"])
        end = begin + F.length(s["body"])
        own = F.array(F.struct(begin.alias("begin"), end.alias("end")).cast(span))
        spans = F.when(s["own"], F.concat(state["spans"], own)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return views.select(
        F.col("conversation").alias(conversation),
        "assistant",
        "part",
        "piece",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["body"], F.lit("\n"))), "").alias("rendered"),
        F.aggregate("segments", start, advance, lambda state: state["spans"]).alias("loss_spans"),
    )


def _earlier_turns(rows: DataFrame, context_speakers: tuple[str, ...], turns_per_record: int, context_turns: int) -> DataFrame:
    """For each part of the conversations with several parts, the turns before it that it begins with."""
    numbered = rows.where("conversation is not null and part is not null")
    several = numbered.groupBy("conversation").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    said = numbered.join(several, "conversation", "left_semi").select("conversation", "part", F.struct("turn", "speaker", "text").alias("said"))
    newest = F.row_number().over(Window.partitionBy("conversation", "part").orderBy(F.desc("said")))
    ends = said.withColumn("rank", newest).where(F.col("rank") <= max(1, context_turns))
    ends = ends.groupBy("conversation", "part").agg(F.sort_array(F.collect_list("said")).alias("end"))
    # Each part has a turn at least, so the last turns stand in as many parts at most.
    before = Window.partitionBy("conversation").orderBy("part").rowsBetween(-max(1, context_turns), -1)
    recent = ends.select("conversation", "part", F.flatten(F.collect_list("end").over(before)).alias("recent"))
    recent = recent.withColumn("recent", F.slice("recent", F.greatest(F.size("recent") - context_turns, F.lit(0)) + 1, F.lit(context_turns)))
    context = said.where(F.col("said.speaker").isin(*context_speakers)).groupBy("conversation").agg(F.collect_list("said").alias("context"))
    earlier = F.filter("context", lambda t: t["turn"] < F.col("part") * turns_per_record)
    earlier = F.when(F.col("context").isNull(), F.col("recent")).otherwise(F.sort_array(F.array_union("recent", earlier)))
    return recent.join(context, "conversation", "left").select("conversation", "part", earlier.alias("earlier"))
