"""Dialogues of several speakers, rendered once from every speaker's perspective.

For each participant the whole dialogue is written with that speaker as the
assistant and everyone else as a named user, with the character spans that a model
should learn from: the participant's own turns.  System turns stay system turns and
are nobody's perspective.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS_PER_PART = 256


def _rendered(turn: Column, perspective: Column) -> Column:
    """One turn as the perspective's owner sees it.

    Marks inside a text or name are broken up, and a name's line breaks become spaces, so that neither can forge a turn.
    """
    name = F.replace(F.regexp_replace(turn["speaker"], r"[\r\n]+", " "), F.lit("<|"), F.lit("< |"))
    heading = (F.when(turn["speaker"] == perspective, F.lit("assistant"))
               .when(turn["speaker"] == "system", F.lit("system"))
               .otherwise(F.concat(F.lit("user name="), name)))
    return F.concat(F.lit(START), heading, F.lit("\n"), F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit(END))


def _start(lengths: Column, index: Column) -> Column:
    return F.aggregate(F.slice(lengths, F.lit(1), index), F.lit(0).cast("long"), lambda total, n: total + n)


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation, perspective and part, from (conv_id, turn, speaker, text).

    A part holds ``TURNS_PER_PART`` turn numbers, so an ordinary dialogue is one
    row and an endless one spreads over many.  Columns: conv_id, perspective,
    part, part_start (characters of the dialogue before this part), text,
    own_spans (start and end within the part's text of what the perspective's
    owner wrote, end mark included), n_turns and n_own_turns.

    Repeated rows count once; other turns of one number are ordered by speaker
    and text.  A NULL speaker is "unknown", a NULL text an empty turn, and
    turns without a number come first.  A dialogue of system turns alone has no
    perspective and gives no row.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("speaker", F.lit("unknown")).alias("speaker"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    speakers = (clean.where("speaker != 'system'").groupBy("conv_id")
                .agg(F.collect_set("speaker").alias("speakers")).withColumnRenamed("conv_id", "conv"))
    number = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-1))
    parts = (clean.groupBy("conv_id", number.alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    seen = (parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["conv"]))
            .select("conv_id", "part", "turns", F.explode("speakers").alias("perspective"))
            .withColumn("pieces", F.transform("turns", lambda t: _rendered(t, F.col("perspective"))))
            .withColumn("lengths", F.transform("pieces", lambda p: F.char_length(p).cast("long"))))
    heading = len(START) + len("assistant\n")
    spans = F.transform("turns", lambda t, i: F.struct(
        (t["speaker"] == F.col("perspective")).alias("own"),
        (_start(F.col("lengths"), i) + heading).alias("start"), _start(F.col("lengths"), i + 1).alias("end")))
    own = F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"].alias("start"),
                                                                              s["end"].alias("end")))
    whole = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    earlier = Window.partitionBy("conv_id", "perspective").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (seen.select("conv_id", "perspective", "part", F.array_join("pieces", "").alias("text"),
                        own.alias("own_spans"), F.size("turns").alias("n_turns"), whole.alias("length"))
            .select("conv_id", "perspective", "part", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("part_start"),
                    "text", "own_spans", "n_turns", F.size("own_spans").alias("n_own_turns")))


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations from every participant's perspective."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return rotate_perspectives(turns.withColumnRenamed("role", "speaker"))
