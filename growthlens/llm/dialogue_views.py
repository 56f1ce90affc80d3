"""Dialogues from every participant's view, for training on all speakers.

For each speaker the dialogue is rendered with that speaker as the assistant
and all others as named users. Only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.storage import saved

#: Speakers who set the scene and are never the assistant.
NARRATORS = ("system",)
UNNAMED = "unknown"
TURNS_PER_PART = 1024


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each dialogue once per participant.

    Reads ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other
    columns are ignored. Turns are ordered by number, those without one last,
    equal numbers by speaker and text. Repeated rows count once. A null
    speaker is called "unknown", a null text is empty.

    Returns ``conv_id``, ``part``, ``assistant`` (the speaker), ``turns``,
    ``rendered`` (the whole text), ``segment_chars`` (lengths in code points
    of the segments that make it up) and ``loss_mask`` (1 for segments to
    train on). A dialogue of more than ``turns_per_part`` turns is cut into
    parts of that many, each rendered for every speaker of the dialogue, also
    those silent in it, so that no task holds a dialogue of unlimited length.
    Dialogues of narrators alone give no row, like an empty table.
    """
    in_order = ("conv_id", "last", "turn", "speaker", "text")
    spoken = turns.select("conv_id", F.col("turn").isNull().alias("last"), "turn",
                          F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
                          F.coalesce("text", F.lit("")).alias("text")).distinct()
    # Ids ascend within a partition, whose number is in the bits above 33.
    numbered = saved(spoken.repartitionByRange(*in_order).sortWithinPartitions(*in_order)
                     .select("conv_id", "speaker", "text", F.monotonically_increasing_id().alias("id")),
                     "dialogue-turns").withColumn("stretch", F.shiftright("id", 33))
    dialogue = Window.partitionBy("conv_id")
    stretches = (numbered.groupBy("conv_id", "stretch")
                 .agg(F.min("id").alias("first"), F.count("*").alias("n"), F.collect_set("speaker").alias("speakers"))
                 .select(F.col("conv_id").alias("of"), F.col("stretch").alias("at"),
                         (F.sum("n").over(dialogue.orderBy("stretch")) - F.col("n") - F.col("first")).alias("shift"),
                         F.array_distinct(F.flatten(F.collect_list("speakers").over(dialogue))).alias("speakers")))
    parts = (numbered.join(stretches, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
             .withColumn("part", F.floor((F.col("id") + F.col("shift")) / turns_per_part))
             .groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_list(F.struct("id", "speaker", "text"))).alias("lines"),
                  F.first("speakers").alias("speakers")))
    speakers = F.array_except("speakers", F.array(*[F.lit(n) for n in NARRATORS]))

    def segments(line):
        own = line["speaker"] == F.col("assistant")
        narrator = line["speaker"].isin(*NARRATORS)
        name = (F.when(own, "assistant").when(narrator, line["speaker"])
                .otherwise(F.concat(F.lit("user name="), line["speaker"])))
        said = F.concat(line["text"], F.lit("<|im_end|>"))
        return F.array(F.struct(F.concat(F.lit("<|im_start|>"), name, F.lit("\n")).alias("text"),
                                F.lit(0).alias("train")),
                       F.struct(said.alias("text"), own.cast("int").alias("train")),
                       F.struct(F.lit("\n").alias("text"), F.lit(0).alias("train")))

    views = (parts.withColumn("assistant", F.explode(speakers))
             .withColumn("segments", F.flatten(F.transform("lines", segments))))
    return views.select("conv_id", "part", "assistant", F.size("lines").alias("turns"),
                        F.array_join("segments.text", "").alias("rendered"),
                        F.transform("segments", lambda s: F.char_length(s["text"])).alias("segment_chars"),
                        F.col("segments.train").alias("loss_mask"))
