"""Chat training text from every participant's point of view.

A dialogue of several speakers is rendered once per speaker: that speaker
becomes the assistant whose words are learned, and the others become named
users.  The result has one segment per turn, so a dialogue of any length
spreads over tasks; its text is its segments in the order of ``position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"


def perspectives(turns: DataFrame) -> DataFrame:
    """Render every dialogue of ``turns`` (conv_id, turn, role, text) for each of its speakers.

    Returns conv_id, speaker, turn, position, text, learn_from and learn_to.
    Characters learn_from up to, not including, learn_to of text count in the
    loss: the speaker's own words and their end mark.  Other turns have 0, 0.

    System turns stay system turns for every speaker; system is not a speaker.
    Speakers whose names look alike once other signs are replaced are numbered,
    so no two share a name.  A null role speaks as ``unknown``, gets no rendering
    of its own and is never learned from, a null text is empty, and turns without a number come last.  Marks of the format
    inside a text are broken up.  Repeated rows stay repeated; turns of one
    number are ordered by role and text.  Dialogues without a speaker give no
    rows.
    """
    role = F.trim("role").alias("role")
    plain = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[^\p{L}\p{N}_-]+", "_")
    alike = Window.partitionBy("conv_id", "name").orderBy(F.col("role").asc_nulls_last())
    names = (turns.select("conv_id", role).distinct().withColumn("name", plain).withColumn("n", F.row_number().over(alike))
             .select(F.col("conv_id").alias("in"), F.col("role").alias("of"), F.when(F.col("n") > 1, F.concat_ws(".", "name", "n")).otherwise(F.col("name")).alias("name")))
    said = turns.select("conv_id", "turn", role, F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"))
    speakers = (turns.select("conv_id", F.trim("role").alias("speaker")).where((F.col("speaker") != SYSTEM) & F.col("conv_id").isNotNull()).distinct())
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    head = (F.when(own, F.lit("<|start|>assistant\n")).when(F.col("role") == SYSTEM, F.lit("<|start|>system\n"))
            .otherwise(F.concat(F.lit("<|start|>user name="), "name", F.lit("\n"))))
    body = F.concat("said", F.lit("<|end|>"))
    position = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", F.xxhash64("said").alias("text_hash"))
    named = said.join(names, (F.col("conv_id") == F.col("in")) & F.col("role").eqNullSafe(F.col("of"))).drop("in", "of")
    return named.join(speakers, "conv_id").select(
        "conv_id", "speaker", "turn", position.alias("position"), F.concat(head, body, F.lit("\n")).alias("text"),
        F.when(own, F.length(head)).otherwise(0).alias("learn_from"), F.when(own, F.length(head) + F.length(body)).otherwise(0).alias("learn_to"))
