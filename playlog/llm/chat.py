"""Chat training examples from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a turn's start or end."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue once per participant: that speaker becomes the
    assistant, the others are users with their names, and only what the
    assistant says is learned.

    ``turns``: ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    ``system`` is no participant; its turns stay as they are in every
    rendering. Returns one row per turn and participant: ``conv_id``,
    ``perspective``, ``turn``, ``role``, ``name`` (null but for users),
    ``segment`` and the characters of it that count for the loss, from
    ``learn_from`` to before ``learn_to`` (both 0 where nothing does). The
    segments of a rendering, in the order of ``turn``, make up its text.

    A row per turn lets dialogues have any length. Exact repeats of a turn are
    dropped; different texts under one number all stay. A null speaker is the
    participant "unknown", a null text is empty, and a dialogue in which only
    the system speaks has no rendering.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), "text").distinct()
    participants = turns.select(
        F.col("conv_id").alias("_conv"), F.coalesce("role", F.lit("unknown")).alias("perspective")
    ).distinct().where("perspective != 'system'")
    own, system = F.col("speaker") == F.col("perspective"), F.col("speaker") == "system"
    head = F.concat(
        F.lit(START),
        F.when(system, "system").when(own, "assistant").otherwise(F.concat(F.lit("user name="), _plain(F.col("speaker")))),
        F.lit("\n"),
    )
    body = F.concat(_plain(F.col("text")), F.lit(END))
    return said.join(participants, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id",
        "perspective",
        "turn",
        F.when(system, "system").when(own, "assistant").otherwise("user").alias("role"),
        F.when(~system & ~own, F.col("speaker")).alias("name"),
        F.concat(head, body, F.lit("\n")).alias("segment"),
        F.when(own, F.length(head)).otherwise(0).alias("learn_from"),
        F.when(own, F.length(head) + F.length(body)).otherwise(0).alias("learn_to"),
    )


def whole_dialogues(segments: DataFrame) -> DataFrame:
    """One row per rendering with its whole ``text``, for dialogues that fit
    into a row; turns with the same number are ordered by their text."""
    parts = F.array_sort(F.collect_list(F.struct("turn", "segment")))
    return segments.groupBy("conv_id", "perspective").agg(
        F.array_join(F.transform(parts, lambda p: p["segment"]), "").alias("text")
    )
