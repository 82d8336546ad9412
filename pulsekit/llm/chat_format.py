"""Conversations as training text: turn order checked by a state machine, loss flags for each segment.

A template says how turns are marked, which role may follow which, and whose
texts are learned.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers have the form <|name|>; the state machine starts in state "start"."""

    open: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: (state, role) to the next state
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed", ("start", "user"): "asked", ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    final: tuple[str, ...] = ("answered",)


def escaped(text: Column) -> Column:
    """Put a backslash into every ``<|`` (one more if some are there), so that no marker can occur in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def formatted(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text) with its text in segments.

    Output: conv_id, segments (text, loss), valid.  Joining the segments gives
    the training text; only segments with ``loss`` are learned.  A
    conversation is valid if the template's state machine accepts its roles;
    others are formatted all the same.  Null roles and texts count as empty.
    Turns with the same number, repeated rows included, all stay, ordered by
    role and text.
    """
    t = template
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        segment(F.concat(F.lit(t.open), escaped(x["role"]), F.lit(t.after_role)), no),
        segment(escaped(x["text"]), x["role"].isin(*t.learned)),
        segment(F.lit(t.close), no))))
    moves = F.create_map(*(F.lit(v) for (state, role), to in t.moves.items() for v in (f"{state}>{role}", to)))
    end = F.aggregate("turns", F.lit("start"), lambda state, x: F.coalesce(
        F.try_element_at(moves, F.concat(state, F.lit(">"), x["role"])), F.lit("refused")))
    return turns.select("conv_id", segments.alias("segments"), end.isin(*t.final).alias("valid"))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(text: Column, template: Template = Template()) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def quoted(marker: str) -> str:
        return marker.replace("|", r"\|")

    turns = F.slice(F.split(text, quoted(template.open), -1), 2, 2**31 - 2)
    ends = f"{quoted(template.after_role)}|{quoted(template.close)}"
    return F.transform(F.transform(turns, lambda x: F.split(x, ends, -1)), lambda p: F.struct(
        unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and SHA-256 digests of what each formatted conversation says and teaches, read back from it."""
    rows = formatted(conversations, template).withColumn("text", joined(F.col("segments")))
    rows = rows.withColumn("turns", read_back(F.col("text"), template)).withColumn("learned", F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), "valid")
