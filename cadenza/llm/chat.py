"""Formatting conversations for training, and reading them back.

A formatted conversation looks like this, in one string::

    <|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi<|im_end|>

Neighbouring turns of one role share a block, with ``<|im_next|>`` between their texts. Inside roles
and texts each ``<|`` gets a backslash after ``<``, and so does one that has backslashes there
already, so no text can forge a mark and taking one backslash away restores it exactly.

The result comes as segments in order, each flagged whether a model learns to write it (texts of the
assistant only). Only DataFrame functions are used, and each costs time in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row for each conv_id: its segments, an array of (text, learn).

    Turns are ordered by turn (nulls first), then role and text. A null role or text counts as
    empty, and a repeated row as one more turn. Turns without a conv_id form one conversation.
    Columns other than conv_id, turn, role and text are ignored.
    """
    empty = F.lit("")
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce(F.col("role"), empty).alias("role"),
        F.coalesce(F.col("text"), empty).alias("text")))).alias("turns"))

    def pieces(turn: Column, at: Column) -> Column:
        opening = F.concat(F.lit(START), escape(turn.role), F.lit(SEP))
        mark = (F.when(at == 0, opening)
                .when(F.get(F.col("turns"), at - 1).role == turn.role, F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("learn")),
                       F.struct(escape(turn.text).alias("text"),
                                (turn.role == learn_role).alias("learn")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
    return gathered.select("conv_id", F.concat(
        F.flatten(F.transform("turns", pieces)), closing).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: str = "segments") -> Column:
    """All text that a model learns to write, as it was before formatting."""
    learned = F.filter(segments, lambda s: s.learn)
    return F.array_join(F.transform(learned, lambda s: unescape(s.text)), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, SEP, 1))
        body = F.substring_index(F.substring_index(block, SEP, -1), END, 1)
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and returns counts and SHA-256 digests of both.

    turns_sha256 covers role, newline, text and newline of each turn; loss_chars and loss_sha256
    cover the learned texts put together.
    """
    read = format_chats(turns).select("conv_id", formatted_text().alias("formatted"),
                                      learned_text().alias("learned"))
    lines = F.array_join(F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
