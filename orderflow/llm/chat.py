"""Conversations as training text, with a mask of what the model learns to say.

Adjacent turns of one role form one block:

    <|role|>user<|text|>first text<|next|>second text<|end|>

All marks start with ``<|``.  A text that contains ``<`` followed by any
number of backslashes and ``|`` gets one more backslash there, so no text can
forge a mark, and removing one backslash gives the text back.

Only Spark expressions are used.  A conversation is one row of the result, so
its turns are collected; everything before and after is per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def _block(turns: Column) -> Column:
    """Text segments of adjacent turns of one role: marks between them, never learned."""
    role = turns[0]["role"]
    learned = role == LEARNED_ROLE
    texts = F.flatten(
        F.transform(
            turns,
            lambda t, i: F.array(
                _segment(F.when(i == 0, F.concat(F.lit(ROLE), escape(role), F.lit(TEXT))).otherwise(F.lit(NEXT)), F.lit(False)),
                _segment(escape(t["text"]), learned),
            ),
        )
    )
    return F.concat(texts, F.array(_segment(F.lit(END), F.lit(False))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and its segments with whether each is learned.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns go by number, nulls first, ties by role and text; repeated rows are
    turns of their own.  A null role or text is an empty one.  ``formatted``
    is the texts of all segments in order, nothing between them.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    n = F.size("turns")
    role_at = lambda i: F.get(F.col("turns.role"), i)
    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    merged = ordered.withColumn("starts", starts)
    stop = lambda k: F.coalesce(F.get("starts", k + 1), n)
    blocks = F.transform("starts", lambda start, k: F.slice("turns", start + 1, stop(k) - start))
    segments = F.flatten(F.transform(blocks, _block))
    return merged.select("conv_id", segments.alias("segments")).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the mask, in order, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the formatted text and its mask."""
    out = format_conversations(turns).withColumn("read", read_turns(F.col("formatted"))).withColumn("loss", learned_text(F.col("segments")))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
