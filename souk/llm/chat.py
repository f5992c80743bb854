"""Chat transcripts for training, as one string per conversation with a loss mask.

Layout: <|im_start|>ROLE, a line feed, the turn's text, <|im_end|>, a line feed. Adjacent
turns of one role share a block, their texts divided by <|im_next|>. Control strings
inside a text are escaped reversibly: "<|" becomes "<\\|", and an already escaped one gains
one more backslash, so the only "<|" in the output are the template's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|line|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and segments, an array of (text, loss).

    The formatted conversation is the segments' texts joined; loss marks what a model
    learns from, the texts of the assistant and nothing of the template. Input columns
    conv_id, turn, role, text; others are ignored. Turns are ordered by turn, then role
    and text, nulls first; repeated rows are repeated turns. Null roles and texts count
    as empty; a null conv_id is a conversation of its own. A conversation becomes one
    value, so it must fit in a task, as must the string that it is.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    last = F.size("turns") - 1

    def segments(turn: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        ends = (i == last) | (F.get("turns", i + 1)["role"] != turn["role"])
        opening = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        return F.array(
            F.struct(F.when(same, F.lit(NEXT)).otherwise(opening).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == LEARNED_ROLE).alias("loss")),
            F.struct(F.when(ends, F.lit(END)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")))

    return gathered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """The texts under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """array of (role, text) read back from a formatted conversation."""
    def block(b: Column) -> Column:
        opening = F.substring_index(b, "\n", 1)
        role = unescape(F.replace(F.replace(opening, F.lit(START), F.lit("")), F.lit(LINE), F.lit("\n")))
        body = F.substr(b, F.length(opening) + 2)
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, block))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back: number and hash of the
    turns, length and hash of the learned text, and the formatted length in code points."""
    read = (chats.select("conv_id", formatted_text().alias("formatted"), learned_text().alias("learned"))
            .withColumn("turns", parse_turns(F.col("formatted"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
