"""Chat formatting: conversations as one marked-up text each, with a loss mask.

Turns are sorted and adjacent turns of one role share a block:

    <|im_start|>role\\ntext<|im_sep|>next text<|im_end|>\\n

Control strings begin with ``<|``.  Inside texts and roles every ``<``, backslashes,
``|`` gets one more backslash, so no text can pose as a control string, and taking one
backslash away restores it.  Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         learn: str = "assistant") -> DataFrame:
    """(key, formatted, loss_mask) for each conversation; ``loss_mask`` has start and
    length, in characters from 0, of each text whose role is ``learn``.

    Turns are ordered by number (null first), then role and text.  A line feed in a role
    becomes a blank.  Null roles and texts
    count as empty, repeated rows are turns of their own, and null keys form one
    conversation.  Extra columns are ignored and an empty table gives an empty result.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(escape(F.translate(F.col(role), "\n", " ")), F.lit("")).alias("role"),
                    F.coalesce(escape(F.col(text)), F.lit("")).alias("text"))
    sorted_turns = turns.select(F.col(key).alias(key), said.alias("said")).groupBy(key).agg(F.sort_array(F.collect_list("said")).alias("turns"))
    opens = lambda t, i: (i == 0) | (F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"] != t["role"])
    parts = F.transform("turns", lambda t, i: F.struct(
        F.when(opens(t, i), F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), t["role"], F.lit("\n"))).otherwise(SEPARATOR).alias("before"),
        t["text"].alias("text"), (t["role"] == learn).alias("learn")))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("mask"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        span = F.struct(start.alias("start"), F.length(part["text"]).cast("long").alias("length"))
        return F.struct((start + F.length(part["text"])).alias("at"), F.when(part["learn"], F.concat(done["mask"], F.array(span))).otherwise(done["mask"]).alias("mask"))

    return sorted_turns.withColumn("_parts", parts).select(
        key, F.concat(F.array_join(F.transform("_parts", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("_parts", begin, add, lambda done: done["mask"]).alias("loss_mask"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation as (role, text), texts restored."""
    blocks = F.filter(F.split(F.col(formatted), r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(texts, r"<\|im_sep\|>"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: str, mask: str) -> Column:
    """All text under the loss mask, restored and joined without anything between."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substring(F.col(formatted), (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")
