"""Chat formatting of conversations with Spark's own expressions.

A formatted conversation reads ``<|start|>role<|message|>text<|end|>`` for each message. Adjacent turns
of one role form one message, with ``<|next|>`` between their texts. Roles and texts are escaped, so a
marker inside them is never taken for one, and the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Double every backslash, then part the two characters that open a marker."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans``, the parts that training scores.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, then role and text; a null turn number comes first and repeated rows are all kept. A null
    role or text counts as empty. Rows with a null ``conv_id`` form one conversation. A span holds the
    start (from 0) and length, in characters of ``formatted``, of one escaped text of ``loss_role``.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(this: Column, i: Column) -> Column:
        # Elements beyond the ends are null, so the first turn starts a message and the last one ends it.
        joins = F.coalesce(F.get("turns", i - 1)["role"] == this["role"], F.lit(False))
        goes_on = F.coalesce(F.get("turns", i + 1)["role"] == this["role"], F.lit(False))
        head = F.when(joins, F.lit(NEXT)).otherwise(F.concat(F.lit(START), escape(this["role"]), F.lit(MESSAGE)))
        return F.struct(head.alias("head"), escape(this["text"]).alias("body"), F.when(goes_on, F.lit("")).otherwise(F.lit(END)).alias("tail"), (this["role"] == loss_role).alias("scored"))

    pieces = sorted_turns.withColumn("pieces", F.transform("turns", piece))
    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "")
    none = F.expr("cast(array() as array<struct<start:int,length:int>>)")

    def span(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        found = F.array(F.struct(start.alias("start"), F.length(p["body"]).alias("length")))
        spans = F.when(p["scored"], F.concat(state["spans"], found)).otherwise(state["spans"])
        return F.struct((start + F.length(p["body"]) + F.length(p["tail"])).alias("at"), spans.alias("spans"))

    spans = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), span, lambda s: s["spans"])
    return pieces.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    messages = F.split(formatted, r"<\|end\|>")

    def turns(message: Column) -> Column:
        halves = F.split(F.substr(message, F.lit(len(START) + 1)), r"<\|message\|>", 2)
        return F.transform(F.split(halves[1], r"<\|next\|>"), lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), turns))


def scored_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, all read back from the formatted text."""
    read = formatted.select("conv_id", "formatted", parse_conversation(F.col("formatted")).alias("turns"), scored_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
