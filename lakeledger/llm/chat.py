"""Chats of typed content parts as one training string, with a loss mask that can be read back.

A turn is ``<|im_start|>role<|im_sep|>content<|im_end|>``.  Its parts are
visited in order: text stays text, an image, a sound or a document becomes a
placeholder and is recorded with its reference and the number of tokens it
will expand to.  Control strings that users wrote are escaped by a backslash
after the ``<`` and come back exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END, JOIN = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|join|>"
#: Tokens for one unit of a part: a tile of an image, a second of sound, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

PART = "struct<kind:string,text:string,ref:string,units:bigint>"


def escape(text: Column) -> Column:
    """``text`` without control strings; one that ends like the start of a control string gets a joint after it."""
    safe = F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")
    return F.concat(safe, F.when(text.rlike(r"<\\*\z"), JOIN).otherwise(""))


def unescape(text: Column) -> Column:
    """What :func:`escape` was given, also for several escaped texts in a row."""
    joined = F.split(text, r"<\|join\|>")
    return F.array_join(F.transform(joined, lambda piece: F.regexp_replace(piece, r"<\\(\\*)\|", "<$1|")), "")


def text_part(text: Column) -> Column:
    """A turn's text as its only part; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units")).cast(PART))


def _visit(part: Column, tokens_per_unit: Mapping[str, int]) -> Column:
    """A part as the string that stands for it and, unless it is text, its kind, reference and token count."""
    kind, is_text = part["kind"], F.coalesce(part["kind"], F.lit("text")) == "text"
    tokens = F.lit(0)
    for name, each in tokens_per_unit.items():
        tokens = F.when(kind == name, F.coalesce(part["units"], F.lit(1)) * each).otherwise(tokens)
    return F.struct(
        F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), F.regexp_replace(kind, r"[^A-Za-z0-9_]", "_"), F.lit("|>"))).alias("shown"),
        F.when(~is_text, kind).alias("kind"),
        part["ref"].alias("ref"),
        F.when(~is_text, tokens.cast("long")).alias("tokens"),
    )


def format_chats(turns: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, parts)``, ``parts`` being an array of ``PART``.

    Returns ``conv_id``, ``formatted``, ``segments`` (its pieces in order, each
    with ``loss``: whether a model learns to write it, true for what an
    assistant says) and ``attachments`` (``kind``, ``ref`` and ``tokens`` in the
    order of their placeholders).  Turns are in order, a null one first, equal
    ones by role and content.  Null roles, contents and texts count as empty; a
    part without a kind is text and one of an unknown kind has 0 tokens.  Turns
    without a conversation form one together.  Other columns are ignored.  A
    conversation becomes one row and has to fit into one.
    """
    parts = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: _visit(p, tokens_per_unit))
    shown = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    rows = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def laid_out(turn: Column) -> Column:
        begin = F.concat(F.lit(START), escape(turn["role"]), F.lit(BETWEEN))
        return F.array(
            segment(begin, F.lit(False)),
            segment(F.array_join(turn["parts"]["shown"], ""), turn["role"] == "assistant"),
            segment(F.lit(END), F.lit(False)),
        )

    attached = F.filter(F.flatten(F.transform("turns", lambda t: t["parts"])), lambda p: p["kind"].isNotNull())
    return rows.select(
        "conv_id",
        F.flatten(F.transform("turns", laid_out)).alias("segments"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))).alias("attachments"),
    ).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted string, as an array of ``role`` and ``text``, unescaped."""

    def turn(part: Column) -> Column:
        sides = F.split(part, r"<\|im_sep\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(F.substring_index(sides[1], END, 1)).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != ""), turn)


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what :func:`format_chats` made, read back from its output, to compare with the conversations.

    ``turns_sha256`` is over role, line feed, text and line feed of every turn,
    ``loss_sha256`` over the text under the loss mask; ``loss_chars`` and
    ``formatted_chars`` count code points.
    """
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt"), F.length("formatted").alias("chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(told, "utf-8"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learnt", "utf-8"), 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
