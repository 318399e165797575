"""Conversations from an event log, rendered for training.

The log holds what happened to each conversation in order: parts of messages as they streamed in, edits and regenerations.  An
edit or a regeneration of a message withdraws what was logged before for it and for all later messages.  What is left is joined into
the final messages, which are rendered with a chat template.  Only built-in Spark functions are used.

The template is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.  A text can't forge these marks: every ``<|``
in it gets a backslash between its two characters, and one that has backslashes there already gets one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Kinds of events: the first adds text to a message; the others put their text in place of the message.
PART, EDIT, REGENERATION = "part", "edit", "regeneration"


def escape(text: Column) -> Column:
    """Make a text safe to stand in the template."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def events_of_turns(turns: DataFrame) -> DataFrame:
    """An event log from finished turns (conv_id, turn, role, text): each row is a message.

    Messages are ordered by turn, rows of one turn by role and text, nulls first; repeated rows are messages of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("seq"), "role", "text").select(
        "conv_id", "seq", F.col("seq").alias("message"), F.lit(PART).alias("kind"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log (conv_id, seq, message, kind, role, text) into final messages (conv_id, message, role, text).

    ``message`` is the place of the event's message in its conversation.  Events of one ``seq`` are ordered by message, kind, role and
    text.  A null text or role is empty; a message has the role of its first remaining event that names one.  Kinds other than edit
    and regeneration add text.
    """
    order = ["seq", "message", "kind", "role", "text"]
    later = Window.partitionBy("conv_id").orderBy(*(F.desc(c) for c in order)).rowsBetween(Window.unboundedPreceding, -1)
    restart = F.when(F.col("kind").isin(EDIT, REGENERATION), F.col("message"))
    parts = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    return (events.select("conv_id", *order)
            .withColumn("withdrawn", F.min(restart).over(later))
            .where("withdrawn IS NULL OR withdrawn > message")
            .groupBy("conv_id", "message").agg(parts.alias("parts"))
            .select("conv_id", "message", F.coalesce(F.get(F.filter("parts.role", lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
                    F.array_join("parts.text", "").alias("text")))


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """Render messages (conv_id, message, role, text), one row for each conversation.

    ``segments`` are the pieces of the rendered text in order, each with ``loss``: whether a model is to learn it, which holds for the
    texts of role ``learned``.  The rendered text is the pieces joined (``formatted``).  Roles are URL-encoded, so that one with a line
    feed or a mark can't break the template.
    """
    text = escape(F.coalesce("text", F.lit("")))
    role = F.coalesce("role", F.lit(""))
    pieces = F.array(
        F.struct(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(text.alias("text"), (role == learned).alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    return (messages.select("conv_id", F.struct("message", pieces.alias("pieces")).alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.flatten("turns.pieces").alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_back(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")
    return F.transform(turns, lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, r"\A<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(turn, r"\A<\|im_start\|>[^\n]*\n", "")).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and checksums of what rendered conversations hold, read back from the rendered text."""
    return rendered.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
                           learned_text(F.col("segments")).alias("learned")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
