"""Rebuilds conversations from event logs and renders them as training text with a loss mask.

Everything here is DataFrame expressions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"


def escape(text: Column) -> Column:
    r"""Text in which no control string can occur: each ``<|`` gains a backslash, as do ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of an event log: ``conv_id``, ``message``, ``role`` and ``text``.

    Events have ``conv_id``, ``seq``, ``message``, ``role``, ``kind`` and
    ``text``. A ``delta`` adds to its message. An ``edit`` replaces the message
    so far, and a ``regenerate`` discards it; later deltas add to what they
    leave. An event that was delivered twice counts once, events with one
    ``seq`` apply in the order of kind and text, null text adds nothing, and a
    message takes the largest role that its events name.
    """
    w = Window.partitionBy("conv_id", "message")
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    reset = F.col("kind").isin("edit", "regenerate")
    # Only events from the last reset on count. The window and the grouping share one shuffle.
    current = events.withColumn("_event", event)
    current = current.withColumn("_reset", F.max(F.when(reset, F.col("_event"))).over(w)).withColumn("_role", F.max("role").over(w))
    current = current.where("_reset is null or _event >= _reset")
    parts = F.filter(F.array_sort(F.collect_set("_event")), lambda p: p["kind"] != "regenerate")
    folded = F.array_join(F.transform(parts, lambda p: p["text"]), "")
    return current.groupBy("conv_id", "message").agg(F.max("_role").alias("role"), folded.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, and ``segments`` whose texts in a row are ``formatted``.

    Each segment has ``text`` and ``loss``, true for what an assistant says and
    for nothing else. Messages follow in the order of ``message``. Roles and
    texts are escaped; null ones are empty. A conversation is one string, so it
    must fit in a row.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    said = F.struct("message", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def marked(t: Column) -> Column:
        fixed = F.lit(False).alias("loss")
        return F.array(
            F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), fixed),
            F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), fixed),
        )

    rendered = turns.select("conv_id", F.flatten(F.transform("turns", marked)).alias("segments"))
    return rendered.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(START) + 1))
        line = F.instr(body, "\n")
        role = unescape(F.replace(F.left(body, line - 1), F.lit(LINE), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substr(body, line + 1)).alias("text"))

    return F.transform(pieces, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold and render an event log, and describe each conversation from what was rendered."""
    rendered = render(fold_events(events)).select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rendered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
