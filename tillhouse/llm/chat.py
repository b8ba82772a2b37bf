"""Chat formatting: conversations rebuilt from their event log, then rendered with a loss mask.

A log row is an event: conv_id, turn, seq, kind, role, text. ``seq`` orders the log, ``turn`` says where in the
conversation the event belongs. Kinds: ``message`` opens a message, ``delta`` adds streamed text to the message open
in its turn, ``edit`` and ``regenerate`` open a message that replaces what its turn and all later turns held so far.

Everything is window and aggregate work on one shuffle by conversation. A conversation becomes one value, so it has to
fit in memory; its events are filtered and folded by spilling windows before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "### "
TURN_END = "</turn>\n"
REPLACING = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """Text in which neither control string can occur: ``\\``, ``#`` and the slash of ``</turn>`` get a backslash."""
    return F.regexp_replace(text, r"([\\#]|/(?=turn>))", r"\\$1")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"\\([\\#/])", "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: conv_id, position (from 1), role, text.

    Null text counts as empty, a null kind as ``message``. Events of one turn with equal ``seq`` are taken by role, then
    text; repeated ``message`` rows stay messages of their own. A ``delta`` without an open message opens one. Null ids
    form one conversation. Other columns are ignored; an empty log gives no rows.
    """
    log = events.select(
        "conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text")
    )
    # An event is gone if a later replacement hit its turn or an earlier one. Of several for one turn the latest counts.
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    replaced = F.when(F.col("kind").isin(*REPLACING), F.struct("turn", (-F.col("seq")).alias("back")))
    log = log.withColumn("cut", F.min(replaced).over(later))
    stands = F.col("cut").isNull() | (F.col("turn") < F.col("cut.turn")) | (F.col("cut.back") == -F.col("seq"))
    order = Window.partitionBy("conv_id").orderBy("turn", "seq", "role", "text")
    opens = (F.col("kind") != "delta") | ~F.col("turn").eqNullSafe(F.lag("turn").over(order))
    return (
        log.where(stands)
        .select("*", F.row_number().over(order).alias("at"), opens.cast("int").alias("opens"))
        .withColumn("position", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("conv_id", "position")
        .agg(
            F.min_by("role", "at").alias("role"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), "").alias("text"),
        )
    )


def format_conversations(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and formatted, the segments in a row.

    A turn reads ``### role: text</turn>``. Only texts of ``loss_role`` bear loss, each as a segment of its own, so that a
    tokenizer run segment by segment puts the mask on token boundaries.
    """
    messages = F.transform(F.array_sort(F.collect_list(F.struct("position", "role", "text"))), lambda m: F.struct(
        F.concat(F.lit(TURN_START), F.regexp_replace(escape(F.coalesce(m["role"], F.lit(""))), ":", r"\\:"), F.lit(": ")).alias("head"),
        escape(m["text"]).alias("text"),
        F.coalesce(m["role"] == loss_role, F.lit(False)).alias("loss"),
    ))
    segments = F.flatten(F.transform("messages", lambda m: F.array(
        F.struct(m["head"].alias("text"), F.lit(False).alias("loss")),
        F.struct(m["text"].alias("text"), m["loss"].alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
    )))
    return (
        fold_messages(events).groupBy("conv_id").agg(messages.alias("messages"))
        .select("conv_id", segments.alias("segments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    head = r"^### ((?:[^\\:]|\\.)*): "
    return F.transform(turns, lambda t: F.struct(
        F.regexp_replace(F.regexp_extract(t, head, 1), r"\\([\\#/:])", "$1").alias("role"),
        unescape(F.regexp_replace(t, head, "")).alias("text"),
    ))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and digests them, to compare against their source.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each turn), loss_chars and loss_sha256
    (over all text under the loss mask, unescaped) and formatted_chars.
    """
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), F.array_join(loss, "").alias("loss"), F.char_length("formatted").alias("chars"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.col("chars").cast("long").alias("formatted_chars"),
        )
    )
