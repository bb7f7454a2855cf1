"""Conversations as training text that can be parsed back to its turns.

A turn is rendered as::

    ### role:
    text
    </turn>

``###`` and ``</turn>`` are control strings.  Where a role or text holds one,
it gets one more backslash than the writer gave it, and the parser takes one
away, so every text comes back as it was.  Each turn is parsed as soon as it is
rendered; only one that doesn't come back as it was is escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONTROL = r"###|</turn>"
_TURN_END = "\n</turn>\n"
# The first line of a turn; a line break inside a role follows a backslash.
_HEADER = r"(?s)^### (.*?):(?<!\\)\n"


def _escape(text: Column, control: str = _CONTROL) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)(\\*+)({control})", r"\\$1$2")


def _unescape(text: Column, control: str = _CONTROL) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+)({control})", "$1$2")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit(":\n"), text, F.lit(_TURN_END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    parts = F.split(formatted, _TURN_END, -1)
    turn = lambda part: F.struct(
        _unescape(F.regexp_extract(part, _HEADER, 1), _CONTROL + "|\n").alias("role"),
        _unescape(F.regexp_replace(part, _HEADER, "")).alias("text"))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted, loss_mask and identical.  ``loss_mask`` lists
    (start, end) of the texts of role ``learn_from`` in ``formatted``, in code
    points, end exclusive.  ``identical`` says whether parsing ``formatted``
    gives the source's turns back.

    Turns go by number, then role and text; null numbers come first.  A null
    role or text is empty, rows that repeat are turns of their own, and rows
    with a null conv_id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    comes_back = ~F.concat("role", F.lit("\n"), "text").rlike(_CONTROL) & (parse_turns(plain) == F.array(F.struct("role", "text")))
    rows = rows.withColumn("escaped", ~comes_back)
    own = lambda name, control: F.when(F.col("escaped"), _escape(F.col(name), control)).otherwise(F.col(name))
    rows = rows.withColumn("shown_role", own("role", _CONTROL + "|\n")).withColumn("shown_text", own("text", _CONTROL))
    rows = rows.withColumn("rendered", _render(F.col("shown_role"), F.col("shown_text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("rendered")).over(in_order) - len(_TURN_END)
    rows = rows.withColumn("place", F.count("*").over(in_order)).withColumn("end", end)
    turn = F.struct("place", "rendered", "role", "text", (F.col("end") - F.length("shown_text")).alias("start"), "end")
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    masked = F.filter("turns", lambda t: t["role"] == learn_from)
    found = found.select(
        "conv_id", F.array_join("turns.rendered", "").alias("formatted"),
        F.transform(masked, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_mask"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    return found.select("conv_id", "formatted", "loss_mask", (parse_turns(F.col("formatted")) == F.col("source")).alias("identical"))


def format_report(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them."""
    found = format_conversations(turns)
    under_mask = F.transform("loss_mask", lambda m: _unescape(F.substring(F.col("formatted"), (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int"))))
    found = found.withColumn("read", parse_turns(F.col("formatted"))).withColumn("learned", F.array_join(under_mask, ""))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "identical")
