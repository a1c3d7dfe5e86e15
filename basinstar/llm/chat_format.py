"""Chat formatting: conversations become one training text each, with a loss mask.

The turns of a conversation are collected, sorted and joined with Spark
expressions only. Adjacent turns of one role share their marks::

    <s>[INST]user[SAYS]first question[NEXT]second question[/INST]answer</s>

Model turns stand bare before ``</s>``; every other role is named after
``[INST]``. Where a text or role holds one of these control strings itself, a
backslash behind its bracket breaks it up; reading the text back removes it.

A conversation is one record of the result, so its turns are gathered in one
row. Every step over them takes time in proportion to their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_ROLE = "assistant"
BEGIN, PROMPT, SAYS, NEXT, PROMPT_END, MODEL_END = "<s>", "[INST]", "[SAYS]", "[NEXT]", "[/INST]", "</s>"
_CONTROL = r"/?(?:s>|INST\]|SAYS\]|NEXT\])"


def escape(text: Column) -> Column:
    """Break up control strings, also those that are broken up already."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``segments`` of ``text`` and ``loss``.

    Joined, the segments are the formatted text; the model learns those with
    ``loss``. Rows are ordered by ``turn``, a missing one last, then by role and
    text; repeated rows stay. A null role or text counts as empty. Other columns
    are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    all_turns = F.col("turns")

    def segments(x: Column, i: Column) -> Column:
        model = x.role == MODEL_ROLE
        starts = (i == 0) | (F.get(all_turns, i - 1).role != x.role)
        ends = (i == F.size(all_turns) - 1) | (F.get(all_turns, i + 1).role != x.role)
        before = F.when(~starts, NEXT).when(model, "").otherwise(F.concat(F.lit(PROMPT), escape(x.role), F.lit(SAYS)))
        after = F.when(~ends, "").when(model, MODEL_END).otherwise(PROMPT_END)
        return F.array(_segment(before, F.lit(False)), _segment(escape(x.text), model), _segment(after, F.lit(False)))

    begin = F.array(_segment(F.lit(BEGIN), F.lit(False)))
    return (
        sorted_turns.select("conv_id", F.concat(begin, F.flatten(F.transform(all_turns, segments))).alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role, text``) of a formatted conversation, unescaped, in order."""
    body = F.substring(formatted, len(BEGIN) + 1, 2**31 - 1)
    merged = F.filter(F.split(body, r"(?<=\[/INST\])|(?<=</s>)"), lambda part: part != "")

    def rows(part: Column) -> Column:
        prompt = part.startswith(PROMPT)
        says = F.instr(part, SAYS)
        role = F.when(prompt, F.substr(part, F.lit(len(PROMPT) + 1), says - len(PROMPT) - 1)).otherwise(MODEL_ROLE)
        first = F.when(prompt, says + len(SAYS)).otherwise(1)
        end = F.when(prompt, len(PROMPT_END)).otherwise(len(MODEL_END))
        texts = F.split(F.substr(part, first, F.length(part) - end - first + 1), r"\[NEXT\]")
        return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(merged, rows))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say when they are read back."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
