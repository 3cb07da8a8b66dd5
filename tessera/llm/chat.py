"""Chat formatting with a loss mask, in Spark expressions only.

A conversation becomes one string. Each run of turns by one speaker is

    <s>[INST]role[/INST]text</s>

and further texts of the same speaker follow within it, each after an empty
header ``[INST][/INST]``. Control strings inside roles and texts get a
backslash before their closing bracket, one more than they have, so reading
back takes exactly one away and any text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import whole_text

START, END, HEAD, BODY = "<s>", "</s>", "[INST]", "[/INST]"
SAME_SPEAKER = HEAD + BODY
# A control string with any number of backslashes before its closing bracket.
_CONTROL = r"(</?s|\[/?INST)(\\*)([>\]])"
_ESCAPED = r"(</?s|\[/?INST)\\(\\*)([>\]])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: the id, ``formatted`` and ``loss_spans``, an array of
    (start, length) in code points that covers the texts of ``learned_role``.

    Every row is a turn, also repeated ones, in the order of turn, role and
    text with nulls first. Null roles and texts are empty. A null conversation
    id is a conversation of its own. One conversation must fit a string.
    """
    gathered = (turns.select(F.col(conv_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"),
        escape(whole_text(role_col)).alias("role"), escape(whole_text(text_col)).alias("text")).alias("t"))
        .groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def head(t: Column, i: Column) -> Column:
        same = F.coalesce(F.get("turns", i - 1)["role"] == t["role"], F.lit(False))
        return (F.when(same, F.lit(SAME_SPEAKER))
                .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")),
                                    F.lit(START + HEAD), t["role"], F.lit(BODY))))

    parts = gathered.withColumn("heads", F.transform("turns", head))
    # Running position: each turn's text starts after everything before it and its own head.
    walked = F.aggregate(
        F.arrays_zip("turns", "heads"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, x: F.struct(
            (state["at"] + F.length(x["heads"]) + F.length(x["turns"]["text"])).alias("at"),
            F.when((x["turns"]["role"] == learned_role) & (x["turns"]["text"] != ""), F.concat(
                state["spans"], F.array(F.struct((state["at"] + F.length(x["heads"])).alias("start"),
                                                 F.length(x["turns"]["text"]).alias("length")))))
            .otherwise(state["spans"]).alias("spans")))
    body = F.array_join(F.transform(F.arrays_zip("turns", "heads"),
                                    lambda x: F.concat(x["heads"], x["turns"]["text"])), "")
    return parts.select(F.col("id").alias(conv_col), F.concat(body, F.lit(END)).alias("formatted"),
                        walked["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) of a formatted conversation, as before formatting."""
    runs = F.filter(F.split(formatted, r"</s>"), lambda x: x != "")

    def turns(run: Column) -> Column:
        role = F.substring_index(F.substring(run, F.lit(len(START + HEAD) + 1), F.length(run)), BODY, 1)
        texts = F.split(F.substring(run, F.length(role) + len(START + HEAD + BODY) + 1, F.length(run)),
                        r"\[INST\]\[/INST\]")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(runs, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, as before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")
