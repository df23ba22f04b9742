"""Chat formatting in Spark expressions.

A conversation becomes one string of messages::

    <s>[INST]text</s>      a user message
    <s>[SYS]text</s>       a system message
    <s>[BOT]text</s>       an assistant message, the text under the loss mask
    <s>[role=x]text</s>    any other role

Adjacent turns of one role share a message, joined by ``<n>``.  Inside texts
and roles ``<`` is written ``<<>`` and ``[`` is written ``<[>``, so no text
can contain a control string, and reading back restores every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.session import read_table

TAGS = {"user": "[INST]", "system": "[SYS]", "assistant": "[BOT]"}
OPEN, CLOSE, NEXT = "<s>", "</s>", "<n>"


def escape(text: Column) -> Column:
    """Write ``<``, ``[`` and ``]`` so that no control string can arise."""
    return F.regexp_replace(text, r"([<\[\]])", r"<$1>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<([<\[\]])>", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_runs`` for each conversation.

    ``loss_runs`` is the loss mask of ``formatted`` as run lengths in code points:
    per turn, ``skip`` characters without loss, then ``take`` characters of
    assistant text.  Turns go by ``turn``, nulls first; ties by role, then text.
    A null text is empty, a null role is tagged ``[role]``.  Repeated rows are
    repeated turns.  Rows with a null ``conv_id`` form one conversation.
    """
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "role", F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    tags = F.create_map(*[F.lit(x) for pair in TAGS.items() for x in pair])

    def tag(role: Column) -> Column:
        other = F.concat(F.lit("[role="), escape(role), F.lit("]"))
        return F.coalesce(F.try_element_at(tags, role), other, F.lit("[role]"))

    def piece(turn: Column, i: Column) -> Column:
        joins = (i > 0) & F.get("turns", i - 1)["role"].eqNullSafe(turn["role"])
        mark = F.when(joins, F.lit(NEXT)).otherwise(
            F.concat(F.when(i > 0, F.lit(CLOSE)).otherwise(F.lit("")), F.lit(OPEN), tag(turn["role"])))
        return F.struct(mark.alias("mark"), escape(turn["text"]).alias("body"),
                        turn["role"].eqNullSafe(F.lit("assistant")).alias("loss"))

    def run(p: Column) -> Column:
        mark, body = F.length(p["mark"]), F.length(p["body"])
        return F.struct(F.when(p["loss"], mark).otherwise(mark + body).alias("skip"),
                        F.when(p["loss"], body).otherwise(0).alias("take"))

    return rows.select("conv_id", F.transform("turns", piece).alias("pieces")).select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["body"])), ""),
                 F.lit(CLOSE)).alias("formatted"),
        F.transform("pieces", run).alias("loss_runs"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    messages = F.split(formatted, CLOSE)
    roles = F.create_map(*[F.lit(x) for role, t in TAGS.items() for x in (t, role)])

    def turns(message: Column) -> Column:
        tag = F.regexp_extract(message, r"(?s)^<s>(\[.*?(?<!<)\])", 1)
        other = F.when(tag != "[role]", unescape(F.regexp_extract(tag, r"(?s)^\[role=(.*)\]$", 1)))
        role = F.coalesce(F.try_element_at(roles, tag), other)
        body = F.substr(message, F.length(tag) + len(OPEN) + 1)
        return F.transform(F.split(body, NEXT),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns))


def masked_text(formatted: Column, loss_runs: Column) -> Column:
    """The text under the loss mask, cut out of ``formatted`` by ``loss_runs`` and unescaped."""
    mask = F.flatten(F.transform(loss_runs, lambda run: F.concat(
        F.array_repeat(F.lit(False), run["skip"]), F.array_repeat(F.lit(True), run["take"]))))
    # One pass over the characters: cutting out each run would scan the text anew for every turn.
    taken = F.zip_with(F.split(formatted, ""), mask, lambda char, loss: F.when(loss, char))
    return unescape(F.array_join(taken, ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reading them back gives."""
    return read_back(format_chats(turns))


def read_back(chats: DataFrame) -> DataFrame:
    """Read formatted ``chats`` (``conv_id, formatted, loss_runs``): turn
    count and digest, and length and digest of the text under the loss mask."""
    back = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("t"),
                        masked_text(F.col("formatted"), F.col("loss_runs")).alias("loss"))
    all_turns = F.array_join(F.transform("t", lambda x: F.concat(
        F.coalesce(x["role"], F.lit("")), F.lit("\n"), x["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
