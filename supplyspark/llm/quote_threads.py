"""Conversations rebuilt from the quotes in messages.

Replies carry the text they answer as quoted lines ("> ..."), nested for older
messages. Quoted lines are normalised, hashed and joined to the message that
first said them in answer to the same passage, which the next quote level tells;
the message that most of a reply's quoted words come from is its parent. Chains
of parents then give each conversation, its order of replies, and texts without
the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.storage import saved

#: One or more quote marks at the start of a line, with spaces between them.
QUOTE_MARKS = r"^\s*(?:>\s?)+"


def quote_level(line: Column) -> Column:
    """How many quote marks open a line."""
    return F.regexp_count(F.regexp_extract(line, QUOTE_MARKS, 0), F.lit(">"))


def quote_lines(messages: DataFrame) -> DataFrame:
    """Non-blank lines of each message: ``message_id``, ``sent_at``, ``line_no``, ``level``, ``passage`` (a hash) and ``words``."""
    lines = messages.select("message_id", "sent_at", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    said = F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", QUOTE_MARKS, "")), r"[^\p{L}\p{N}]+", " "))
    return (
        lines.select("message_id", "sent_at", "line_no", quote_level(F.col("line")).alias("level"), said.alias("said"))
        .where("said != ''")
        .select("message_id", "sent_at", "line_no", "level", F.xxhash64("said").alias("passage"),
                F.size(F.split("said", " ")).alias("words"))
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of each message that quotes an earlier one.

    An original is known by what it says and by the first passage that it quotes
    itself, so "Thanks!" in two conversations is two originals; equal ones count as
    the earliest. Where no message fits the direct quotes, the next level decides,
    so a reply to a lost message joins what that one answered. If no level fits,
    as when older quotes were cut off, the passage alone decides. The parent is the
    message with most of the quoted words; of several, the latest.
    """
    lines = saved(quote_lines(messages))
    below = lines.where("level > 0").groupBy("message_id", (F.col("level") - 1).alias("level")).agg(
        F.min(F.struct("line_no", "passage")).getField("passage").alias("answers"))
    lines = saved(lines.join(below, ["message_id", "level"], "left").fillna({"answers": 0}))
    message = F.struct("sent_at", "message_id")
    said = lines.where("level = 0").groupBy("passage", "answers").agg(F.min(message).alias("origin"))
    anywhere = said.groupBy("passage").agg(F.min("origin").alias("earliest"))
    quoted = lines.where("level > 0").groupBy("message_id", "sent_at", "level", "passage", "answers").agg(F.sum("words").alias("words"))
    fits = F.coalesce(F.col("origin") < message, F.lit(False))
    votes = (
        quoted.join(anywhere, "passage").join(said, ["passage", "answers"], "left").where(F.col("earliest") < message)
        .select("message_id", fits.alias("fits"), (-F.col("level")).alias("nearness"), "words",
                F.when(fits, F.col("origin")).otherwise(F.col("earliest")).alias("origin"))
        .groupBy("message_id", "fits", "nearness", "origin").agg(F.sum("words").alias("words"))
    )
    return votes.groupBy("message_id").agg(
        F.max(F.struct("fits", "nearness", "words", "origin")).getField("origin").getField("message_id").alias("parent_id"))


def thread_positions(parents: DataFrame) -> DataFrame:
    """``message_id``, ``conversation_id`` (the first message) and ``depth`` of all messages.

    ``parents``: ``message_id`` and ``parent_id``, null for first messages.
    Every pass doubles how far up each message has looked.
    """
    seen = saved(parents.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                                F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth")))
    while True:
        above = seen.select(F.col("message_id").alias("top"), F.col("top").alias("next_top"), F.col("depth").alias("more"))
        seen = saved(seen.join(above, "top").select(
            "message_id", F.col("next_top").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "more"))
        if seen.where("more > 0").isEmpty():
            return seen.select("message_id", F.col("top").alias("conversation_id"), "depth")
        seen = seen.drop("more")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, in reply order within each conversation.

    Needs ``message_id`` (unique), ``sent_at`` and ``text``. Returns
    ``conversation_id``, ``depth`` (replies above the message), ``message_id``,
    ``parent_id``, ``sent_at`` and ``text``, sorted by conversation, depth, time
    and id. A message that quotes nothing known starts a conversation. Repeated
    rows count once; rows without an id are dropped, since nothing can refer to
    them. Null and empty texts give empty texts; a null time counts as earliest.
    """
    messages = messages.select("message_id", "sent_at", "text").where("message_id is not null").dropDuplicates(["message_id"])
    parents = saved(messages.select("message_id").join(link_replies(messages), "message_id", "left"))
    own = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: quote_level(line) == 0)
    return (
        messages.withColumn("text", F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))
        .join(parents, "message_id").join(thread_positions(parents), "message_id")
        .select("conversation_id", "depth", "message_id", "parent_id", "sent_at", "text")
        .orderBy("conversation_id", "depth", "sent_at", "message_id")
    )
