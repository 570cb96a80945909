"""Chat logs: collapse cumulative snapshots, then render conversations.

A client that logs the whole conversation after every answer leaves many
conversations that are the beginning of a longer one.  Rolling hashes of the
turns so far find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["length", "a", "b", "c", "d"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Per conversation and number of first turns: ``conv_id``, ``length``, the
    rolling hash of those turns (``a`` to ``d``) and ``whole``, whether they are
    all.  Turns go by ``turn`` (null last), ties by content; a row that repeats
    another of its conversation counts once."""
    content = [F.xxhash64(F.lit(i), "role", F.col("role").isNull(), "text", F.col("text").isNull()).alias(f"h{i}") for i in (1, 2)]
    so_far = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "h1", "h2")
    placed = turns.select("conv_id", "turn", *content).distinct().withColumn("length", F.row_number().over(so_far))
    one, two = F.xxhash64("length", "h1", "h2"), F.xxhash64("h2", "length", "h1")
    halves = one.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(one, 32), two.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(two, 32)
    rolling = so_far.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "length", *(F.sum(h).over(rolling).alias(n) for h, n in zip(halves, PREFIX[1:])), F.lead("length").over(so_far).isNull().alias("whole")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that are not the beginning of a longer one: ``conv_id``
    (the smallest of equal ones), ``n_turns`` and ``copies``."""
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("whole").groupBy(PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return whole.join(prefixes.where("not whole").select(PREFIX).distinct(), PREFIX, "left_anti").select(
        "conv_id", F.col("length").alias("n_turns"), "copies"
    )


def chat_markup(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation of ``turns(conv_id, turn, role, text)``:
    ``conv_id``, ``n_turns``, ``copies`` and the rendered ``chat``.

    A null role is rendered as ``unknown``, a null text as empty.  Rows without
    ``conv_id`` belong to no conversation.  A conversation becomes one value, so
    it has to fit into a task's memory."""
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    lines = F.transform(F.array_sort(F.collect_set(order)), lambda t: chat_markup(t["role"], t["text"]))
    return (
        turns.join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.array_join(lines, "").alias("chat"))
    )
