"""Logged conversations reduced to their fullest form and rendered as training text.

Chat services often log a conversation anew after every turn, so the log
holds each one many times as a growing prefix. A hash over the first n turns
is kept for every n: a conversation whose whole hash appears as a shorter
prefix of another one is a snapshot and goes. Of equal conversations, the one
with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Two hashes of 64 bits each, so that chance collisions are out of reach.
PREFIX = ["first_hash", "second_hash"]


def _plain(text: Column) -> Column:
    """Text in which nothing can pass for a marker of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def render_turn(role: Column, text: Column) -> Column:
    """One turn with its markers; a null role or text is empty."""
    return F.concat(F.lit(OPEN), _plain(role), F.lit("\n"), _plain(text), F.lit(CLOSE + "\n"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Distinct turns with their ``place`` in the conversation and the hashes of all turns up to it.

    Turns follow ``turn``, nulls first; turns with equal numbers follow role
    and text. Exact repeats of a numbered turn count once; turns without a
    number may well say the same twice, so all of them count.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("sent"))
    rows = rows.withColumn("sent", F.explode(F.sequence(F.lit(1), F.when(F.col("turn").isNull(), F.col("sent")).otherwise(1)))).drop("sent")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("place", F.count(F.lit(1)).over(order))
    return placed.select(
        "*",
        F.bit_xor(F.xxhash64("place", "role", "text")).over(order).alias(PREFIX[0]),
        F.bit_xor(F.xxhash64("text", "role", "place")).over(order).alias(PREFIX[1]),
    )


def collapse_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one begins with: ``conv_id``, ``n_turns``, ``n_logged``, ``text``.

    ``n_logged`` counts equal logged copies. Each turn with a null ``conv_id``
    is a conversation of its own. Other columns are not carried. An empty
    table gives no rows.
    """
    prefixes = turn_prefixes(turns.where("conv_id IS NOT NULL"))
    last = Window.partitionBy("conv_id")
    prefixes = prefixes.withColumn("n_turns", F.max("place").over(last))
    ended = prefixes.where("place = n_turns").select("n_turns", *PREFIX, "conv_id", F.lit(None).cast("string").alias("alone"))
    role, text, place = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")), F.lit(1).cast("long")
    alone = turns.where("conv_id IS NULL").select(
        place.alias("n_turns"),
        F.xxhash64(place, role, text).alias(PREFIX[0]),
        F.xxhash64(text, role, place).alias(PREFIX[1]),
        "conv_id",
        render_turn(role, text).alias("alone"),
    )
    whole = ended.unionByName(alone).groupBy("n_turns", *PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged"), F.max("alone").alias("alone")
    )
    shorter = prefixes.where("place < n_turns").select(F.col("place").alias("n_turns"), *PREFIX).distinct()
    kept = whole.join(shorter, ["n_turns", *PREFIX], "left_anti").select(F.col("conv_id").alias("_kept"), "n_turns", "n_logged", "alone")

    named = kept.where("_kept IS NOT NULL").select(F.col("_kept").alias("conv_id"), "n_logged")
    said = prefixes.join(named, "conv_id").groupBy("conv_id", "n_turns", "n_logged").agg(
        F.sort_array(F.collect_list(F.struct("place", render_turn(F.col("role"), F.col("text")).alias("said")))).alias("turns")
    )
    named = said.select("conv_id", "n_turns", "n_logged", F.array_join("turns.said", "").alias("text"))
    return named.unionByName(kept.where("_kept IS NULL").select(F.col("_kept").alias("conv_id"), "n_turns", "n_logged", F.col("alone").alias("text")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations, collapsed and rendered for training."""
    return collapse_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
