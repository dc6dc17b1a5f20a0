"""Chat transcripts from logs that saved a conversation again after each turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdflow.llm.scratch import stored

START, END = "<|im_start|>", "<|im_end|>"


def _filled(turns: DataFrame) -> DataFrame:
    """Turns with the role and text that rendering uses where they are null, so that hashes tell them apart."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def whole_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies)``: the conversations that no longer one begins with.

    Every turn gets two hashes of all turns up to it: running exclusive-ors of hashes that hold the turn's
    position, role and text. A conversation whose last hashes occur inside a longer one is a snapshot of it and
    goes. Of equal conversations the one with the smallest conv_id stays, and ``copies`` counts them.

    Hashes of shared beginnings and of copies are made distinct before they are joined, so a first turn that
    opens a third of all conversations is one row.
    """
    rows = _filled(turns).select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b")).distinct()
    by = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = rows.select("conv_id", "a", "b", F.row_number().over(by).alias("n"), F.lead(F.lit(1)).over(by).alias("more"), "turn")
    so_far = by.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = stored(placed.select(
        "conv_id", "n", F.col("more").isNull().alias("last"),
        F.bit_xor(F.xxhash64("n", "a", "b")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("b", "n", "a")).over(so_far).alias("b")), "turn-prefixes")
    full = prefixes.where("last").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = prefixes.where("not last").select("n", "a", "b").distinct()
    return full.join(begun, ["n", "a", "b"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """One rendered chat for each whole conversation: ``(conv_id, n_turns, copies, chat)``.

    ``turns(conv_id, turn, role, text)`` may repeat rows; repeats count once. Turns with equal numbers follow
    the order of their content hashes. A null role becomes ``unknown``, a null text is empty, a null turn number
    comes first, and rows with a null conv_id form one conversation. Markers that occur inside a text get a space, so a text cannot open a turn.
    """
    whole = stored(whole_conversations(turns), "whole-conversations")
    rows = (_filled(turns).join(whole.select(F.col("conv_id").alias("_id")), F.col("conv_id").eqNullSafe(F.col("_id")), "left_semi"))
    text = F.replace(F.col("text"), F.lit("<|im_"), F.lit("< |im_"))
    line = F.concat(F.lit(START), F.col("role"), F.lit("\n"), text, F.lit(END + "\n"))
    marked = rows.select("conv_id", F.struct("turn", F.xxhash64("role", "text").alias("a"),
                                             F.xxhash64("text", "role", F.lit(1)).alias("b"), line.alias("line")).alias("x"))
    chats = marked.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.array_distinct(F.collect_list("x"))), lambda x: x["line"]), "").alias("chat"))
    named = whole.withColumnRenamed("conv_id", "_id")
    return chats.join(named, F.col("conv_id").eqNullSafe(F.col("_id"))).select("conv_id", "n_turns", "copies", "chat")
