"""Chat formatting: logged conversations rendered as training texts, without snapshots of unfinished ones.

Chat logs hold a conversation again after every turn.  A rolling hash over its turns marks
each beginning of a conversation; one whose whole hash is the beginning of a
longer one is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.plans.tables import stored

START, END = "<|im_start|>", "<|im_end|>"


def turns_of(conversations: DataFrame) -> DataFrame:
    """Turns with ``content``, a digest of role and text that keeps nulls apart and orders turns of equal number."""
    given = conversations.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    marks = [F.when(F.col(c).isNull(), F.lit("-")).otherwise(F.concat(F.length(c), F.lit("+"), c)) for c in ("role", "text")]
    return given.withColumn("content", F.md5(F.concat(*marks)))


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, n, x, y, whole``: a 128-bit hash of the first ``n`` turns, for each ``n``; repeated turns count once."""
    own = Window.partitionBy("conv_id")
    in_order = own.orderBy("turn", "content")
    numbered = turns.select("conv_id", "turn", "content").distinct().withColumn("n", F.row_number().over(in_order))
    rolling = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return numbered.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "content")).over(rolling).alias("x"),
        F.bit_xor(F.xxhash64("content", "n")).over(rolling).alias("y"),
        (F.col("n") == F.count("*").over(own)).alias("whole"),
    )


def maximal(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies``: conversations that no longer one begins with, equal ones once under the smallest id."""
    marks = stored(beginnings(turns), "chat-beginnings")
    begun = marks.where("NOT whole").select("n", "x", "y").distinct()
    ended = marks.where("whole").groupBy("n", "x", "y").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return ended.join(begun, ["n", "x", "y"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "copies")


def rendered(role: Column, text: Column) -> Column:
    """A turn between its marks.  Marks inside a text are broken, so that no text can pose as another turn."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    return F.concat(F.lit(START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), plain, F.lit(f"{END}\n"))


def formatted(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies, text`` of each conversation that is not the beginning of a longer one.

    Turns go by number, those without one first.  Repeated rows count once.  A null role
    is called unknown, a null text is empty, and rows without a ``conv_id``
    belong to no conversation.  Other columns are ignored.
    """
    turns = turns_of(conversations)
    kept = stored(maximal(turns), "chats")
    spoken = turns.join(kept.select("conv_id"), "conv_id", "left_semi")
    row = F.struct("turn", "content", rendered(F.col("role"), F.col("text")).alias("text"))
    texts = spoken.groupBy("conv_id").agg(F.array_sort(F.collect_set(row)).alias("turns"))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "copies", F.array_join("turns.text", "").alias("text"))
