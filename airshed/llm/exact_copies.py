"""Exact duplicates by progressive refinement, with built-in functions only.

Texts are equal when they are the same after every run of blanks, tabs and line
breaks counts as one space; null counts as empty.  Documents are grouped by
length, within a length by a hash of their first characters, and only those that
still share a group get a hash over their full text.  Of equal texts the row
with the smallest ``doc_id`` stays (null ids last); of several rows with that
id, exactly one.

Only hashes and ids are shuffled, never texts.  What tells a task which texts
share a group is a bit filter of fixed size.  A text that it takes for shared by
mistake is hashed in full and found to be alone.  Groups are counted by partial
aggregation before the shuffle and joined back, the few large ones by broadcast,
so a text that makes up a third of the corpus is not gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import spare_name
from airshed.session import checkpointed, stored

#: Characters under the first, cheap hash.
HEAD = 128

#: The filter of shared groups has this many words of 64 bits, at most 16 MB however many groups there are.
FILTER_WORDS = 1 << 20

#: Groups with more than one in so many rows are joined back by broadcast; there can't be more of them than this.
LARGE_GROUPS = 1000


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, text: str = "text", **more: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``.

    ``more`` names further columns to compute from each row and carry along.
    """
    same = normalised(text)
    size, head = F.length(same), F.xxhash64(F.substring(same, 1, HEAD))
    seen = docs.select(size.alias("_size"), head.alias("_head")).groupBy("_size", "_head").count()
    word, bit = _filter_place(F.col("_size"), F.col("_head"))
    shared = checkpointed(seen.where("count > 1").groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    rows = docs.select("doc_id", *(column.alias(name) for name, column in more.items()),
                       size.alias("_size"), head.alias("_head"), same.alias("_same"))
    rows = rows.withColumn("_word", word).join(F.broadcast(shared), "_word", "left")
    rows = checkpointed(rows.select(
        "doc_id", *more, F.when(F.col("_bits").bitwiseAND(bit) != 0, F.sha2("_same", 256)).alias("_full"),
        F.monotonically_increasing_id().alias("_row")))
    # Ids sort before null in this order, and the row number decides between equal ids.
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row"))
    hashed = rows.where("_full IS NOT NULL")
    groups = hashed.groupBy("_full").agg(F.min(order).alias("_first"), F.count("*").alias("group_size"))
    large = F.broadcast(checkpointed(groups.where(F.col("group_size") * LARGE_GROUPS > rows.count())))
    grouped = hashed.join(large, "_full").unionByName(
        hashed.join(large, "_full", "left_anti").join(groups, "_full"))
    copies = grouped.select(
        "doc_id", F.col("_first.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"), *more)
    alone = rows.where("_full IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), *more)
    return copies.unionByName(alone)


def _filter_place(size: Column, head: Column) -> tuple[Column, Column]:
    """A group's word in the filter, and its bit in that word."""
    mixed = F.xxhash64(size, head)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), mixed.bitwiseAND(F.lit(63)).cast("int"))
    return F.pmod(F.shiftright(mixed, 6), F.lit(FILTER_WORDS)), bit


def drop_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an earlier kept row has."""
    row = spare_name(docs, "document_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "exact-copies")
    kept = find_copies(numbered, text, **{row: F.col(row)}).where("kept").select(row)
    return numbered.join(kept, row, "left_semi").select(docs.columns)
