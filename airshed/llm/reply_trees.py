"""Conversations for training from trees of replies.

Every path from a root message to a leaf is a possible conversation.  Paths are
found by self-joins that double their reach: after each join a message knows
its ancestor twice as far up, so a thread of a thousand replies takes ten joins.
The same joins add up the scores along the way, the branches of each tree are
ranked by their mean score, and only the chosen paths are written out.

A turn is written as ``<turn:role>text</turn>`` and a line feed.  In texts, a
backslash becomes ``\\b`` and the ``<`` of a control string ``\\l``, so no text can
contain a control string and every text can be read back.

Of messages with the same id in a tree, the one with the greatest content
counts.  A message whose parent is missing is a root.  Messages that are their
own ancestors have no root and belong to no path.  Null texts and roles count as
empty; a null tree id is a tree of its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airshed.session import checkpointed

OPEN, CLOSE = "<turn:", "</turn>\n"
SPANS = "array<struct<start:long,length:long>>"


def escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b"))
    for control in ("<turn:", "</turn>"):
        text = F.replace(text, F.lit(control), F.lit("\\l" + control[1:]))
    return text


def unescape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\g"), F.lit(">"))
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jumps of 1, 2, 4, ... steps up (``node``, ``up``), and each message's way to its root.

    The second table has ``node``, ``depth`` (messages on the way, itself
    included) and ``total`` of their scores.  ``nodes`` has ``node``, ``parent``
    and ``score``.
    """
    known = nodes.select(F.col("node").alias("up"))
    reach = checkpointed(nodes.join(known, nodes.parent == known.up, "left").select(
        "node", "up", F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")))
    jumps, most = [], reach.count().bit_length()
    while len(jumps) <= most and reach.where("up IS NOT NULL").limit(1).count():
        jumps.append(reach.where("up IS NOT NULL").select("node", "up"))
        far = reach.toDF("middle", "farther", "more", "extra")
        open_ends = reach.where("up IS NOT NULL").join(far, F.col("up") == F.col("middle")).select(
            "node", F.col("farther").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("extra")).alias("total"))
        reach = checkpointed(open_ends.union(reach.where("up IS NULL")))
    return jumps, reach.where("up IS NULL").drop("up")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The turns of each tree's ``branches`` best paths.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score`` (null counts as zero).  One row per turn: ``tree_id``,
    ``leaf_id``, ``branch`` (from 1), ``path_score``, ``back`` (turns until the
    leaf), ``role`` and ``text``.
    """
    content = F.struct("parent_id", "role", "text", "score")
    messages = messages.where("message_id IS NOT NULL").groupBy("tree_id", "message_id").agg(
        F.max(content).alias("content"))
    messages = checkpointed(messages.select(F.struct("tree_id", "message_id").alias("node"), "content.*"))
    parent = F.when(F.col("parent_id").isNotNull(),
                    F.struct(F.col("node.tree_id").alias("tree_id"), F.col("parent_id").alias("message_id")))
    nodes = messages.select("node", parent.alias("parent"),
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    jumps, ways = ancestors(nodes)
    parents = nodes.select(F.col("parent").alias("node")).where("node IS NOT NULL").distinct()
    mean = (F.col("total") / F.col("depth")).alias("path_score")
    leaves = ways.join(parents, "node", "left_anti").select(F.col("node").alias("leaf"), mean)
    order = Window.partitionBy("leaf.tree_id").orderBy(F.desc("path_score"), "leaf.message_id")
    chosen = leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    turns = checkpointed(chosen.withColumns({"node": F.col("leaf"), "back": F.lit(0).cast("long")}))
    for power in reversed(range(len(jumps))):
        # Every distance is one sum of powers of two, so each ancestor comes once.
        above = turns.join(jumps[power], "node").select(
            "leaf", "path_score", "branch", F.col("up").alias("node"), (F.col("back") + (1 << power)).alias("back"))
        turns = checkpointed(turns.select(above.columns).union(above))
    return turns.join(messages.select("node", "role", "text"), "node").select(
        F.col("leaf.tree_id").alias("tree_id"), F.col("leaf.message_id").alias("leaf_id"), "branch",
        "path_score", "back", "role", "text")


def format_paths(turns: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per path with its text in ``formatted`` and the loss mask in ``loss``.

    ``loss`` lists the character ranges (start, length) of the texts, escaped as
    they stand there, whose role is in ``learn_from``.
    """
    path = ["tree_id", "leaf_id", "branch", "path_score"]
    role = F.replace(escape(F.col("role")), F.lit(">"), F.lit("\\g"))
    text = escape(F.col("text"))
    pieces = turns.select(*path, "back", F.concat(F.lit(OPEN), role, F.lit(">")).alias("head"), text.alias("body"),
                          F.coalesce(F.col("role").isin(*learn_from), F.lit(False)).alias("learn"))
    size = F.length("head") + F.length("body") + len(CLOSE)
    order = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("back"))
    begin = F.sum(size).over(order) - size + F.length("head")
    pieces = pieces.withColumn("begin", begin).groupBy(*path).agg(F.sort_array(F.collect_list(F.struct(
        "begin", F.concat("head", "body", F.lit(CLOSE)).alias("piece"), F.length("body").alias("length"),
        "learn"))).alias("turns"))
    loss = F.transform(F.filter("turns", lambda turn: turn.learn),
                       lambda turn: F.struct(turn.begin.alias("start"), turn.length.alias("length")))
    return pieces.select(*path, F.array_join(F.transform("turns", lambda turn: turn.piece), "").alias("formatted"),
                         loss.cast(SPANS).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(formatted, CLOSE, -1)
    end = F.lit(">")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(F.substring(part, len(OPEN) + 1, 1 << 30), ">", 1)).alias("role"),
            unescape(F.substr(part, F.locate(">", part) + F.lit(1))).alias("text")))


@F.pandas_udf(StringType())
def masked_text(formatted: pd.Series, loss: pd.Series) -> pd.Series:
    """All text under the loss mask, unescaped, with nothing between the ranges."""
    found = ["".join(text[span["start"]:span["start"] + span["length"]] for span in spans)
             for text, spans in zip(formatted, loss)]
    return pd.Series([text.replace("\\l", "<").replace("\\b", "\\") for text in found], dtype=object)
