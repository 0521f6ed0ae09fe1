"""Merkle manifest of a table: one root digest that vouches for every row.

Each row is a leaf.  Within a group (a source, say) the leaves lie in the order
of their ids, and every ``FAN`` consecutive nodes are hashed to their parent,
level by level, until one node is left.  The groups' last nodes form a tree of
the same kind, whose last node is the root.  With the digests of its siblings
on the way up, a row can be checked against the root without any other row.

On each level, lag and lead columns at fixed offsets give a node its siblings,
masked by the node's slot in its run and by the run's length, and the first
child of each run hashes the parent.  A window covers ``BLOCK`` nodes of one
group, which are whole runs, so a group that holds a third of all rows is
spread over many tasks.  Upper levels shrink by the factor ``FAN``; a proof is
put together from the top down, so that rows are joined only with the path that
their whole run shares.

Null groups form one group, which comes first; rows with equal ids lie in the
order of their digests, null ids first.  An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.running import running_aggregates
from airshed.session import checkpointed

#: Consecutive nodes that are hashed together.
FAN = 16

#: Nodes of a group that lie in one window: a whole number of runs.
BLOCK = FAN ** 3

#: One level of a proof: the digests before and after the node in its run, as hex text.
STEP = "struct<before: string, after: string>"


def field_text(value: str | Column) -> Column:
    """A field as its UTF-8 length, a colon and the value; ``-`` for null."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: str | Column) -> Column:
    """The digest of a row over these fields, in this order."""
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``place`` from 0, ``size`` of the tree's level, ``digest``) with ``step``."""
    slot = F.col("place") % FAN
    length = F.least(F.lit(FAN), F.col("size") - F.col("place") + slot)
    order = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    before = [F.when(slot >= k, F.lag("digest", k).over(order)).otherwise("") for k in range(FAN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(order)).otherwise("") for k in range(1, FAN)]
    return nodes.withColumn("step", F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after")))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level, hashed by the first child of each run."""
    firsts = with_siblings(nodes.select("tree", "place", "size", "digest")).where(F.col("place") % FAN == 0)
    return firsts.select("tree", (F.col("place") / FAN).cast("long").alias("place"),
                         F.ceil(F.col("size") / FAN).alias("size"),
                         F.sha2(F.concat("digest", "step.after"), 256).alias("digest"))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of every tree from its leaves up; a tree's last level has ``size`` 1."""
    found, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        found.append(checkpointed(parents(found[-1].where("size > 1"))))
        size = -(-size // FAN)
    return found


def tops(found: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    last = found[0].select("tree", "digest", "size")
    for level in found[1:]:
        last = last.union(level.select("tree", "digest", "size"))
    return last.where("size = 1").drop("size")


def with_paths(found: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``above``'s columns for their tree and ``proof``, the steps from leaf to root.

    ``above`` has one row per ``tree``, with the steps above that tree's last
    node in ``proof``.
    """
    carried = [name for name in above.columns if name not in ("tree", "proof")]
    upper = None
    for level in reversed(found):
        done = level.where("size = 1").join(above, "tree")
        if upper is not None:
            run = upper.select("tree", F.col("place").alias("run"), F.col("proof").alias("upper"), *carried)
            below = with_siblings(level.where("size > 1")).withColumn("run", F.floor(F.col("place") / FAN))
            below = below.join(run, ["tree", "run"]).withColumn(
                "proof", F.concat(F.array("step"), "upper")).drop("run", "step", "upper")
            done = done.select(below.columns).union(below)
        upper = done
    return upper


def build(rows: DataFrame, leaf: Column, group: str = "source", row_id: str = "doc_id",
          **more: Column) -> DataFrame:
    """One row per row of ``rows``: its id, ``leaf``, ``subroot`` of its group, ``root`` and ``proof``.

    ``leaf`` is each row's digest as hex text; ``more`` names further columns to
    compute from the row and carry along.  ``proof`` has one step for each level
    up to the root: the digests of the siblings ``before`` and ``after``.
    """
    # Groups by name, in byte order; null is the empty text, before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    given = rows.select(F.col(row_id).alias("_id"), tree.alias("tree"), leaf.alias("digest"),
                        *(column.alias(f"_more_{name}") for name, column in more.items()))
    found = levels(numbered(checkpointed(given), "tree", "_id", "digest"))
    subroots = checkpointed(tops(found))
    upper = levels(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"),
                            "tree", "group"))
    root = tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof"))
    above = with_paths(upper, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"),
                                           "root", "proof")
    return with_paths(found, checkpointed(above)).select(
        F.col("_id").alias(row_id), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *(F.col(f"_more_{name}").alias(name) for name in more))


def numbered(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in the tree, from 0, and the ``size`` of the tree's lowest level."""
    # Sizes are joined first: behind the join, windows would find the rows dealt by tree alone.
    sized = nodes.join(nodes.groupBy(tree).agg(F.count("*").alias("size")), tree)
    placed = running_aggregates(sized, [tree], [F.asc_nulls_first(name) for name in order])
    return checkpointed(placed.withColumn("place", F.col("position") - 1).drop("position"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
