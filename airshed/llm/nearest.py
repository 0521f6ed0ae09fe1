"""Approximate nearest neighbours by largest inner product, with a hierarchical k-means tree.

Vectors get one more component that makes them equally long, so the largest
inner product is the smallest distance.  A tree of k-means splits is fitted on a
bounded sample; every vector is then put into the leaf it reaches from the root.
A query walks the tree best bin first: a priority queue holds the nodes seen so
far by distance, and leaves are visited in the order they leave the queue.  How
many leaves to visit is calibrated: for a sample of queries the true neighbours
are computed over all rows, and visits are widened until the wanted share of
them lies in visited leaves.  A query goes on until its leaves hold enough rows
for a full result.

Equal vectors are searched once, and of equal candidates the ``k + 1`` smallest
ids are enough: no result can hold more of them.  Vectors that are null, empty,
all zero, of another length than most, or that hold null or non-finite
components take no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import checkpointed

#: Vectors that the tree is fitted on, at most, and vectors of the sample in a leaf.
SAMPLE, LEAF = 20_000, 80

#: Children of a node.
BRANCHES = 8

#: Queries whose true neighbours are computed, and the share of these to find.
CALIBRATION, RECALL = 200, 0.95

#: Rows that are scored together: neighbouring small leaves, or a part of a large one.
BIN = 4096

#: Different queries that meet a bin at once, about.
BLOCK = 4096


@dataclass
class Tree:
    """Centres of all nodes; ``children`` is empty for leaves."""

    centres: np.ndarray
    children: list[np.ndarray]
    longest: float

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors with the component that evens out the lengths."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        return np.column_stack([scaled, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches from the root."""
        points, at = self.extended(vectors), np.zeros(len(vectors), dtype=np.int64)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            rows = np.flatnonzero(at == node)
            if len(rows) and len(self.children[node]):
                at[rows] = self.children[node][distances(points[rows], self.centres[self.children[node]]).argmin(axis=1)]
                waiting.extend(self.children[node].tolist())
        return at

    def visits(self, query: np.ndarray, least: int, sizes: dict[int, int] | None = None, rows: int = 0) -> list[int]:
        """The first ``least`` leaves in best-bin-first order, and more until their ``sizes`` reach ``rows``."""
        length = np.linalg.norm(query)
        point = np.append(query / length, 0.0)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < least or held < rows):
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not len(children):
                found.append(node)
                held += sizes.get(node, 0) if sizes else 0
                continue
            far = ((self.centres[children] - point) ** 2).sum(axis=1)
            for pair in zip(far.tolist(), children.tolist()):
                heapq.heappush(queue, pair)
        return found


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to each point's own constant."""
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def fit_tree(sample: np.ndarray, longest: float, leaf: int = LEAF, rounds: int = 8) -> Tree:
    """Split the sample by k-means until a node has at most ``leaf`` vectors."""
    tree, draw = Tree(np.zeros((0, 0)), [], longest), np.random.default_rng(3)
    points = np.unique(tree.extended(sample), axis=0)
    centres, waiting = [points.mean(axis=0)], [(0, points)]
    tree.children.append(np.zeros(0, dtype=np.int64))
    while waiting:
        node, own = waiting.pop()
        if len(own) <= leaf:
            continue
        middle = own[draw.choice(len(own), BRANCHES, replace=False)]
        for _ in range(rounds):
            nearest = distances(own, middle).argmin(axis=1)
            middle = np.stack([own[nearest == i].mean(axis=0) if (nearest == i).any() else middle[i]
                               for i in range(BRANCHES)])
        nearest = distances(own, middle).argmin(axis=1)
        parts = [i for i in range(BRANCHES) if (nearest == i).any()]
        if len(parts) < 2:
            continue
        tree.children[node] = np.arange(len(centres), len(centres) + len(parts))
        for child, i in zip(tree.children[node].tolist(), parts):
            centres.append(middle[i])
            tree.children.append(np.zeros(0, dtype=np.int64))
            waiting.append((child, own[nearest == i]))
    tree.centres = np.stack(centres)
    return tree


def leaf_bins(tree: Tree, sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First bin and number of bins of each leaf; leaves next to each other in the tree share bins."""
    bins, last, held, waiting = {}, 0, 0, [0]
    while waiting:
        node = waiting.pop()
        waiting.extend(tree.children[node].tolist())
        size = sizes.get(node, 0)
        if not size:
            continue
        if held and held + size > BIN:
            last, held = last + 1, 0
        count = -(-size // BIN)
        bins[node] = (last, count)
        last, held = last + count - 1, held + size if count == 1 else BIN
    return bins


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, near: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact products of the ``k`` best rows, ties to smaller ids.

    ``near`` has the products up to rounding; the exact ones are summed alike for
    every row, so equal vectors get equal products.
    """
    rows = np.arange(len(ids))
    if len(ids) > k:
        rows = np.flatnonzero(near >= np.partition(near, -k)[-k] - 1e-9 * np.abs(near).max())
    exact = (vectors[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -exact))[:k]
    return rows[order], exact[order]


def calibrate(candidates: DataFrame, tree, probes: list, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the probes' true neighbours are found.

    The few probes are compared with every row; each batch passes on its best.
    """
    vectors = np.array([row.vector for row in probes], dtype=float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
            near, leaves = rows @ vectors.T, tree.value.leaves(rows)
            for i, query in enumerate(vectors):
                at, exact = best(ids, rows, query, near[:, i], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), i)), pa.array(ids[at]), pa.array(leaves[at]), pa.array(exact)],
                    names=["probe", "vec_id", "leaf", "score"])

    order = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    true = (candidates.select("vec_id", "vector").mapInArrow(run, "probe long, vec_id long, leaf long, score double")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).collect())
    count = sum(not len(children) for children in tree.value.children)
    ranks = [{leaf: rank for rank, leaf in enumerate(tree.value.visits(query, count))} for query in vectors]
    needed = sorted(ranks[row.probe][row.leaf] + 1 for row in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def in_blocks(placed: DataFrame, routed: DataFrame, queries: int) -> tuple[DataFrame, DataFrame]:
    """Both with a ``block``: each query is in one, and the rows of the bins are in all of them."""
    blocks = max(1, -(-queries // BLOCK))
    return (placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
            routed.withColumn("block", F.pmod(F.xxhash64("probe"), F.lit(blocks)).cast("int")))


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    # Of equal vectors the k + 1 smallest ids suffice; the limit applies before the shuffle too.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    index = checkpointed(rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies))
                         .where(F.col("copy") <= k + 1).drop("copy"))
    probes = checkpointed(rows.where("query").groupBy("vector").agg(F.min("vec_id").alias("probe")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = index.agg(F.max(length)).first()[0] * (1 + 1e-12)
    sample = index.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    tree = spark.sparkContext.broadcast(fit_tree(matrix(sample.column(0)), longest))
    trial = probes.orderBy(F.xxhash64("probe")).limit(CALIBRATION).collect()
    visits = calibrate(index, tree, trial, k + 1, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.value.leaves(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["vec_id", "vector", "leaf"])

    kind = index.schema["vector"].dataType.simpleString()
    placed = checkpointed(index.mapInArrow(place, f"vec_id long, vector {kind}, leaf long"))
    sizes = {row.leaf: row["count"] for row in placed.groupBy("leaf").count().collect()}  # one row per leaf
    bins = leaf_bins(tree.value, sizes)
    table = spark.createDataFrame([(leaf, *own) for leaf, own in bins.items()], "leaf long, first int, bins int")
    placed = placed.join(F.broadcast(table), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("bins"))).cast("int").alias("bin"), "vec_id", "vector")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [sorted({first + i for leaf in tree.value.visits(query, visits, sizes, k + 1) if leaf in bins
                                 for first, count in [bins[leaf]] for i in range(count)})
                         for query in matrix(batch.column(1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                                 names=["probe", "vector", "bins"])

    routed = (probes.select("probe", "vector").mapInArrow(route, f"probe long, vector {kind}, bins array<int>")
              .select("probe", "vector", F.explode("bins").alias("bin")))

    def score(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if own.num_rows and asked.num_rows:
            ids, rows = own.column("vec_id").to_numpy(), matrix(own.column("vector"))
            names, queries = asked.column("probe").to_numpy(), matrix(asked.column("vector"))
            for start in range(0, len(queries), 512):
                near = queries[start:start + 512] @ rows.T
                for name, query, products in zip(names[start:], queries[start:], near):
                    at, exact = best(ids, rows, query, products, k + 1)
                    found.append((np.full(len(at), name), ids[at], exact))
        return pa.table(dict(zip(("probe", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    placed, routed = in_blocks(placed, routed, probes.count())
    near = placed.groupBy("bin", "block").cogroup(routed.groupBy("bin", "block")).applyInArrow(
        score, "probe long, vec_id long, score double")
    top = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k + 1).drop("place")
    queries = rows.where("query").select(F.col("vec_id").alias("query_id"), "vector").join(
        probes, "vector").select("query_id", "probe")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(near, "probe").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
