"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits, each the majority of that bit in the hashes of all
word shingles.  Two fingerprints link when few bits differ.  To find the links,
the 64 bits are cut into ``bits + 4`` blocks: at most ``bits`` blocks can hold a
difference, so linked fingerprints agree in some choice of four blocks.  Each
choice makes buckets of fingerprints with the same bits there.  In a bucket,
fingerprints lie in Gray-code order, where neighbours share most bits, and a
tree over them keeps for each node the bits that all fingerprints below share.
Two nodes whose shared bits already differ too often are skipped with all that
is below them.

Fingerprints are distinct before they are bucketed, and a bucket holds those
that agree in most bits, so its size is bounded however many copies a text has.
From a bucket comes a spanning forest of its links and never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from airshed.llm.batches import add_columns, spare_name
from airshed.operators.components import connected_components
from airshed.session import checkpointed, stored

#: Words in a shingle, and bits in which near copies may differ.
SHINGLE, BITS = 3, 2

#: Children of a node in the index.
FAN = 16

#: Node pairs that are compared at once.
FRONTIER = 1 << 18

SEED = 42


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """The fingerprint of a whole text, as an unsigned number; without words it is zero.

    A-Z count as lower case, and words are cut at blanks, tabs and line breaks.
    A text of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle - 1:] or ends[-1:]
    cuts = map(line.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(xxh64_intdigest, cuts, repeat(SEED)), np.uint64, len(ends))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the fingerprint of each whole text in ``fingerprint``, as a signed long."""
    def compute(values: list) -> dict[str, list]:
        found = np.array([simhash(value or "", shingle) for value in values], dtype=np.uint64)
        return {"fingerprint": found.view(np.int64).tolist()}

    return add_columns(docs, text, StructType([StructField("fingerprint", LongType())]), compute, keep)


def gray_rank(fingerprint: Column) -> Column:
    """The place of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(F.shiftrightunsigned(fingerprint, shift))
    return fingerprint


def masks(bits: int) -> list[int]:
    """The bits that must agree, one mask for each choice of four blocks, as signed longs."""
    edges = np.linspace(0, 64, bits + 5).round().astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    chosen = [sum(part) for part in combinations(blocks, 4)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]


def close_pairs(values: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in one bucket, in Gray order, that differ in at most ``bits`` bits."""
    shared_ones, shared_zeros = [values], [~values]
    while len(shared_ones[-1]) > 1:
        starts = np.arange(0, len(shared_ones[-1]), FAN)
        shared_ones.append(np.bitwise_and.reduceat(shared_ones[-1], starts))
        shared_zeros.append(np.bitwise_and.reduceat(shared_zeros[-1], starts))
    root = np.zeros(1, dtype=np.int64)
    waiting = [(len(shared_ones) - 1, root, root)]
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            yield a, b
            continue
        ones, zeros, size = shared_ones[level - 1], shared_zeros[level - 1], len(shared_ones[level - 1])
        step = max(1, FRONTIER // FAN ** 2)
        for start in range(0, len(a), step):
            left = (a[start:start + step, None, None] * FAN + np.arange(FAN)[:, None])
            right = (b[start:start + step, None, None] * FAN + np.arange(FAN))
            left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
            inside = (left < size) & (right < size) & (left < right if level == 1 else left <= right)
            left, right = left[inside], right[inside]
            apart = np.bitwise_count((ones[left] & zeros[right]) | (zeros[left] & ones[right])) <= bits
            if apart.any():
                waiting.append((level - 1, left[apart], right[apart]))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with one link for each node at most: to the first of its component."""
    nodes, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = both[:len(a)], both[len(a):]
    first = np.arange(len(nodes))
    while True:
        x, y = first[a], first[b]
        if (x == y).all():
            break
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while (first != first[first]).any():
            first = first[first]
    linked = first != np.arange(len(nodes))
    return nodes[linked], nodes[first[linked]]


def bucket_links(values: np.ndarray, ends: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links in consecutive buckets that end at ``ends``."""
    sizes = np.diff(ends, prepend=0)
    bucket = np.repeat(np.arange(len(ends)), sizes)
    small = np.repeat(sizes <= FAN, sizes)
    found = []
    for step in range(1, min(FAN, len(values))):  # a small bucket is a single leaf
        near = np.flatnonzero((bucket[step:] == bucket[:-step]) & small[step:])
        if not len(near):
            break
        near = near[np.bitwise_count(values[near] ^ values[near + step]) <= bits]
        found.append((values[near], values[near + step]))
    for i in np.flatnonzero(sizes > FAN):
        part = values[ends[i] - sizes[i]:ends[i]]
        pairs = [(part[:0], part[:0])]
        for a, b in close_pairs(part, bits):
            pairs.append((part[a], part[b]))
            if sum(len(x) for x, _ in pairs) > FRONTIER:
                pairs = [forest(*map(np.concatenate, zip(*pairs)))]
        found.append(forest(*map(np.concatenate, zip(*pairs))))
    if not found:
        return values[:0], values[:0]
    return forest(*map(np.concatenate, zip(*found)))


def links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``bits`` bits of each other.

    ``prints`` has distinct values in ``fingerprint``.
    """
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks(bits))))
    buckets = (prints.select("fingerprint", keys.alias("choice", "key"))
               .repartition("choice", "key")
               .withColumn("rank", gray_rank(F.col("fingerprint")))
               .sortWithinPartitions("choice", "key", "rank").select("choice", "key", "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((3, 0), dtype=np.int64)]

        def found(rows: np.ndarray) -> pa.RecordBatch:
            new = (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)
            ends = np.append(np.flatnonzero(new) + 1, rows.shape[1])
            a, b = bucket_links(rows[2].view(np.uint64), ends, bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              names=["a", "b"])

        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            if not rows.shape[1]:
                continue
            changes = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0))
            before = held[-1]
            if before.shape[1] and (before[:2, -1] != rows[:2, 0]).any():
                changes = np.append(-1, changes)
            if len(changes):  # all but the last bucket is complete
                cut = changes[-1] + 1
                yield found(np.concatenate([*held, rows[:, :cut]], axis=1))
                held, rows = [rows[:, :0]], rows[:, cut:]
            held.append(rows)
        rows = np.concatenate(held, axis=1)
        if rows.shape[1]:
            yield found(rows)

    return buckets.mapInArrow(run, "a long, b long")


def find_near_copies(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS, text: str = "text",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint``, ``component_id``, ``kept``.

    Documents belong together when a chain of links joins their fingerprints;
    ``component_id`` is the smallest ``doc_id`` among them (null only if all are
    null).  One row of each component is ``kept``, one with that id.  ``keep``
    names columns to carry along.
    """
    rows = fingerprints(docs, shingle, text, ["doc_id", *keep])
    rows = checkpointed(rows.withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id"), F.col("_row"))
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min(order).alias("first")))
    members = connected_components(links(prints.select("fingerprint"), bits))
    placed = prints.join(members, prints.fingerprint == members.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("least"))
    placed = placed.join(firsts, "component").select("fingerprint", "least")
    return rows.join(placed, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"),
        (F.col("_row") == F.col("least._row")).alias("kept"), *keep)


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS, text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    row = spare_name(docs, "document_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "near-copies")
    kept = find_near_copies(numbered, shingle, bits, text, (row,)).where("kept").select(row)
    return numbered.join(kept, row, "left_semi").select(docs.columns)
