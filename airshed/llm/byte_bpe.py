"""Byte-level byte-pair encoding and decoding with a public rank file.

A text is cut by the vocabulary's split pattern and every piece is merged on
its own.  While a piece is merged, a segment tree over its byte positions
holds the rank of the pair that starts at each position; its root is the
leftmost pair of the smallest rank.  A merge changes two neighbouring pairs
and removes one, so it costs three logarithmic updates, and a piece of a
million letters is no slower per byte than a short one.

A null text counts as empty and gives no ids.  Ids are packed as little-endian
unsigned 32-bit integers in a binary column, which is how training files hold
them; ``unpack_ids`` turns them into an array column.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from airshed.llm.batches import add_columns

#: The split pattern published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Unicode white space, the meaning of \s in the split pattern.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A stretch of white space and what follows it up to the next white space.
#: No match of the split pattern crosses its borders.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: A Python worker forgets its encoded stretches when it knows more than this many.
REMEMBERED = 200_000

#: Characters of text that are cut up and encoded at once.
TOGETHER = 1 << 20

#: Pieces of more bytes are merged one at a time.
LONG = 64

#: The entry of a tree node below which no pair can be merged.
NONE = 1 << 62


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: always merge the leftmost pair of the smallest rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    rank_of = ranks.get
    leaves = 1 << max(1, (n - 2).bit_length())
    # A node holds rank * leaves + position, so the smaller number is the smaller
    # rank and, among equal ranks, the pair further left.
    tree = [NONE] * (2 * leaves)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[leaves + i] = rank * leaves + i
    for node in range((leaves + n - 2) // 2, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    while (best := tree[1]) < NONE:
        i = best & (leaves - 1)
        gone = after[i]
        end = after[gone]
        after[i] = end
        before[end] = i
        # The pair that began at the merged part's right half is gone; those on
        # either side of the merged part have new ranks.
        starts = (gone, i, before[i]) if i else (gone, i)
        for start in starts:
            node = leaves + start
            if start == gone:
                value = NONE
                if gone == n - 1:
                    continue
            else:
                far = after[after[start]] if after[start] < n else 0
                rank = rank_of(piece[start:far]) if far else None
                value = NONE if rank is None else rank * leaves + start
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Merger:
    """Merges many short pieces side by side: the same trees, one row of an array for each piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[self.pair(left, right)] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    @staticmethod
    def pair(left, right):
        return ((left + 1) << 31) + right + 1  # an absent neighbour has id -1

    def nodes(self, left: np.ndarray, right: np.ndarray, start, leaves: int) -> np.ndarray:
        """The tree entries of pairs: rank * leaves + position, or ``NONE``."""
        wanted = self.pair(left, right)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at] * leaves + start, NONE)

    def merge(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        """Packed ids of pieces of 2 to ``leaves`` bytes; ``leaves`` is a power of two."""
        count, wide = len(pieces), leaves + 1
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        raw = np.frombuffer(b"".join(piece.ljust(wide, b"\0") for piece in pieces), np.uint8)
        places = np.arange(wide)
        alive = places < lengths[:, None]
        ids = np.where(alive, self.bytes[raw].reshape(count, wide), -1)
        after = np.tile(np.minimum(places + 1, leaves), (count, 1)).ravel()
        before = np.tile(places - 1, (count, 1)).ravel()
        before[::wide] = leaves - 1  # no pair starts there, so the first part may "update" it
        tree = np.full((count, 2 * leaves), NONE)
        tree[:, leaves:] = self.nodes(ids[:, :-1], ids[:, 1:], places[:-1], leaves)
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        ids, alive, tree = ids.ravel(), alive.ravel(), tree.ravel()
        rows = np.arange(count)
        while True:
            best = tree[rows * 2 * leaves + 1]
            going = best < NONE
            rows, best = rows[going], best[going]
            if not len(rows):
                break
            part, top = rows * wide, rows * 2 * leaves
            i = best & (leaves - 1)
            gone = after[part + i]
            end = after[part + gone]
            ids[part + i] = best // leaves
            alive[part + gone] = False
            after[part + i] = end
            before[part + end] = i
            p = before[part + i]
            for start, value in (
                    (gone, NONE),
                    (i, self.nodes(ids[part + i], ids[part + end], i, leaves)),
                    (p, self.nodes(ids[part + p], np.where(i > 0, ids[part + i], -1), p, leaves))):
                node = leaves + start
                tree[top + node] = value
                while node[0] > 1:
                    node = node >> 1
                    below = top + 2 * node
                    tree[top + node] = np.minimum(tree[below], tree[below + 1])
        packed = ids[alive].astype("<u4").tobytes()
        ends = (4 * alive.reshape(count, wide).sum(axis=1)).cumsum().tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts, remembering the ids of stretches it has met."""

    def __init__(self, rank_file: bytes, pattern: str):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pattern = regex.compile(pattern)
        self.merger = Merger(self.ranks)
        self.known: dict[str, bytes] = {}

    def pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of each piece."""
        found: dict[str, bytes] = {}
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            rank = self.ranks.get(raw)
            if rank is not None:
                found[piece] = rank.to_bytes(4, "little")
            elif len(raw) > LONG:
                found[piece] = np.asarray(merge_piece(raw, self.ranks), dtype="<u4").tobytes()
            else:
                by_size.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for leaves, group in by_size.items():
            for start in range(0, len(group), 20_000):
                part = group[start:start + 20_000]
                found.update(zip(part, self.merger.merge([piece.encode() for piece in part], leaves)))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [STRETCH.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = {stretch for stretches in cut for stretch in stretches} - self.known.keys()
        split = {stretch: self.pattern.findall(stretch) for stretch in new}
        ids = self.pieces({piece for pieces in split.values() for piece in pieces})
        self.known.update((stretch, b"".join(map(ids.__getitem__, pieces)))
                          for stretch, pieces in split.items())
        packed = [b"".join(map(self.known.__getitem__, stretches)) for stretches in cut]
        for stretch in new:
            if len(stretch) > LONG:  # long stretches hardly repeat
                del self.known[stretch]
        return packed


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> list[bytes]:
    by_id = {int(rank): base64.b64decode(token)
             for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the packed ids of each whole text in column ``ids`` and their number in ``n_tokens``.

    ``rank_path`` is a rank file that the session's own process can read; its
    content (a fixed vocabulary, under a megabyte) travels with the job.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: list) -> dict[str, list]:
        encoder = _encoder(ranks.value, SPLIT_PATTERN)
        packed, start, held = [], 0, 0
        for end, value in enumerate(texts, 1):
            held += len(value or "")
            if held > TOGETHER or end == len(texts):
                packed += encoder.encode([value or "" for value in texts[start:end]])
                start, held = end, 0
        return {ids: packed, "n_tokens": [len(value) // 4 for value in packed]}

    fields = StructType([StructField(ids, BinaryType()), StructField("n_tokens", LongType())])
    return add_columns(docs, text, fields, compute, keep)


def decode(encoded: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with the UTF-8 bytes that the packed ids stand for in column ``decoded``."""
    with open(rank_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def compute(packed: list) -> dict[str, list]:
        tokens = _tokens(ranks.value)
        return {decoded: [b"".join(map(tokens.__getitem__, np.frombuffer(value or b"", "<u4").tolist()))
                          for value in packed]}

    return add_columns(encoded, ids, StructType([StructField(decoded, BinaryType())]), compute, keep)


def unpack_ids(ids: Column) -> Column:
    """Packed ids as an array of long."""
    def number(at: Column) -> Column:
        digits = F.hex(F.substring(ids, at, 4))
        return F.conv(F.concat(*(F.substring(digits, i, 2) for i in (7, 5, 3, 1))), 16, 10).cast("long")

    swapped = F.transform(F.sequence(F.lit(1), F.octet_length(ids), F.lit(4)), number)
    return F.when(F.octet_length(ids) == 0, F.array().cast("array<bigint>")).otherwise(swapped)
