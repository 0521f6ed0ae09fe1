"""Removing passages that occur earlier in the corpus, word by word.

A window is a number of consecutive words of one text.  A word goes if a window
that covers it has the same words as one that starts earlier: in a document with
a smaller id, or further up in the same one.  Windows are judged on the texts as
given, not on what is left of them.

Only some places of a text are looked at first.  A difference cover is a set of
remainders of which every shift has two in common with it, so two equal windows,
wherever they start, hold a pair of equal word groups (anchors) that both begin
at a place in the cover.  Anchors are hashed at these places only.  Where an
anchor occurs twice in the corpus, it is extended: all windows around it are
hashed in full, and the earliest of equal ones is found.

Texts are dealt into blocks of a few megabytes.  A block sends each of its
anchors and windows once, however often they occur in it, and gets one bit back for each.
So the most frequent passage costs no more than one row of each block, and no
text is ever held against another.  The blocks are shuffled once and used three times.

A null or empty text has no words.  Of rows with equal ids, those in a block
with a smaller number count as earlier, and in a block the smaller text; rows
without an id come last.  A text of fewer words than a window loses none.  An
empty table gives an empty result.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from airshed.llm.batches import arrow_type, blocks_for

#: Words in a window.
WINDOW = 20

#: Remainders modulo ``PERIOD`` of the places at which anchors begin.  Each number from 1 to 12
#: is the difference of two of them, so two places always have a common shift below 13 into the cover.
PERIOD, COVER = 13, (0, 1, 3, 9)

#: What a block sends: the bucket that compares its keys, and where the answer belongs.
SENT = "bucket long, block long, kind int, low binary, high binary, doc binary"
ANSWER = "block long, kind int, bucket long, known binary"
ANCHOR_KIND, WINDOW_KIND = 0, 1


class Words:
    """The words of one text, joined by single blanks, and where each begins and ends."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.line = b" ".join(self.words)
        blanks = np.flatnonzero(np.frombuffer(self.line, dtype=np.uint8) == 32)
        self.starts = np.concatenate([[0], blanks + 1]) if self.words else blanks
        self.ends = np.append(blanks, len(self.line)) if self.words else blanks

    def hashes(self, places: np.ndarray, length: int, digest, kind: str) -> np.ndarray:
        """A hash of the ``length`` words at each of ``places``."""
        cuts = map(slice, self.starts[places].tolist(), self.ends[places + length - 1].tolist())
        found = map(digest, map(self.line.__getitem__, cuts))
        if kind == "128":
            return np.frombuffer(b"".join(found), dtype=[("high", ">u8"), ("low", ">u8")])
        return np.fromiter(found, np.uint64, len(places))


class Block:
    """The texts of one block in order, with the keys of their anchors or windows, each once."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray, buckets: int, window: int):
        self.ids = [(1 << 63) - 1 if value is None else value for value in ids.to_pylist()]
        given = texts.to_pylist()
        self.order = sorted(range(len(given)), key=lambda row: (self.ids[row], given[row] or ""))
        self.docs = [Words(given[row]) for row in self.order]
        self.buckets, self.window, self.anchor = buckets, window, window - PERIOD + 1
        self.places = [self.anchor_places(len(doc.words)) for doc in self.docs]

    def anchor_places(self, words: int) -> np.ndarray:
        if words < self.window:
            return np.zeros(0, dtype=np.int64)
        first = np.arange(0, words, PERIOD)[:, None] + np.array(COVER)
        return first[first <= words - self.anchor]

    def anchors(self) -> Keys:
        found = [doc.hashes(at, self.anchor, xxh3_64_intdigest, "64") for doc, at in zip(self.docs, self.places)]
        low = np.concatenate(found or [np.zeros(0, np.uint64)])
        return Keys(low, np.zeros(len(low), np.uint32), self.buckets)

    def near_anchors(self, repeated: np.ndarray) -> list[np.ndarray]:
        """For each text the windows that hold an anchor which occurs twice in the corpus."""
        found, begin = [], 0
        for doc, at in zip(self.docs, self.places):
            hits = at[repeated[begin:begin + len(at)]]
            begin += len(at)
            change = np.zeros(len(doc.words) + 1, dtype=np.int32)  # a window begins up to 12 words before its anchor
            np.add.at(change, np.maximum(hits - PERIOD + 1, 0), 1)
            np.add.at(change, hits + 1, -1)
            starts = np.flatnonzero(np.cumsum(change) > 0)
            found.append(starts[starts <= len(doc.words) - self.window])
        return found

    def windows(self, starts: list[np.ndarray]) -> Keys:
        found = [doc.hashes(at, self.window, xxh3_128_digest, "128") for doc, at in zip(self.docs, starts)]
        both = np.concatenate(found) if found else np.zeros(0, dtype=[("high", ">u8"), ("low", ">u8")])
        owner = np.repeat([self.ids[row] for row in self.order], [len(at) for at in starts]).astype(np.int64)
        high = both["high"].astype(np.uint64)
        return Keys(both["low"].astype(np.uint64), (high >> np.uint64(32)).astype(np.uint32), self.buckets, owner)


class Keys:
    """Keys in the order of their places, and each distinct one once, in the order of its bucket."""

    def __init__(self, low: np.ndarray, high: np.ndarray, buckets: int, owner: np.ndarray | None = None):
        order = np.lexsort((high, low))  # stable: the first of equal keys is the earliest place
        new = np.ones(len(low), dtype=bool)
        new[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
        number = np.empty(len(low), dtype=np.int64)
        number[order] = np.cumsum(new) - 1
        firsts = order[new]
        self.first = np.zeros(len(low), dtype=bool)
        self.first[firsts] = True
        self.several = np.bincount(number, minlength=len(firsts))[number] > 1
        bucket = (low[firsts] % np.uint64(buckets)).astype(np.int64)
        dealt = np.argsort(bucket, kind="stable")
        place = np.empty(len(firsts), dtype=np.int64)
        place[dealt] = np.arange(len(firsts))
        self.answer_at = place[number]
        self.low, self.high, self.bucket = low[firsts][dealt], high[firsts][dealt], bucket[dealt]
        self.owner = owner[firsts][dealt] if owner is not None else np.zeros(0, dtype=np.int64)

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that have keys, and where each begins; the last place is the end."""
        named, begins = np.unique(self.bucket, return_index=True)
        return named, np.append(begins, len(self.bucket))

    def sent(self, block: int, kind: int) -> pa.Table:
        named, cuts = self.cuts()
        pairs = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        high = self.high if kind == WINDOW_KIND else self.high[:0]
        packed = [[part[a:b].tobytes() for a, b in pairs] for part in (self.low, high, self.owner)]
        return pa.table([pa.array(named), pa.array([block] * len(named), pa.int64()),
                         pa.array([kind] * len(named), pa.int32()),
                         *(pa.array(column, pa.binary()) for column in packed)],
                        names=["bucket", "block", "kind", "low", "high", "doc"])

    def answered(self, answers: dict[int, bytes]) -> np.ndarray:
        """The bit that came back for the key at each place."""
        named, cuts = self.cuts()
        parts = [np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=size)
                 for bucket, size in zip(named.tolist(), np.diff(cuts).tolist())]
        return np.concatenate(parts or [np.zeros(0, np.uint8)]).astype(bool)[self.answer_at]


def compare(sent: pa.Table) -> pa.Table:
    """For the keys of one bucket, one bit each: the anchor occurs in another block, or
    the window occurs earlier in another one."""
    kind = sent.column("kind")[0].as_py() if sent.num_rows else ANCHOR_KIND
    blocks = np.array(sent.column("block").to_pylist(), dtype=np.int64)
    packed = sent.column("low").to_pylist()
    sizes = np.array([len(keys) // 8 for keys in packed], dtype=np.int64)
    low = np.frombuffer(b"".join(packed), dtype=np.uint64)
    if kind == ANCHOR_KIND:
        _, number, count = np.unique(low, return_inverse=True, return_counts=True)
        known = count[number] > 1
    else:
        high = np.frombuffer(b"".join(sent.column("high").to_pylist()), dtype=np.uint32)
        doc = np.frombuffer(b"".join(sent.column("doc").to_pylist()), dtype=np.int64)
        order = np.lexsort((np.repeat(blocks, sizes), doc, high, low))
        known = np.zeros(len(low), dtype=bool)
        known[order[1:]] = (low[order][1:] == low[order][:-1]) & (high[order][1:] == high[order][:-1])
    ends = np.cumsum(sizes).tolist()
    bits = [np.packbits(known[end - size:end]).tobytes() for end, size in zip(ends, sizes.tolist())]
    return pa.table([sent.column("block"), sent.column("kind"), sent.column("bucket"), pa.array(bits, pa.binary())],
                    names=["block", "kind", "bucket", "known"])


def answers_of(kind: int, answers: pa.Table) -> dict[int, bytes]:
    rows = zip(*(answers.column(name).to_pylist() for name in ("kind", "bucket", "known")))
    return {bucket: known for own, bucket, known in rows if own == kind}


def covered(words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of the words lie in a window that begins at one of ``starts``."""
    change = np.zeros(words + 1, dtype=np.int32)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change)[:words] > 0


def drop_repeats(docs: DataFrame, text: str = "text", row_id: str = "doc_id", window: int = WINDOW,
                 **more: Column) -> DataFrame:
    """One row per row of ``docs``: its id, ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` has the words that stay, joined by single blanks.  Ids are
    integers.  ``window`` is at least 13 words.  ``more`` names further columns
    to compute from each row and carry along.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    blocks = blocks_for(docs, text)
    block = F.pmod(F.xxhash64(row_id, text), F.lit(blocks))
    dealt = docs.select(block.alias("block"), F.col(row_id).cast("long").alias("_id"), F.col(text).alias("_text"),
                        *(column.alias(f"_more_{name}") for name, column in more.items()))
    schema = StructType([StructField(row_id, LongType()), StructField("kept_text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         *(StructField(name, dealt.schema[f"_more_{name}"].dataType) for name in more)])

    carried = [f"_more_{name}" for name in more]

    def read(part: pa.Table) -> Block:
        return Block(part.column("_id"), part.column("_text"), blocks, window)

    def send_anchors(part: pa.Table) -> pa.Table:
        return read(part).anchors().sent(part.column("block")[0].as_py(), ANCHOR_KIND)

    def repeated_windows(own: Block, answers: pa.Table) -> tuple[list[np.ndarray], Keys]:
        anchors = own.anchors()
        starts = own.near_anchors(anchors.several | anchors.answered(answers_of(ANCHOR_KIND, answers)))
        return starts, own.windows(starts)

    def send_windows(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows:
            return pa.table([pa.array([], arrow_type(field.dataType)) for field in sent_schema], names=sent_schema.names)
        return repeated_windows(read(part), answers)[1].sent(part.column("block")[0].as_py(), WINDOW_KIND)

    def remove(part: pa.Table, answers: pa.Table) -> pa.Table:
        own = read(part)
        starts, keys = repeated_windows(own, answers)
        earlier = ~keys.first | keys.answered(answers_of(WINDOW_KIND, answers))
        kept, removed, begin = [], [], 0
        for doc, at in zip(own.docs, starts):
            gone = covered(len(doc.words), at[earlier[begin:begin + len(at)]], window)
            begin += len(at)
            removed.append(int(gone.sum()))
            kept.append((b" ".join(compress(doc.words, (~gone).tolist())) if removed[-1] else doc.line).decode())
        rows = part.take(own.order)
        columns = [rows.column("_id"), pa.array(kept, pa.string()), pa.array([len(doc.words) for doc in own.docs], pa.int64()),
                   pa.array(removed, pa.int64()), *map(rows.column, carried)]
        return pa.table(columns, names=schema.names)

    sent_schema = docs.sparkSession.createDataFrame([], SENT).schema
    by_block = dealt.groupBy("block")
    anchors = by_block.applyInArrow(send_anchors, SENT).groupBy("bucket").applyInArrow(compare, ANSWER)
    windows = (by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, SENT)
               .groupBy("bucket").applyInArrow(compare, ANSWER))
    return by_block.cogroup(anchors.union(windows).groupBy("block")).applyInArrow(remove, schema)
