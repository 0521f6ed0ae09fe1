"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, the text is cut, and all tokens of a group between two cuts are linked to
each other.  How many documents link a pair of token ids tells which tokens
stand for each other.

Equal texts are brought together first, by their full text.  Each distinct text
is tokenised and aligned once, and counts as often as it occurs when pairs are
counted; its measures are joined to the ids of all its documents by a digest.
Distinct texts are dealt into parts of a few megabytes.  A part sends each of
its pairs once, so a pair that every document holds costs no more than one row
of each part.

Words between single blanks are aligned on their own and remembered: both
tokenizers end a token before a blank that stands between two other characters.
Texts that are null, empty or not given back byte for byte by both tokenizers
have no tokens, and all their measures are zero.  An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airshed.llm.batches import add_columns, blocks_for
from airshed.session import stored

#: A blank between two characters that are no white space.
CUT = re.compile(r"(?<=\S) (?=\S)")

#: Chunks of text whose ids a Python worker remembers before it starts anew.
REMEMBERED = 350_000

#: Bytes of text that are aligned at once; the groups are several times as long.
TOGETHER = 1 << 19

FIELDS = StructType([
    StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("n_groups", LongType()),
    StructField("n_links", LongType()), StructField("groups", StringType()),
    StructField("pairs", BinaryType()), StructField("times", BinaryType())])

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes, in order, for the
    characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = sorted(set(range(256)) - set(plain))
    letters = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(other)}
    assert set(letters) == set(ByteLevel.alphabet())
    return letters


class Learned:
    """Token ids of remembered chunks, one chunk behind the other."""

    def __init__(self):
        self.ids, self.ends = array("I"), array("q", [0])

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        """Remember the ids of further chunks, which end at ``ends``."""
        self.ends.frombytes((len(self.ids) + ends).astype(np.int64).tobytes())
        self.ids.frombytes(ids.tobytes())

    def of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these chunks, in order, and how many each has."""
        ends = np.frombuffer(self.ends, dtype=np.int64)
        starts = ends[chunks]
        counts = ends[chunks + 1] - starts
        at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        return np.frombuffer(self.ids, dtype=np.uint32)[at], counts


class Tokens:
    """Token ids of one kind, how many each text has, and where they end in the bytes of the texts."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        self.ids, self.counts = ids, counts
        self.ends = np.cumsum(lengths[ids])


class Aligner:
    """Aligns a byte-level tokenizer (a) with a piece tokenizer (b) that marks blanks and puts one in front."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters, special = byte_letters(), self.a.get_added_tokens_decoder()
        a_bytes = [b"" if i in special else bytes(map(letters.__getitem__, self.a.id_to_token(i)))
                   for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, tokens))) for tokens in (a_bytes, self.b_bytes))
        # The decimal digits of each id, one row for an id, with room for a mark behind them.
        digits = [str(i).encode() for i in range(max(len(a_bytes), len(self.b_bytes)))]
        width = len(digits[-1]) + 1
        self.digits = np.frombuffer(b"".join(text.ljust(width) for text in digits), dtype=np.uint8).reshape(-1, width)
        self.n_digits = np.array(list(map(len, digits)))
        self.forget()

    def forget(self) -> None:
        """Start anew, with no chunk but the empty one, which has no tokens."""
        self.known, self.learned = {"": -1}, (Learned(), Learned())

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks that begin and end with no white space, encoded together.

        A chunk that ``b`` doesn't give back is remembered as -1, others by their number; nothing but the character
        that stands for a blank is ever changed, and it only gets shorter.
        """
        line = " ".join(chunks)
        a = self.a.encode_batch_fast([" " + line], add_special_tokens=False)[0].ids  # works out no offsets
        b = self.b.encode(line)
        exact = b"".join(map(self.b_bytes.__getitem__, b)) == (" " + line).encode()
        if not exact and len(chunks) > 1:
            for half in (chunks[:len(chunks) // 2], chunks[len(chunks) // 2:]):
                self.learn(half)
            return
        if not exact:
            self.known[line] = -1
            return
        ends = np.cumsum([len(chunk.encode()) + 1 for chunk in chunks])
        first = len(self.learned[0].ends) - 1
        for learned, ids, lengths in zip(self.learned, (a, b), (self.a_lengths, self.b_lengths)):
            ids = np.array(ids, dtype=np.uint32)
            learned.add(ids, np.minimum(np.searchsorted(np.cumsum(lengths[ids]), ends) + 1, len(ids)))
        self.known.update(zip(chunks, range(first, first + len(chunks))))

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """The tokens of the texts by both tokenizers; a text of which a part isn't given back has none."""
        cut = [CUT.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        new = []
        for chunk in set().union(*cut):
            if chunk in self.known:
                continue
            if chunk == chunk.strip():
                new.append(chunk)
            else:  # white space at the ends of a text could grow together with that of the next chunk
                self.learn([chunk])
        for start in range(0, len(new), 5000):
            self.learn(new[start:start + 5000])
        chunks = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        whole = np.ones(len(texts), dtype=bool)
        whole[text[chunks < 0]] = False
        chunks, text = chunks[whole[text]], text[whole[text]]
        found = []
        for learned, lengths in zip(self.learned, (self.a_lengths, self.b_lengths)):
            ids, counts = learned.of(chunks)
            found.append(Tokens(ids, np.bincount(text, counts, len(texts)).astype(np.int64), lengths))
        return found[0], found[1]

    def measure(self, texts: list[str]) -> dict[str, list]:
        """The columns of ``FIELDS`` for these texts."""
        a, b = self.tokens(texts)
        # Groups end where a token of each ends; a text's last tokens always do.
        last_b = np.searchsorted(b.ends, a.ends)
        last_a = np.flatnonzero(b.ends[last_b] == a.ends)
        ends_a, ends_b = last_a + 1, last_b[last_a] + 1
        sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        doc = np.repeat(np.arange(len(texts)), a.counts)[last_a]
        n_groups = np.bincount(doc, minlength=len(texts))

        links = sizes_a * sizes_b
        group = np.repeat(np.arange(len(links)), links)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        linked_a = a.ids[(ends_a - sizes_a)[group] + nth // sizes_b[group]].astype(np.int64)
        linked_b = b.ids[(ends_b - sizes_b)[group] + nth % sizes_b[group]]
        owner, size = doc[group], len(self.a_lengths) * len(self.b_lengths)
        held, times = np.unique(owner * size + linked_a * len(self.b_lengths) + linked_b, return_counts=True)
        cuts = np.searchsorted(held, np.arange(len(texts) + 1) * size).tolist()
        pairs, times = held % size, times.astype(np.int32)
        groups, text_ends = self.text(a, b, ends_a, ends_b, sizes_a, sizes_b)
        text_ends = np.append(0, text_ends)[np.append(0, np.cumsum(n_groups))].tolist()
        return {
            "n_a": a.counts.tolist(), "n_b": b.counts.tolist(), "n_groups": n_groups.tolist(),
            "n_links": np.bincount(owner, minlength=len(texts)).tolist(),
            "groups": [groups[x:max(x, y - 1)].decode() for x, y in zip(text_ends, text_ends[1:])],
            "pairs": [pairs[x:y].tobytes() for x, y in zip(cuts, cuts[1:])],
            "times": [times[x:y].tobytes() for x, y in zip(cuts, cuts[1:])]}

    def text(self, a: Tokens, b: Tokens, ends_a: np.ndarray, ends_b: np.ndarray, sizes_a: np.ndarray,
             sizes_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups as text, each closed by a semicolon, and where each ends."""
        at_a = np.arange(len(a.ids)) + np.repeat(ends_b - sizes_b, sizes_a)
        at_b = np.arange(len(b.ids)) + np.repeat(ends_a, sizes_b)
        ids, marks = np.empty(len(a.ids) + len(b.ids), dtype=np.int64), np.full(len(a.ids) + len(b.ids), ord(","), np.uint8)
        ids[at_a], ids[at_b] = a.ids, b.ids
        marks[at_a[ends_a - 1]], marks[at_b[ends_b - 1]] = ord("|"), ord(";")
        letters, used = self.digits[ids], self.n_digits[ids]
        letters[np.arange(len(ids)), used] = marks
        written = np.cumsum(used + 1)
        return letters[np.arange(letters.shape[1]) <= used[:, None]].tobytes(), written[at_b[ends_b - 1]]


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, pieces: bytes) -> Aligner:
    return Aligner(vocabulary, pieces)


def align(texts: DataFrame, a_path: str, b_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``texts`` with the columns of ``FIELDS``, each row on its own.

    ``groups`` is the alignment as text: groups divided by ``;``, in each the ids
    of ``a``, a bar and the ids of ``b``.  ``pairs`` holds each linked pair once,
    as packed 64-bit numbers (id of ``a`` times the size of ``b``'s vocabulary, plus
    id of ``b``), and ``times`` how many links it has, as packed 32-bit numbers.
    The paths name tokenizer files the session's own process can read.
    """
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        files = texts.sparkSession.sparkContext.broadcast((a.read(), b.read()))  # a few megabytes

    def compute(values: list) -> dict[str, list]:
        return _aligner(*files.value).measure([value or "" for value in values])

    return add_columns(texts, text, FIELDS, compute, keep, TOGETHER)


def pairs_held(part: pa.Table) -> pa.Table:
    """Each pair of a part once, with the number of documents that link it."""
    packed = part.column("pairs").to_pylist()
    sizes = [len(pairs) // 8 for pairs in packed]
    pairs, number = np.unique(np.frombuffer(b"".join(packed), dtype=np.int64), return_inverse=True)
    copies = np.repeat(np.array(part.column("copies").to_pylist(), dtype=np.int64), sizes)
    held = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(held, number, copies)
    return pa.table([pa.array([part.column("part")[0].as_py()] * len(pairs), pa.int64()), pa.array(pairs), pa.array(held)],
                    names=["part", "pair", "docs"])


def weigh(part: pa.Table, counts: pa.Table) -> pa.Table:
    """For each text of a part the links of best pairs, and the sum of counts over all links."""
    order = np.argsort(counts.column("pair").to_numpy())
    known, docs, best = (counts.column(name).to_numpy()[order] for name in ("pair", "docs", "best"))
    n_best, total = [], []
    for pairs, times in zip(part.column("pairs").to_pylist(), part.column("times").to_pylist()):
        at = np.searchsorted(known, np.frombuffer(pairs, dtype=np.int64))
        often = np.frombuffer(times, dtype=np.int32).astype(np.int64)
        n_best.append(int(often[best[at]].sum()))
        total.append(int((often * docs[at]).sum()))
    return pa.table([part.column("digest"), pa.array(n_best, pa.int64()), pa.array(total, pa.int64())],
                    names=["digest", "n_best", "count_sum"])


def correspond(docs: DataFrame, a_path: str, b_path: str, text: str = "text", row_id: str = "doc_id",
               **more: Column) -> DataFrame:
    """One row per row of ``docs``: its id, the counts of its alignment, and how common its links are.

    ``n_best`` is the number of links whose pair is held by as many documents as
    any pair of the same ``a`` id; ``count_sum`` adds up, over all links, how many
    documents hold the pair.  ``more`` names further columns to compute from the
    columns of :func:`align`; they are null for texts that are null or empty.
    """
    size_b = SentencePieceProcessor(model_file=b_path).get_piece_size()
    parts = blocks_for(docs, text)
    texts = (docs.select(F.col(text).alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
             .withColumn("digest", F.sha2("text", 256)))
    aligned = stored(align(texts, a_path, b_path, keep=["digest", "copies"]).select(
        "digest", "copies", F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part"), *COUNTS, "pairs", "times",
        *(column.alias(f"_more_{name}") for name, column in more.items())), "aligned")

    by_part = aligned.select("part", "digest", "copies", "pairs", "times").groupBy("part")
    held = by_part.applyInArrow(pairs_held, "part long, pair long, docs long")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn(
        "a", F.floor(F.col("pair") / size_b))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    answers = held.select("part", "pair").join(counts, "pair").groupBy("part")
    weighed = by_part.cogroup(answers).applyInArrow(weigh, "digest string, n_best long, count_sum long")

    measured = aligned.drop("copies", "part", "pairs", "times").join(weighed, "digest")
    rows = docs.select(F.col(row_id), F.sha2(F.nullif(F.col(text), F.lit("")), 256).alias("digest"))
    numbers = [*COUNTS, "n_best", "count_sum"]
    return rows.join(measured, "digest", "left").select(
        row_id, *(F.coalesce(name, F.lit(0)).alias(name) for name in numbers),
        *(F.col(f"_more_{name}").alias(name) for name in more))
