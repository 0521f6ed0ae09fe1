"""Packing examples into training sequences under several limits at once.

A sequence has three limits: tokens, segments (pieces of different examples,
each needing its own attention block) and loss-bearing tokens.  Every example
is a vector of the three, and the open sequence takes the example whose vector
has the largest dot product with the room that is left, so examples that use
much of what is plentiful go first.  When no whole example fits, one is cut to
fill the sequence to the last token.  What a task has left at its end goes into
sequences whose lengths are powers of two, which need no padding either.

A task packs its own rows from a pool of bounded size; nothing is shuffled.  Where
so many examples are short that the number of segments ends a sequence early, it
gets a length that is a power of two as well.  A null or empty text is an example of just the end token.  Rows with equal ids
are packed like any others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from airshed.llm.batches import BATCH_BYTES, arrow_type, keep_only, slices, spare_name

#: Parts of text whose ids a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000

#: Parts that the tokenizer gets at a time.
TOGETHER = 200

#: A plain Latin word, and one with marks behind it, which the vocabulary never joins to letters.
WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+"
MARKED = WORD + "[[:punct:]]*$"

#: A plain word in small letters.
SMALL = re.compile("[a-zß-öø-ÿ]+")


class TextIds:
    """Token ids of texts by a tokenizer that drops white space and case.

    Texts are cut at blanks and before the marks that end a word, so that every
    different part is encoded once.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.words = Tokenizer.from_str(vocabulary)  # for small plain words, which need no normalising
        self.words.normalizer = None
        self.words.pre_tokenizer = Sequence([Split(" ", "removed"), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}  # where a part's ids are
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode_words(self, part: list[str]) -> tuple[list[int], np.ndarray]:
        """The ids of small plain words, and how many each has."""
        encoded = self.words.encode(" ".join(part), add_special_tokens=False)
        return encoded.ids, np.bincount(encoded.word_ids, minlength=len(part))

    def encode_parts(self, part: list[str]) -> tuple[list[int], np.ndarray]:
        """The same for any parts: their ids are cut where the parts meet."""
        encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
        at = np.fromiter((offset[0] for offset in encoded.offsets), np.int64, len(encoded))
        begins = np.cumsum([0] + [len(piece) + 1 for piece in part])
        return encoded.ids, np.diff(np.searchsorted(at, begins))

    def learn(self, new: set[str]) -> None:
        small = list(filter(SMALL.fullmatch, new))
        other = list(new.difference(small))
        for parts, encode in (small, self.encode_words), (other, self.encode_parts):
            if parts:
                made = [encode(parts[at:at + TOGETHER]) for at in range(0, len(parts), TOGETHER)]
                ids = np.concatenate([np.array(ids, dtype=np.uint32) for ids, _ in made])
                ends = np.cumsum(np.concatenate([[0], *(counts for _, counts in made)]), dtype=np.int32)
                self.known.update(zip(parts, range(len(self.ids), len(self.ids) + len(parts))))
                self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(ends, ids)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = cut.flatten().dictionary_encode()
        chunks = coded.dictionary
        marked = pc.match_substring_regex(chunks, MARKED)
        heads = pc.if_else(marked, pc.utf8_lower(pc.ascii_rtrim(chunks, punctuation)), chunks)
        tails = pc.if_else(marked, pc.replace_substring_regex(chunks, WORD, ""), "")
        parts = pa.concat_arrays([heads, tails]).dictionary_encode()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.forget()
        self.learn(set(different) - self.known.keys())
        places = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        pairs = places[parts.indices.to_numpy()].reshape(2, -1).T  # a head and a tail for each chunk
        found = self.ids.take(pa.array(pairs[coded.indices.to_numpy()].ravel()))
        ids, ends = found.values.to_numpy(), found.offsets.to_numpy()[2 * cut.offsets.to_numpy()]
        return [ids[start:end] for start, end in zip(ends, ends[1:])]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold.  ``tokens`` is a power of two."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Packer:
    """Places examples into sequences; ``full`` collects the pieces as they are placed.

    Examples wait until they can fill a whole sequence within all limits, so short
    ones are gathered in larger numbers.
    """

    def __init__(self, limits: Limits, pool: int = 96):
        self.limits, self.pool = limits, pool
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.sizes = np.zeros((2 * (pool + limits.segments), 3))
        self.waiting: list[tuple[int, np.ndarray, int, int]] = []  # example, its ids, next id, loss from
        self.tokens = 0  # that wait
        self.sequences = 0
        self.full: list[tuple[int, int, int, int, int]] = []  # example, start, length, sequence, offset

    def size(self, item: tuple[int, np.ndarray, int, int]) -> tuple[int, int, int]:
        _, ids, start, loss_from = item
        return len(ids) - start, 1, len(ids) - max(start, min(loss_from, len(ids)))

    def add(self, example: int, ids: np.ndarray, loss_from: int) -> None:
        self.sizes[len(self.waiting)] = self.size((example, ids, 0, loss_from))
        self.waiting.append((example, ids, 0, loss_from))
        self.tokens += len(ids)
        while len(self.waiting) > self.pool and self.tokens >= self.limits.tokens and self.attainable() >= self.limits.tokens:
            self.fill(self.limits.tokens)
        if len(self.waiting) == len(self.sizes):  # too many short ones for a whole sequence
            self.fill(self.unpadded())

    def attainable(self) -> int:
        """Tokens that one sequence could take from those that wait, by its number of segments."""
        sizes = self.sizes[:len(self.waiting), 0]
        if len(sizes) > self.limits.segments:
            sizes = np.partition(sizes, -self.limits.segments)[-self.limits.segments:]
        return int(sizes.sum())

    def unpadded(self) -> int:
        """The longest sequence that can be filled without padding: a whole one or a power of two."""
        return min(self.limits.tokens, 1 << (self.attainable().bit_length() - 1))

    def take(self, at: int, length: int, offset: int) -> np.ndarray:
        """Place the next ``length`` ids of a waiting example; return what they use."""
        example, ids, start, loss_from = self.waiting[at]
        before = self.sizes[at].copy()
        self.tokens -= length
        self.full.append((example, start, length, self.sequences, offset))
        if start + length < len(ids):
            self.waiting[at] = (example, ids, start + length, loss_from)
            self.sizes[at] = self.size(self.waiting[at])
            return before - self.sizes[at] + [0, 1, 0]
        last = self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at], self.sizes[at] = last, self.sizes[len(self.waiting)]
        return before

    def fill(self, tokens: int) -> None:
        """One sequence of ``tokens`` ids, or fewer where another limit ends it."""
        room = self.most.copy()
        room[0], offset = tokens, 0
        while self.waiting and room[0] > 0 and room[1] > 0:
            sizes = self.sizes[:len(self.waiting)]
            match = (sizes / self.most) @ (room / self.most)
            match[(sizes > room).any(axis=1)] = -1
            at = int(match.argmax())
            length = int(sizes[at, 0])
            if match[at] < 0:  # none fits whole: cut the longest
                at = int(sizes[:, 0].argmax())
                length = self.cut(at, room)
                if not length:
                    break
            room -= self.take(at, length, offset)
            offset += length
        self.sequences += 1

    def cut(self, at: int, room: np.ndarray) -> int:
        """How many of the example's next ids still fit."""
        _, ids, start, loss_from = self.waiting[at]
        free = max(0, min(loss_from, len(ids)) - start)  # ids before the loss begins
        return int(min(len(ids) - start, room[0], free + room[2]))

    def finish(self) -> None:
        """Empty the pool: whole sequences first, then falling powers of two."""
        while self.waiting:
            self.fill(self.unpadded())


def pack(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), text: str = "text",
         prompt: str | None = None, end_id: int = 2, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The pieces of all examples, with their places in the packed sequences.

    An example is the ids of ``prompt`` (bearing no loss), if given, of ``text``
    and the ``end_id``.  ``tokenizer_path`` names a tokenizer file the session's
    own process can read.  One row per piece: the ``keep`` columns, ``start``
    (ids of the example before it), ``length``, ``ids`` (packed little-endian
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    given = F.coalesce(F.col(text), F.lit(""))
    before = F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")
    names = [spare_name(docs, "example_prompt"), spare_name(docs, "example_text")]
    source = docs.select(*keep, before.alias(names[0]), given.alias(names[1]))
    schema = StructType(
        [docs.schema[name] for name in keep] + [StructField("start", LongType()),
         StructField("length", LongType()), StructField("ids", BinaryType()),
         StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()),
         StructField("offset", LongType())])
    kinds = [arrow_type(field.dataType) for field in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        encoder, packer = keep_only(words, lambda: TextIds(words)), Packer(limits)
        first = TaskContext.get().partitionId() << 33  # sequences are numbered within their task
        examples: dict[int, tuple] = {}

        def placed() -> pa.RecordBatch:
            rows = []
            for example, start, length, sequence, offset in packer.full:
                values, ids = examples[example]
                rows.append((*values, start, length, ids[start:start + length].tobytes(), len(ids),
                             first + sequence, offset))
                if start + length == len(ids):
                    del examples[example]
            packer.full.clear()
            columns = list(zip(*rows)) or [[] for _ in kinds]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=schema.names)

        count, held = 0, 0
        for batch in batches:
            for part in slices(batch, len(keep) + 1):
                kept = list(zip(*(part.column(i).to_pylist() for i in range(len(keep))))) or [()] * part.num_rows
                prompts = encoder.encode(part.column(len(keep))) if prompt else None
                for row, ids in enumerate(encoder.encode(part.column(len(keep) + 1))):
                    head = prompts[row] if prompts else ids[:0]
                    ids = np.concatenate([head, ids, np.array([end_id], dtype="<u4")])
                    examples[count] = (kept[row], ids)
                    packer.add(count, ids, len(head))
                    count, held = count + 1, held + 4 * len(ids)
                    if held > BATCH_BYTES:
                        yield placed()
                        held = 0
        packer.finish()
        yield placed()

    return source.mapInArrow(run, schema)
