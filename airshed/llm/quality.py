"""Document quality from random-indexing word vectors and a small network.

Random indexing gives every word a sparse random code and sums, over the whole
corpus, the codes of the words around it.  Words used alike get like vectors
without any matrix factorisation.  Words are hashed to a fixed number of
vectors, so the table stays a few megabytes on any corpus.  A document is the
mean of its words' vectors; a two-layer network turns it into a probability,
and a temperature fitted on held-back documents calibrates it.

Shouted words, words repeated at once and runs of symbols count as words of their own, since junk text shows
in them.  A null or empty text is the mean of no words, a zero vector.  Without
labelled documents of both classes every score is the share of good ones (1 if
there are none, so nothing is rejected).
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airshed.llm import toxicity
from airshed.llm.batches import Memo, add_columns, chunks, keep_only, slices, spare_name
from airshed.llm.labelled import labelled_sample

#: Word vectors and their length.
WORDS, DIMENSIONS = 8192, 32

#: Words on either side that count as context.
REACH = 2

#: Words whose vectors are looked up at once.
TOGETHER = 1 << 18

#: Vectors that are summed and shipped as one row.
BLOCK = 128

#: Bad and good documents that the network is fitted on, at most.
BAD_DOCS, GOOD_DOCS = 1500, 6000

#: Id that stands for a word repeated at once.
REPEATED = 1

#: Longer words, and stretches of scripts that write no blanks between words, count as all
#: their pieces of ``PIECE`` characters.
LONGEST, PIECE = 64, 3
UNSPACED = re.compile(f"[{toxicity.UNSPACED}]")

TOKEN = re.compile(r"\w+|[^\w\s]+")


def word_ids(chunk: str) -> bytes:
    """Packed ids of a chunk's words; id 0 is left for the gap between documents."""
    found = []
    for token in [chunk] if chunk.isalnum() else TOKEN.findall(chunk):
        if len(token) > 1 and token.isupper():
            found.append("SHOUTED")
        if len(token) > LONGEST or not token.isascii() and UNSPACED.search(token):
            found.extend(token[at:at + PIECE].lower() for at in range(max(1, len(token) - PIECE + 1)))
        else:
            found.append(token.lower())
    return array("i", [2 + zlib.crc32(token.encode()) % (WORDS - 2) for token in found]).tobytes()


def document_ids(text: str) -> np.ndarray:
    known = keep_only(word_ids, lambda: Memo(word_ids))
    ids = np.frombuffer(b"".join(map(known.__getitem__, chunks(text))), dtype=np.int32)
    repeats = np.count_nonzero(ids[1:] == ids[:-1])
    return np.concatenate([ids, np.full(repeats, REPEATED, dtype=np.int32)])


def codes() -> tuple[np.ndarray, np.ndarray]:
    """Each word's random code: two places in the vector, one counted up and one down."""
    draw = np.random.default_rng(7)
    up = draw.integers(0, DIMENSIONS, WORDS)
    return up, (up + draw.integers(1, DIMENSIONS, WORDS)) % DIMENSIONS


def context_sums(documents: list[np.ndarray]) -> np.ndarray:
    """The summed codes of the words around each word, over these documents."""
    gap = np.zeros(REACH, dtype=np.int32)
    words = np.concatenate([part for ids in documents for part in (ids, gap)] or [gap]).astype(np.int64)
    up, down = codes()
    total = np.zeros(WORDS * DIMENSIONS)
    for distance in range(1, REACH + 1):
        for word, other in ((words[distance:], words[:-distance]), (words[:-distance], words[distance:])):
            pair = (word > 0) & (other > 0)
            at, other = word[pair] * DIMENSIONS, other[pair]
            total += np.bincount(at + up[other], minlength=len(total))
            total -= np.bincount(at + down[other], minlength=len(total))
    return total.reshape(WORDS, DIMENSIONS)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit word vectors from the contexts in all ``docs``.

    Every task sums its own part of the corpus into a table of fixed size; the
    tables are added up block by block in Spark, and one table reaches the driver.
    """
    def sums(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORDS, DIMENSIONS))
        for batch in source:
            for part in slices(batch, 0):
                held, words = [], 0
                for value in part.column(0).to_pylist():
                    held.append(document_ids(value or ""))
                    words += len(held[-1])
                    if words > TOGETHER:
                        total += context_sums(held)
                        held, words = [], 0
                total += context_sums(held)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(WORDS // BLOCK), pa.int32()),
                 pa.array([block.tobytes() for block in np.split(total, WORDS // BLOCK)], pa.binary())],
                names=["block", "sums"])

    def add(parts: Iterator[pa.Table] | pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part) for part in parts.column("sums").to_pylist())
        return pa.table({"block": parts.column("block")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, sums binary"
    blocks = docs.select(text).mapInArrow(sums, schema).groupBy("block").applyInArrow(add, schema)
    vectors = np.zeros((WORDS // BLOCK, BLOCK * DIMENSIONS))
    for row in blocks.collect():  # WORDS * DIMENSIONS numbers in all
        vectors[row.block] = np.frombuffer(row.sums)
    vectors = vectors.reshape(WORDS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text."""
    means = np.zeros((len(texts), vectors.shape[1]))
    held: list[tuple[int, np.ndarray]] = []

    def pool() -> None:
        lengths = np.array([len(ids) for _, ids in held])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        sums = np.add.reduceat(vectors[np.concatenate([ids for _, ids in held])], starts, axis=0)
        means[[row for row, _ in held]] = sums / lengths[:, None]
        held.clear()

    words = 0
    for row, text in enumerate(texts):
        ids = document_ids(text)
        if len(ids):
            held.append((row, ids))
            words += len(ids)
        if words > TOGETHER:
            pool()
            words = 0
    if held:
        pool()
    return means


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: list[np.ndarray]  # centre, scale, first weights and bias, second weights and bias
    temperature: float = 1.0
    constant: float | None = None

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        centre, scale, first, first_bias, second, second_bias = self.layers
        return np.tanh((inputs - centre) / scale @ first + first_bias) @ second + second_bias[0]

    def score(self, texts: list[str]) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        return sigmoid(self.logits(pooled(texts, self.vectors)) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, bad_docs: int = BAD_DOCS,
        good_docs: int = GOOD_DOCS) -> QualityModel:
    """Word vectors from all ``docs``, then the network from a bounded sample of labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); pass only rows to learn from.
    """
    texts, good = labelled_sample(docs, labels, "quality", (bad_docs, good_docs))
    return fit_network(word_vectors(docs), texts, good)


def fit_network(vectors: np.ndarray, texts: list[str], good: np.ndarray,
                hidden: int = 16, steps: int = 600) -> QualityModel:
    """Train the network by Adam on four fifths of the texts; fit the temperature on the rest."""
    if len(set(good.tolist())) < 2:
        return QualityModel(vectors, [], constant=float(good.mean()) if len(good) else 1.0)
    inputs, draw = pooled(texts, vectors), np.random.default_rng(11)
    held = draw.random(len(good)) < 0.2
    x, y = inputs[~held], good[~held]
    layers = [x.mean(axis=0), x.std(axis=0) + 1e-6, draw.normal(0, 0.2, (x.shape[1], hidden)),
              np.zeros(hidden), draw.normal(0, 0.2, hidden), np.zeros(1)]
    model = QualityModel(vectors, layers)
    scaled = (x - layers[0]) / layers[1]
    slow, fast = [np.zeros_like(p) for p in layers[2:]], [np.zeros_like(p) for p in layers[2:]]
    for step in range(1, steps + 1):
        inner = np.tanh(scaled @ layers[2] + layers[3])
        error = (sigmoid(inner @ layers[4] + layers[5][0]) - y) / len(y)
        back = error[:, None] * layers[4] * (1 - inner ** 2)
        gradients = [scaled.T @ back + 1e-4 * layers[2], back.sum(axis=0),
                     inner.T @ error + 1e-4 * layers[4], np.array([error.sum()])]
        for i, gradient in enumerate(gradients):
            slow[i] = 0.9 * slow[i] + 0.1 * gradient
            fast[i] = 0.999 * fast[i] + 0.001 * gradient ** 2
            layers[i + 2] = layers[i + 2] - 0.02 * (slow[i] / (1 - 0.9 ** step)) / (
                np.sqrt(fast[i] / (1 - 0.999 ** step)) + 1e-8)
    if held.sum() >= 20 and 0 < good[held].mean() < 1:
        logits, y = model.logits(inputs[held]), good[held]
        losses = {t: -np.mean(np.log(np.where(y == 1, p := sigmoid(logits / t), 1 - p) + 1e-12))
                  for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def drop_poor(docs: DataFrame, model: QualityModel, limit: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score less than ``limit``."""
    name = spare_name(docs, "quality")
    return score(docs, model, name=name).where(F.col(name) >= limit).drop(name)


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None,
          name: str = "score") -> DataFrame:
    """``docs`` with the probability that the whole text is of good quality in column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte, whatever the input

    def compute(values: list) -> dict[str, list]:
        return {name: shared.value.score([value or "" for value in values]).tolist()}

    return add_columns(docs, text, StructType([StructField(name, DoubleType())]), compute, keep)
