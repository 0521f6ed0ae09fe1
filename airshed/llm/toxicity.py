"""Toxic spans and document scores from a linear-chain conditional random field.

Every word of a text is tagged clean or toxic.  Words are divided by anything
but letters and digits; scripts that write no blanks between words, and words
too long to be one, are tagged piece by piece, with a piece starting at every
character.  The field scores a word by its
spelling (the word, its first letters) and each pair of neighbouring tags by a
transition weight; forward and backward passes give each word's probability of
being toxic in its context.  A document's score comes from the expected number
of toxic words through a logistic curve, and the offending character spans are
returned beside it.

Labels come per document.  The words to learn from are labelled by contrast: in
a toxic document, a word is toxic if its spelling features occur in many toxic
documents and hardly in clean ones.

A null or empty text has one empty word and gets the score of a text without toxic
words.  Without labelled documents of both classes every score is the share of
toxic ones (0 if there are none).
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StructField, StructType)

from airshed.llm.batches import Memo, add_columns, chunks, keep_only, spare_name
from airshed.llm.labelled import labelled_sample

#: Toxic and clean documents that the field is fitted on, at most.
TOXIC_DOCS, CLEAN_DOCS = 1000, 3000

#: Spelling features share this many weights.
WEIGHTS = 1 << 18

#: Words with at least this probability are part of an offending span.
SPAN_PROBABILITY = 0.5

#: Longer words are tagged in pieces of ``PIECE`` characters.
LONGEST, PIECE = 64, 6

#: Thai to Burmese, Khmer, kana, Chinese characters and pictures: written without blanks between words.
UNSPACED = ("\u0e00-\u109f\u1780-\u17ff\u2600-\u27bf\u3005-\u3007\u3040-\u312f\u31f0-\u31ff\u3400-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U0001f000-\U0001faff\U00020000-\U0003ffff")

#: Apostrophes, accents and invisible characters, which do not end a word.
INNER = "'\u2019\u00ad" + "".join(chr(code) for code in range(0x300, 0x10000)
                                 if unicodedata.category(chr(code)) in ("Mn", "Mc", "Me", "Cf"))

#: In this order: single letters with a mark between each two (a word spelled
#: out), a word, a stretch of an unspaced script, and marks that stand alone.
LETTER = f"[^\\W_{UNSPACED}]"
WORD = re.compile(rf"(?<![^\W_]){LETTER}(?:(?!\s)[\W_]{LETTER}(?![^\W_])){{1,31}}"
                  rf"|{LETTER}+(?:[{INNER}]+{LETTER}+)*|[{UNSPACED}]+|(?<!\S)(?:[^\w\s]|_)+(?!\S)")
PIECEWISE = re.compile(f"[{UNSPACED}]")
NOT_WORD = re.compile(r"[\W_]+")
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def places(chunk: str) -> list[tuple[int, int]]:
    """Where each word of a chunk starts and ends; pieces overlap.  A chunk without words is one itself."""
    found: list[tuple[int, int]] = []
    for match in WORD.finditer(chunk):
        start, end = match.span()
        if PIECEWISE.match(chunk, start) or (end - start > LONGEST and chunk[start].isalnum()):
            found.extend((at, min(at + PIECE, end)) for at in range(start, end))
        else:
            found.append((start, end))
    return found or [(0, len(chunk))]


def words_of(chunk: str) -> list[str]:
    """The words at ``places(chunk)``; the first lines answer for most chunks without looking for places."""
    word = chunk.rstrip(".,;:!?")
    if word.isalnum() and len(word) <= LONGEST and (word.isascii() or not PIECEWISE.search(word)):
        return [word]
    return [chunk[start:end] for start, end in places(chunk)]


def spelling(given: str) -> list[int]:
    """The weights that a word uses: itself and its first three to six letters, or one to six if unspaced."""
    word = given.lower()
    lengths = (3, 4, 5, 6)
    if PIECEWISE.match(word):
        lengths = (1, 2, 3, 4, 5, 6)
    elif not word.isalnum():
        word = NOT_WORD.sub("", word)
    parts = ["=" + (word or given), *(word[:n] for n in lengths if len(word) >= n)]
    return [zlib.crc32(part.encode()) % WEIGHTS for part in parts]


@dataclass
class ToxicityModel:
    weights: np.ndarray      # one for each spelling feature, for the toxic tag
    transitions: np.ndarray  # [tag before, tag after], as factors
    curve: np.ndarray        # intercept and slope over the log of expected toxic words
    constant: float | None = None  # the only score, where there was nothing to learn

    def emissions(self, chunk: str) -> tuple[float, ...]:
        """Log weight of the toxic tag against the clean one, for each word of the chunk."""
        weights = memoryview(self.weights)  # gives plain floats, much faster than an array for a few places
        return tuple([sum([weights[place] for place in spelling(word)]) + weights[-1] for word in words_of(chunk)])

    def score(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(lengths), self.constant)
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * evidence(marginals, lengths))))


def forward_backward(emissions: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray) -> np.ndarray:
    """Each word's probability of the toxic tag; ``lengths`` cuts the words into documents.

    All documents advance together, one word at a time, longest first, so a
    step handles just the documents that still have words.
    """
    factor = np.exp(np.clip(emissions, -30, 30))
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts, sorted_lengths = starts[order], lengths[order]
    longest = int(sorted_lengths[0]) if len(lengths) else 0
    live = np.searchsorted(-sorted_lengths, -np.arange(longest), side="left")
    (keep, enter), (leave, stay) = transitions
    forward, backward = np.empty(len(emissions)), np.empty(len(emissions))
    p = np.full(len(lengths), enter / (keep + enter))
    for t in range(longest):
        n = live[t]
        at = starts[:n] + t
        toxic = (p[:n] if t == 0 else p[:n] * stay + (1 - p[:n]) * enter) * factor[at]
        clean = 1 - p[:n] if t == 0 else p[:n] * leave + (1 - p[:n]) * keep
        p = toxic / (toxic + clean)
        forward[at] = p
    q = np.full(len(lengths), 0.5)
    for t in range(longest - 1, -1, -1):
        n = live[t]
        at = starts[:n] + t
        backward[at] = q[:n]
        toxic = q[:n] * factor[at]
        clean = 1 - q[:n]
        up, down = leave * clean + stay * toxic, keep * clean + enter * toxic
        q[:n] = up / (up + down)
    both = forward * backward
    return both / (both + (1 - forward) * (1 - backward))


def evidence(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log of a document's number of toxic words, each weighted by its own probability.

    The power keeps many hardly suspicious words from adding up to a toxic one,
    also in a long text of which no word was learnt.
    """
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    sums = np.concatenate([[0.0], np.cumsum(np.square(np.square(marginals)))])
    return np.log(np.maximum(sums[ends[1:]] - sums[ends[:-1]], 0) + 1e-2)


def token_labels(words: list[np.ndarray], features: list[list[int]],
                 toxic: np.ndarray) -> list[np.ndarray]:
    """For each document the words to learn as toxic, by contrast between the two classes."""
    counts = np.zeros((2, WEIGHTS))
    for ids, label in zip(words, toxic):
        seen = {f for word in set(ids.tolist()) for f in features[word]}
        counts[int(label), list(seen)] += 1
    share = (counts + [[0.5], [0.0]]) / np.maximum([[np.sum(toxic == 0)], [np.sum(toxic == 1)]], 1)
    telling = (counts[1] >= max(4, 0.02 * np.sum(toxic == 1))) & (share[1] >= 20 * share[0])
    marked = np.array([bool(f) and bool(telling[f].any()) for f in features], dtype=bool)
    return [marked[ids] & (label == 1) for ids, label in zip(words, toxic)]


def fit(docs: DataFrame, labels: DataFrame, toxic_docs: int = TOXIC_DOCS,
        clean_docs: int = CLEAN_DOCS, steps: int = 20) -> ToxicityModel:
    """Fit the field on at most ``toxic_docs`` and ``clean_docs`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); pass only rows to learn from.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", (clean_docs, toxic_docs))
    return fit_texts(texts, toxic, steps)


def unlike(texts: list[str]) -> list[int]:
    """Positions of the texts without later near copies, whose shared words would look telling.

    Near copies share most of the long words whose hashes are smallest.
    """
    seen: set[int] = set()
    found = []
    for i, text in enumerate(texts):
        least = sorted({zlib.crc32(word.encode()) for chunk in chunks(text) for word in words_of(chunk)
                        if len(word) > 9 or len(word) == PIECE and PIECEWISE.match(word)})[:6]
        if sum(value in seen for value in least) < 3:
            found.append(i)
        seen.update(least)
    return found


def fit_texts(texts: list[str], toxic: np.ndarray, steps: int = 20) -> ToxicityModel:
    """Maximise the likelihood of the token labels by gradient steps over all texts at once."""
    bad = np.flatnonzero(toxic == 1)
    used = np.sort(np.concatenate([np.flatnonzero(toxic == 0), bad[unlike([texts[i] for i in bad])]]))
    texts, toxic = [texts[i] for i in used], toxic[used]
    if len(set(toxic.tolist())) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(np.zeros(WEIGHTS + 1), np.ones((2, 2)), np.zeros(2), share)
    number: dict[str, int] = {}
    split = Memo(words_of)
    words = [np.array([number.setdefault(word, len(number))
                       for word in chain.from_iterable(map(split.__getitem__, chunks(text)))]) for text in texts]
    features = [spelling(word) for word in number]
    tags = np.concatenate(token_labels(words, features, toxic)).astype(float)
    lengths, flat = np.array([len(w) for w in words]), np.concatenate(words)
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used = np.array([f for fs in features for f in fs], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    inner = np.ones(len(flat), dtype=bool)
    inner[first] = False
    before = tags[np.flatnonzero(inner) - 1]
    follows = np.array([[np.sum((before == a) & (tags[inner] == b)) + 1.0 for b in (0, 1)]
                        for a in (0, 1)])
    transitions = follows / follows.sum(axis=1, keepdims=True)
    weights, speed = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    for _ in range(steps):
        by_word = np.bincount(owner, weights[used], len(features)) + weights[-1]
        marginals = forward_backward(by_word[flat], lengths, transitions)
        slope = np.bincount(flat, tags - marginals, len(features))
        gradient = np.bincount(used, slope[owner], WEIGHTS + 1) - 0.01 * weights
        gradient[-1] = slope.sum()
        speed += gradient ** 2
        weights += 0.7 * gradient / np.sqrt(speed + 1e-8)
    by_word = np.bincount(owner, weights[used], len(features)) + weights[-1]
    marginals = forward_backward(by_word[flat], lengths, transitions)
    model = ToxicityModel(weights, transitions, np.zeros(2))
    model.curve = logistic_curve(evidence(marginals, lengths), toxic)
    return model


def logistic_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slope of a slightly penalised logistic regression, by Newton's method."""
    inputs, found = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ found))
        hessian = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        found = found + np.linalg.solve(hessian, inputs.T @ (y - p) - 0.1 * found)
    return found


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more."""
    names = spare_name(docs, "toxicity"), spare_name(docs, "toxic_spans")
    return score(docs, model, names=names).where(F.col(names[0]) < limit).drop(*names)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None,
          names: tuple[str, str] = ("score", "spans")) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``spans``, the offending stretches of each whole text.

    A span is a half-open range of character positions in the text.  ``names``
    are the names of the two columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB, whatever the input

    def compute(values: list) -> dict[str, list]:
        model = shared.value
        memo = keep_only(model, lambda: Memo(model.emissions))
        split = [chunks(value or "") for value in values]
        by_text = [np.fromiter(chain.from_iterable(map(memo.__getitem__, own)), float) for own in split]
        lengths = np.fromiter(map(len, by_text), np.int64, len(split))
        emissions = np.concatenate(by_text)
        marginals = forward_backward(emissions, lengths, model.transitions)
        scores = model.score(marginals, lengths)
        spans: list[list[dict]] = [[] for _ in values]
        ends = np.cumsum(lengths)
        if model.constant is None:
            hits = np.flatnonzero(marginals >= SPAN_PROBABILITY)
            for doc, at in _by_document(hits, ends):
                own, begin = [], 0
                for chunk in split[doc]:
                    own.extend((begin + start, begin + end) for start, end in places(chunk))
                    begin += len(chunk) + 1
                for start, end in map(own.__getitem__, at):
                    if spans[doc] and start < spans[doc][-1]["end"]:  # overlapping pieces are one stretch
                        spans[doc][-1]["end"] = end
                    else:
                        spans[doc].append({"start": start, "end": end})
        return {names[0]: scores.tolist(), names[1]: spans}

    fields = StructType([StructField(names[0], DoubleType()), StructField(names[1], SPANS)])
    return add_columns(docs, text, fields, compute, keep)


def _by_document(hits: np.ndarray, ends: np.ndarray):
    """(document, word positions in it) for sorted positions ``hits`` among all words."""
    docs = np.searchsorted(ends, hits, side="right")
    for part in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(docs)) + 1):
        if len(part):
            doc = int(docs[part[0]])
            yield doc, (hits[part] - (ends[doc - 1] if doc else 0)).tolist()
