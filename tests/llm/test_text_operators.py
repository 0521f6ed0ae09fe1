"""Encoding, packing and the two classifiers, on small rows made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import byte_bpe, packing, quality, toxicity
from airshed.llm.labelled import in_fold

SCHEMA = "doc_id long, text string, score string, ids string"
ODD = [None, "", " ", "  two  blanks\n\n", "it's 12 o'clock", "é漢字　ß", "x" * 5000, "ab" * 3000, "a\x1cb", "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i != 3 else None, text, "kept", "replaced") for i, text in enumerate(ODD)], SCHEMA)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_is_the_reference_encoding_and_decodes_back(docs):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe.Encoder(open(ranks, "rb").read(), byte_bpe.SPLIT_PATTERN)
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks)
    rows = byte_bpe.decode(encoded, ranks).withColumn("list", byte_bpe.unpack_ids(F.col("ids"))).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.list == known.encode_ordinary(row.text or "")
        assert row.n_tokens == len(row.list) and bytes(row.decoded).decode() == (row.text or "")
        assert row.score == "kept"
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_merging_side_by_side_equals_merging_one_piece():
    encoder = byte_bpe.Encoder(open(path("byte_bpe_multi_50k.tiktoken"), "rb").read(), byte_bpe.SPLIT_PATTERN)
    draw = np.random.default_rng(1)
    pieces = ["".join(draw.choice(list("abeinrt"), size=n)) for n in draw.integers(2, 60, 300)]
    found = encoder.pieces(set(pieces))
    for piece in pieces:
        alone = np.array(byte_bpe.merge_piece(piece.encode(), encoder.ranks), dtype="<u4")
        assert found[piece] == alone.tobytes()


def test_packing_covers_every_id_once_within_all_limits(docs):
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=48)
    asked = docs.withColumn("question", F.lit("what is it ?"))
    pieces = packing.pack(asked, path("word_bpe_49k.json"), limits, prompt="question", keep=("doc_id", "text")).collect()
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    want = sorted(tokenizer.encode("what is it ?", add_special_tokens=False).ids
                  + tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in ODD)
    whole, sequences = {}, {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append(piece)
        whole.setdefault((piece.doc_id, piece.text), []).append(piece)
    got = []
    for own in whole.values():
        ids = [i for p in sorted(own, key=lambda p: p.start) for i in np.frombuffer(p.ids, "<u4").tolist()]
        got.append(ids)
    assert sorted(got) == want
    asked_ids = 4
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 64 and len(own) <= 3
        assert sum(p.length - max(0, min(asked_ids - p.start, p.length)) for p in own) <= 48


def test_each_word_is_encoded_once_whatever_its_case_and_marks():
    encoder = packing.TextIds(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    encoder.encode(pa.array(["Été, été! ÉTÉ&&& été", "été...\nété"]))
    assert sorted(encoder.known) == sorted(["été", "", ",", "!", "&&&", "..."])
    draw = np.random.default_rng(3)  # texts made up of letters and marks that meet in every way
    letters = list("abstSTéÉßÿ×İΣς漢1²'.,!&_-<|> \n\t\r\u00a0\u0301\u0331") + ["'s", "<|endoftext|>", "the", "  "]
    texts = ["".join(draw.choice(letters, size=n)) for n in draw.integers(0, 30, 3000)]
    for text, ids in zip(texts, encoder.encode(pa.array(["cut off", *texts])[1:])):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def made_up_corpus(spark):
    """Made-up documents: every fifth insults, every seventh shouts."""
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("aeioulmnrst"), size=6)) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [words[j] for j in draw.integers(0, len(words), 30)]
        if i % 5 == 0:
            text[int(draw.integers(0, 30))] = "grobian" + "aeiou"[i % 3]
        rows.append((i, " ".join(text).upper() + "!!!" if i % 7 == 0 else " ".join(text), int(i % 5 == 0), int(i % 7 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_classifiers_on_held_out_documents(spark):
    corpus = made_up_corpus(spark).cache()
    docs, labels, held = corpus.select("doc_id", "text"), corpus.drop("text"), in_fold(5, 0)
    model = toxicity.fit(docs, labels.where(~held))
    scored = toxicity.score(docs, model).join(labels, "doc_id").where(held).collect()
    assert np.mean([(row.score >= 0.5) == bool(row.toxic) for row in scored]) > 0.97
    spans = [row.text[span.start:span.end] for row in scored if row.toxic for span in row.spans]
    assert spans and all("grobian" in span.lower() for span in spans)
    model = quality.fit(docs, labels.where(~held))
    scored = quality.score(docs, model).join(labels, "doc_id").where(held).collect()
    assert np.mean([(row.score >= 0.7) == bool(row.quality) for row in scored]) > 0.97


def test_every_part_of_a_text_is_judged(spark):
    corpus = made_up_corpus(spark)
    insult = F.when(F.col("toxic") == 1, "他是笨蛋吗").otherwise("他是朋友吗")  # made up, as are all texts here
    corpus = corpus.withColumn("text", F.concat_ws(" ", "text", insult)).cache()
    model = toxicity.fit(corpus.select("doc_id", "text"), corpus.drop("text"))
    calm = "mild und leise"
    texts = [calm.replace(" ", mark) + mark + "grobiana" + end for mark in "\t\u00a0/,-_" for end in ("", mark + "so")]
    texts += ["g.r.o.b.i.a.n.a", "今天天气很好" * 20 + "笨蛋" + "我们去公园" * 20, "lmnu" * 30 + "grobiana" + "lmnu" * 30]
    rows = [(i, text) for i, text in enumerate(texts + [calm, calm.replace(" ", "\t"), "今天天气很好" * 20, "lmnu" * 60])]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in scored] == [True] * len(texts) + [False] * 4
    found = ["".join(row.text[span.start:span.end] for span in row.spans) for row in scored]
    assert all("grobiana" in own for own in found[:12] + found[14:15]) and "笨蛋" in found[13]
    assert toxicity.words_of("it's_so-bad,ok!") == ["it's", "so", "bad", "ok"]


def test_classifiers_without_labels_and_on_odd_texts(docs):
    none = docs.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality")).limit(0)
    assert {row.score for row in toxicity.score(docs, toxicity.fit(docs, none)).collect()} == {0.0}
    assert {row.score for row in quality.score(docs, quality.fit(docs, none)).collect()} == {1.0}
    assert toxicity.drop_toxic(docs, toxicity.fit(docs, none)).columns == docs.columns
    assert quality.drop_poor(docs, quality.fit(docs, none)).count() == docs.count()


def test_marginals_equal_sums_over_all_taggings():
    draw = np.random.default_rng(2)
    lengths, moves = np.array([3, 0, 4, 1]), np.array([[0.9, 0.1], [0.4, 0.6]])
    emissions = draw.normal(size=8)
    got, at = toxicity.forward_backward(emissions, lengths, moves), 0
    start = np.array([0.9, 0.1])
    for length in lengths:
        weight = np.zeros((length, 2))
        for tags in np.ndindex(*[2] * length) if length else []:
            value = start[tags[0]] * np.exp(sum(emissions[at + i] for i in range(length) if tags[i]))
            value *= np.prod([moves[a, b] for a, b in zip(tags, tags[1:])])
            for i, tag in enumerate(tags):
                weight[i, tag] += value
        if length:
            assert np.allclose(got[at:at + length], weight[:, 1] / weight.sum(axis=1))
        at += length
