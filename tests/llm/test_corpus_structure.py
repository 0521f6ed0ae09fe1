"""Manifest, repeated passages, token alignment and packing against plain versions (all texts are made up)."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import alignment, manifest, packing, quality, repeats

SCHEMA = "doc_id long, source string, text string, digest string, block int, tree int"


def _frame(spark, rows):
    """Documents with further columns named like those that operators use inside."""
    return spark.createDataFrame([(*row, "d", 1, 2) for row in rows], SCHEMA)


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# -- manifest -----------------------------------------------------------------
def _plain_tree(digests):
    """The last node, and the siblings of each leaf level by level, as (before, after)."""
    nodes, proofs = [(digest, [i]) for i, digest in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), manifest.FAN):
            run = nodes[start:start + manifest.FAN]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((_h(*(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0][0], proofs


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, "a", f"text {i % 7}") for i in range(300)] + [(i, None, None) for i in range(300, 317)]
    rows += [(400, "é", ""), (401, "", "x"), (402, "b", "x"), (402, "b", "x"), (None, "b", None)]
    random.Random(1).shuffle(rows)
    leaf = manifest.leaf_digest("doc_id", "source", "text")
    got = manifest.build(_frame(spark, rows), leaf, size=F.length("text")).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[row[1]].append(_h(*map(field, row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_plain_tree(groups[name]) for name in names]
    root, upper = _plain_tree([last for last, _ in trees])
    want = Counter((leaf, last, root, tuple(proof + above)) for name, (last, proofs), above in zip(names, trees, upper)
                   for leaf, proof in zip(groups[name], proofs))
    assert Counter((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == want
    assert {r.folded for r in got} == {root}


def test_manifest_of_one_row_and_of_none(spark):
    leaf = manifest.leaf_digest("text")
    one = manifest.build(_frame(spark, [(1, "a", "x")]), leaf).first()
    assert one.leaf == one.subroot == one.root == _h("1:x") and one.proof == []
    assert manifest.build(_frame(spark, []), leaf).count() == 0


# -- repeated passages ------------------------------------------------------------
def _plain_repeats(rows, window):
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                gone[at:at + window] = [True] * window
            seen.add(key)
        found.append((doc_id, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return found


@pytest.mark.parametrize("window", [13, 20])
def test_repeated_passages_equal_a_plain_search(spark, window):
    draw = random.Random(window)
    words = [f"w{i}" for i in range(400)]
    passages = [draw.choices(words, k=draw.randint(window - 2, 3 * window)) for _ in range(12)]
    rows = []
    for doc_id in range(150):
        text = []
        for _ in range(draw.randint(0, 6)):
            text += draw.choice(passages) if draw.random() < 0.5 else draw.choices(words, k=draw.randint(0, 25))
        rows.append((doc_id, draw.choice([" ", "\n", " \t "]).join(text)))
    rows += [(200, None), (201, ""), (202, "a " * 70), (203, "a " * 19), (204, "b c " * 30), (205, rows[3][1]), (206, rows[3][1])]
    frame = _frame(spark, [(doc_id, None, text) for doc_id, text in rows])
    got = repeats.drop_repeats(frame, window=window, block=F.col("block"))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == _plain_repeats(rows, window)


def test_repeated_rows_and_ids(spark):
    text = " ".join(map(str, range(30)))
    got = repeats.drop_repeats(_frame(spark, [(1, None, text), (1, None, text), (None, None, text)])).collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in got) == [(1, 0), (1, 30), (9, 30)]
    assert repeats.drop_repeats(_frame(spark, [])).count() == 0


def test_cover_meets_every_shift():
    shifts = {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER}
    assert shifts == set(range(repeats.PERIOD))


# -- token alignment --------------------------------------------------------------
def _files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain_groups(text, a, b):
    """The id groups between common byte ends, or none where a tokenizer changes the text."""
    letters, whole = alignment.byte_letters(), (" " + (text or "")).encode()
    ids = [a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")] if text else [[], []]
    parts = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
             [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
              for i in ids[1]]]
    if any(b"".join(tokens) != whole for tokens in parts):
        return []
    ends = [np.cumsum([0, *map(len, tokens)]).tolist() for tokens in parts]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    at = [[own.index(cut) for cut in cuts] for own in ends]
    return [(ids[0][i:j], ids[1][k:m]) for i, j, k, m in zip(at[0], at[0][1:], at[1], at[1][1:])]


def test_alignment_equals_a_plain_one(spark):
    texts = ["Hello world, hello  world", " leading", "trailing \n", "\n\nlines\n of\ttext", "don't <|endoftext|> stop </s>",
             "▁odd mark", "日本語のテキスト 漢字", "naïve café 🙂🙂 é", "a b 　 c", "x" * 300, "   ", " ", "12345 67.89%",
             None, "", "Hello world, hello  world", "ab \x1c cd", "Hello"]
    rows = [(i, None, text) for i, text in enumerate(texts)] + [(None, None, "Hello")]
    a, b = Tokenizer.from_file(_files()[0]), sentencepiece.SentencePieceProcessor(model_file=_files()[1])
    a.encode_special_tokens = True
    groups = [_plain_groups(row[2], a, b) for row in rows]
    links = [[(x, y) for own, other in found for x in own for y in other] for found in groups]
    held = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (x, _), count in held.items():
        most[x] = max(most[x], count)
    want = sorted(
        (row[0] if row[0] is not None else -1, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(own),
         sum(held[pair] == most[pair[0]] for pair in own), sum(held[pair] for pair in own),
         ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found))
        for row, found, own in zip(rows, groups, links))
    got = alignment.correspond(_frame(spark, rows), *_files(), shown=F.col("groups")).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum,
                   r.shown or "") for r in got) == want
    assert alignment.correspond(_frame(spark, []), *_files()).count() == 0


# -- packing and quality --------------------------------------------------------
@pytest.mark.parametrize("length,segments", [(20, 206), (1, 256), (10, 256), (3000, 9)])
def test_short_examples_leave_little_padding(length, segments):
    packer = packing.Packer(packing.Limits())
    for example in range(3000):
        packer.add(example, np.ones(length, dtype="<u4"), 0)
    packer.finish()
    used, held = Counter(), Counter()
    for _, _, size, sequence, offset in packer.full:
        assert used[sequence] == offset
        used[sequence] += size
        held[sequence] += 1
    padding = sum(0 if size & (size - 1) == 0 else 4096 - size for size in used.values())
    assert sum(used.values()) == 3000 * length and padding < 0.02 * 3000 * length
    assert max(held.values()) <= segments


def test_the_end_of_a_long_unspaced_text_counts():
    text = "这是一个没有空格的很长的句子" * 10
    assert quality.word_ids(text + "好") != quality.word_ids(text + "坏")
    assert quality.word_ids("x" * 100 + "abc") != quality.word_ids("x" * 100 + "abd")
