"""Corpus jobs over a folder of tables, with the settings they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (alignment, byte_bpe, exact_copies, host_trust, manifest, near_copies, nearest,
                         packing, quality, repeats, toxicity)
from airshed.llm.labelled import in_fold


#: Sections of the crawl that editors have allowed or blocked.
HOST_RULES = [
    host_trust.Rule("net", "/", allow=False),
    host_trust.Rule("example.net", "/en/", allow=True),
    host_trust.Rule("example.com", "/de/", allow=False),
    host_trust.Rule("org", "/fr/", allow=True),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, folder, "documents"), ranks, keep=["doc_id"])
    encoded = encoded.select("doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"))
    decoded = byte_bpe.decode(encoded, ranks, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is never learnt from."""
    docs, held_out = table(spark, folder, "documents"), in_fold(5, 0)
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is never learnt from."""
    docs, held_out = table(spark, folder, "documents"), in_fold(4, 2)
    model = quality.fit(docs, table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, with the digest of its normalised text."""
    return exact_copies.find_copies(table(spark, folder, "documents"),
                                    text_sha256=F.sha2(exact_copies.normalised("text"), 256))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its SimHash fingerprint and its group of near copies."""
    found = near_copies.find_near_copies(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its rule or by what its host links to."""
    return host_trust.judge_pages(table(spark, folder, "pages"), HOST_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


#: Capital and small letters that a changed copy of a text confuses.
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether its text still fits the root.

    The texts of a fifth of the documents are checked in lower case, as if changed after the
    manifest was made.
    """
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = manifest.leaf_digest(*fields, "text")
    seen = F.when(changed, manifest.leaf_digest(*fields, F.translate("text", CAPITALS, SMALL)))
    proofs = manifest.build(table(spark, folder, "documents"), leaf, seen=seen)
    folded = manifest.fold(F.coalesce("seen", "leaf"), F.col("proof"))
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words and more that occur earlier in the corpus."""
    found = repeats.drop_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how the tokens of two tokenizers correspond, and how common that is in the corpus."""
    found = alignment.correspond(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                                 vocabulary("piece_bpe_32k.model"),
                                 groups_sha256=F.when(F.col("groups") != "", F.sha2("groups", 256)))
    return found.withColumn("groups_sha256", F.coalesce("groups_sha256", F.lit("")))
