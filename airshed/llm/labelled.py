"""Drawing the bounded sample of labelled documents that a classifier is fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    most: tuple[int, int]) -> tuple[list[str], np.ndarray]:
    """Whole texts and labels of at most ``most[0]`` documents labelled 0 and ``most[1]`` labelled 1.

    ``labels`` has ``doc_id`` and the column ``label``; rows without either are
    not used, and a document with contradicting labels isn't either.  The choice
    follows a hash of the id, so it is the same in every run.  First the ids are
    chosen from the narrow label table, then only their texts are fetched.
    """
    given = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other"))
    order = F.xxhash64(F.col("doc_id"))
    chosen = None
    for value in (0, 1):
        part = given.where(F.col("label") == value).orderBy(order, "doc_id").limit(most[value])
        chosen = part if chosen is None else chosen.union(part)
    ids = {row.doc_id: row.label for row in chosen.collect()}  # at most the two limits
    wanted = docs.sparkSession.createDataFrame(list(ids.items()) or [], "doc_id long, label int")
    rows = (docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
            .dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda row: row.doc_id)
    return [row.text or "" for row in rows], np.array([row.label for row in rows], dtype=float)


def in_fold(parts: int, part: int):
    """True for documents whose id, as text, has this CRC-32 remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))
