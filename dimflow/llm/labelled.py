"""Labelled texts: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import arrow_function

#: Texts that agree in one of so many least hashes of three words in a row count as copies of each other.
COPY_HASHES = 5


@arrow_function("array<long>")
def _least_hashes(texts: pa.Array) -> pa.Array:
    odd, rows = np.arange(1, 2 * COPY_HASHES, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), []
    for text in texts:
        words = text.as_py().split()
        runs = {" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))}
        hashes = np.array([xxhash.xxh3_64_intdigest(run) for run in runs], np.uint64)
        mixed = (hashes ^ (hashes >> np.uint64(29)))[:, None] * odd
        rows.append((mixed ^ (mixed >> np.uint64(32))).min(axis=0).view(np.int64))
    return pa.array(rows, pa.list_(pa.int64()))


def without_copies(texts: DataFrame) -> DataFrame:
    """``texts(id, text, label)`` with one text of each group of near copies, the one with the least id.

    Else what a much copied text happens to say looks typical of its label.
    For samples of bounded size: it compares nothing but hashes.
    """
    kept = texts.withColumn("least", _least_hashes("text"))
    for at in range(COPY_HASHES):
        first = F.min(F.struct("id", "text", "least")).alias("first")
        kept = kept.groupBy(F.col("least")[at].alias("one"), "label").agg(first).select("label", "first.*")
    return kept.drop("least")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> DataFrame:
    """``text`` and ``label`` of at most ``most[value]`` documents of each label that are not held out.

    Near copies and repeated rows are left out.  The choice is by a hash of the id, and the same in every run.  The chosen ids are few, whatever the
    size of the tables, and are broadcast to the texts.
    """
    open_to_learning = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = None
    for value, rows in most.items():
        some = open_to_learning.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label"))
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("id"), "text", "label")
    return without_copies(found).select("text", "label")


ship_by_value(__name__)
