"""Prepare a corpus for training: filter, deduplicate, mix and encode documents.

Each stage takes the documents that the one before kept, as a table of its own,
and the folder with the other tables.  All stages but the last return
documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import queries
from dimflow.llm.byte_bpe import byte_bpe, read_ranks
from dimflow.llm.jaccard_join import similar_texts
from dimflow.llm.labelled import training_texts
from dimflow.llm.line_dedup import dedup_lines
from dimflow.llm.mixing import count_words, mix_sources
from dimflow.llm.runtime import materialize, own_name, prepare, read
from dimflow.llm.toxicity import toxicity, toxicity_model


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    prepare(spark)
    model = toxicity_model(training_texts(docs, read(spark, folder, "labels"), "toxic", queries.TOXICITY_SAMPLE))
    return docs.where(toxicity(F.col("text"), model) < queries.TOXIC)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; those left without text go."""
    prepare(spark)
    lost = own_name("n_dropped")
    kept = dedup_lines(docs, counts=(own_name("n_lines"), lost))
    measured = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return measured.where((F.col(lost) == 0) | (F.trim("text") != "")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id."""
    prepare(spark)
    groups = similar_texts(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Four fifths of the words, with each domain, language and source as near its target as its documents allow."""
    prepare(spark)
    words = docs.withColumn("domain", queries.domain_of(F.col("source")))
    words = words.select("doc_id", "domain", "lang", "source", count_words(F.col("text")).alias("words"))
    taken = mix_sources(
        words, ["domain", "lang", "source"], queries.MIX_WEIGHTS, F.col("words"), budget_share=0.8, seed=1
    )
    return docs.join(materialize(taken.select("doc_id"), "taken"), "doc_id", "left_semi").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    prepare(spark)
    encode, decode = byte_bpe(spark, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)))
    rows = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), encode("text").alias("ids"))
    return rows.select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
        (decode("ids") == F.col("text").cast("binary")).alias("decodes"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each keeps is written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
