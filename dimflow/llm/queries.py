"""The text operators applied to whole tables: one function per query, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.byte_bpe import byte_bpe, ids_text, read_ranks
from dimflow.llm.jaccard_join import similar_texts
from dimflow.llm.labelled import held_out, training_texts
from dimflow.llm.licences import scan_licences
from dimflow.llm.line_dedup import dedup_lines
from dimflow.llm.mixing import count_words, mix_sources
from dimflow.llm.neighbours import nearest
from dimflow.llm.personal_data import KINDS, learn_mentions, personal_data
from dimflow.llm.quality import learn_rules, quality, statistics
from dimflow.llm.runtime import read
from dimflow.llm.sharding import assign_shards, shard_of
from dimflow.llm.token_alignment import align_documents
from dimflow.llm.toxicity import toxicity, toxicity_model
from dimflow.llm.word_runs import find_runs, most_repeated

SHARDS = 24
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The two tokenizers that are aligned.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: A document is toxic from this probability on.
TOXIC = 0.7
#: How many labelled documents of each kind the quality rules are learned from at most.
QUALITY_SAMPLE = {1: 8000, 0: 4000}
#: How many labelled documents of each kind the toxicity model learns from at most.
TOXICITY_SAMPLE = {1: 2000, 0: 8000}

#: Shares of the domains and languages in the training mixture; sources of one domain and language weigh the same.
MIX_WEIGHTS = {
    "domain": {"domain0": 4, "domain1": 3, "domain2": 2, "domain3": 1},
    "lang": {"en": 7, "de": 1, "fr": 1, "es": 1},
}


def domain_of(source: Column) -> Column:
    """The domain of a source: sources are numbered, and five in a row belong together."""
    number = F.nullif(F.regexp_extract(source, r"(\d+)$", 1), F.lit("")).cast("decimal(38,0)")
    return F.coalesce(F.concat(F.lit("domain"), F.floor(number / 5).cast("string")), F.lit("other"))


def text_of(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the digest of its text without the lines that five documents or more share."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = dedup_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text_of(kept), 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, and the shard it would have with one shard more."""
    docs = read(spark, folder, "documents")
    sized = docs.select(
        "doc_id",
        (F.octet_length(text_of(docs)) + 8).cast("long").alias("size"),
        F.crc32(text_of(docs)).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(sized, SHARDS).withColumn("grown_shard", shard_of(F.col("doc_id"), SHARDS + 1))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, digests of its token ids and of the bytes they decode to.

    ``tokenizers`` is the folder of the vocabulary, by default TOKENIZER_DIR.
    """
    docs = read(spark, folder, "documents")
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encode, decode = byte_bpe(spark, ranks)
    ids = docs.select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences that its text states."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licences", "licence_sentences")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of documents that a mixture of half the corpus's words takes, by domain, language and source."""
    docs = read(spark, folder, "documents")
    docs = docs.withColumn("domain", domain_of(F.col("source")))
    words = docs.select("doc_id", "domain", "lang", "source", count_words(F.col("text")).alias("words"))
    return mix_sources(
        words, ["domain", "lang", "source"], MIX_WEIGHTS, F.col("words"), budget_share=0.125, max_epochs=4, seed=1
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from labelled documents that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    sample = training_texts(docs, read(spark, folder, "labels"), "toxic", TOXICITY_SAMPLE)
    score = toxicity(F.col("text"), toxicity_model(sample))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from labelled documents that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    sample = training_texts(docs, read(spark, folder, "labels"), "quality", QUALITY_SAMPLE)
    rules = learn_rules(sample)
    measured = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), statistics(F.col("text")).alias("stats"))
    scored = measured.select("doc_id", "held_out", quality(F.col("stats"), rules).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many shingles it has and the group of near copies it belongs to."""
    return similar_texts(read(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, F.col("vec_id") % 20 == 0)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document, the passages that repeat themselves word by word, the worst of them, and digests of both results."""
    found = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    found = found.withColumn("most", most_repeated(F.col("runs")))
    line = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of two tokenizers overlap, and how usual their pairings are in all documents.

    ``tokenizers`` is the folder of both, by default TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, BYTE_LEVEL), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(tokenizers, PIECES), "rb") as file:
        pieces = file.read()
    docs = read(spark, folder, "documents").select("doc_id", "text")
    aligned = align_documents(docs, byte_level, pieces, groups=lambda text: F.when(text == "", "").otherwise(F.sha2(text, 256)))
    return aligned.select("doc_id", "alignment.*").withColumnRenamed("groups", "groups_sha256")


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each kind is plainly in it, and where all that was found is."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), learn_mentions(docs)).alias("found")).select("doc_id", "found.*")

    def of_kind(spans: str | Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(of_kind("strict", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    in_order = F.concat(*[F.array_sort(of_kind(F.concat("strict", "added"), kind)) for kind in KINDS])
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(in_order).alias("spans"))
