"""Every query and pipeline stage over small tables with nulls, repeated rows, odd texts and clashing column names."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimflow.llm import queries

TEXT_QUERIES = {
    "near copies": queries.near_copies,
    "mixed sources": queries.mixed_sources,
    "good documents": queries.good_documents,
    "toxic documents": queries.toxic_documents,
    "licensed documents": queries.licensed_documents,
    "shared lines": queries.shared_lines_dropped,
    "shards": queries.sharded_documents,
    "encoded": queries.encoded_documents,
    "aligned": queries.aligned_tokenizers,
    "personal data": queries.personal_data_found,
}
#: Queries whose result has a row for each document taken, not for each document.
SELECTS = {"mixed sources"}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "This made-up line stands in many of the documents of the test."


def made_up_texts():
    draw = random.Random(8)
    base = [" ".join(f"w{draw.randrange(900)}" for _ in range(60)) for _ in range(40)]
    odd = [None, "", " \n\t", "one", SHARED, "\n".join([SHARED] * 9), "x" * 50_000, "é　東 🙂\r\n"]
    shared = [f"{text}\n{SHARED.upper() if at % 2 else SHARED}" for at, text in enumerate(base[:12])]
    insults = [f"{text} you blorfing blorfing" for text in base[12:30]]
    return odd + base + shared + insults + base[:5]


def folder_with(spark, path, texts):
    rows = [(at, text, "en" if at % 5 else None, f"source{at % 7}" if at % 11 else None, len(text or "")) for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(at, int(at % 3 > 0), int("blorfing" in (text or ""))) for at, text in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return (
        folder_with(spark, tmp_path_factory.mktemp("odd"), made_up_texts()),
        folder_with(spark, tmp_path_factory.mktemp("empty"), []),
    )


@pytest.mark.parametrize("name", sorted(TEXT_QUERIES))
def test_queries_give_each_document_one_row_whatever_its_text(spark, folders, name):
    texts = made_up_texts()
    found = TEXT_QUERIES[name](spark, folders[0])
    ids = [row.doc_id for row in found.select("doc_id").collect()]
    assert set(ids) <= set(range(len(texts))) if name in SELECTS else sorted(ids) == list(range(len(texts)))
    assert len(found.columns) == len(set(found.columns))
    assert TEXT_QUERIES[name](spark, folders[1]).count() == 0


def test_shared_lines_equal_a_plain_count(spark, folders):
    texts, holders = made_up_texts(), {}
    keys = [[line.strip(" \t\r\x0b\x0c").lower() for line in (text or "").split("\n")] for text in texts]
    for at, lines in enumerate(keys):
        for key in set(lines):
            if len(key) >= 40:
                holders.setdefault(key, []).append(at)
    expected = {}
    for at, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[at], strict=True) if len(holders.get(key, ())) < 5 or max(holders[key]) == at]
        expected[at] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert any(dropped for _, dropped, _ in expected.values())
    assert {row[0]: tuple(row[1:]) for row in queries.shared_lines_dropped(spark, folders[0]).collect()} == expected


def test_scores_do_not_depend_on_the_partitions(spark, folders):
    scores = []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        for query in (queries.toxic_documents, queries.good_documents):
            scores.append({row.doc_id: row.score for row in query(spark, folders[0]).collect()})
    assert scores[0] == pytest.approx(scores[2], abs=1e-6) and scores[1] == pytest.approx(scores[3], abs=1e-6)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_documents(spark, folders, name, stage):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet").withColumn("shard", F.lit("x")).withColumn("n_dropped", F.lit("y"))
    found = stage(spark, docs, folders[0])
    rows = found.collect()
    assert 0 < len(rows) <= docs.count() and len({row.doc_id for row in rows}) == len(rows)
    if name == "encoding":
        assert all(row.decodes for row in rows)
    else:
        assert found.columns == docs.columns and found.schema == docs.schema
    if name == "near copies":
        assert len(rows) <= docs.select("text").distinct().count() + 2  # texts without words are no copies of each other
    assert stage(spark, docs.limit(0), folders[0]).count() == 0
