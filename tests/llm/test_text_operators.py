"""The text operators against plain versions, on small rows that the tests make up."""

import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.llm import byte_bpe, jaccard_join, licences, neighbours, part_enum, sharding
from dimflow.llm.jaccard_join import similar_texts
from dimflow.llm.line_dedup import dedup_lines
from dimflow.llm.mixing import count_words, mix_sources
from dimflow.llm.neighbours import nearest
from dimflow.llm.order_minhash import fingerprint, likeness
from dimflow.llm.quality import learn_rules, quality, statistics
from dimflow.llm.toxicity import toxicity, toxicity_model

SCHEMA = "doc_id long, text string, n long, shard string"


def documents(spark, texts):
    """Texts with ids in order, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(at, text, 1, "x") for at, text in enumerate(texts)], SCHEMA)


def words(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(count)]


def test_near_copies_equal_brute_force(spark):
    texts = [None, "", " \t", "one two", "ONE  two", "a b c d e", "x" * 100_000]
    for seed in range(12):
        base = words(seed, 60)
        for edits in range(4):
            copy = list(base)
            for at in range(edits):
                copy[at * 20 + 3] = f"edit{seed}{at}"
            texts.append(" ".join(copy))
    sets = [set(s.tolist()) for s in part_enum.shingles([t or "" for t in texts])]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = [new if x == old else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(documents(spark, texts)).collect()}
    assert found == {at: (len(s), label[at]) for at, s in enumerate(sets)}
    assert similar_texts(documents(spark, texts).limit(0)).count() == 0


def test_near_copies_in_small_blocks_equal_those_in_large_ones(spark, monkeypatch):
    base = words(1, 60)
    texts = [" ".join(base[:at] + [f"x{at}{seed}" for _ in range(seed)] + base[at + seed :]) for at in range(0, 50, 2) for seed in range(9)]
    whole = sorted(similar_texts(documents(spark, texts)).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    assert sorted(similar_texts(documents(spark, texts)).collect()) == whole


def test_one_text_apart_does_not_multiply_its_group(spark):
    members = spark.range(40_000).selectExpr("1L AS `group`", "40000L AS members", "id", "least(id, 1) AS label")
    apart = members.withColumns({"outside": F.col("id") == 0, "n_outside": F.lit(1)})
    dealt = jaccard_join.cells(apart)
    assert dealt.count() == 40_000 + 100
    assert dealt.groupBy("asking", "block").count().agg(F.max("count")).first()[0] < 2 * jaccard_join.BLOCK


def test_shared_lines_stay_in_the_last_document(spark):
    line = "A line of more than forty characters that many share"
    docs = documents(spark, [f"own {at}\n {line.upper()} \nend" for at in range(5)] + [None, "", "short"])
    rows = {r.doc_id: r for r in dedup_lines(docs).orderBy("doc_id").collect()}
    assert [rows[at].n_dropped for at in range(8)] == [1, 1, 1, 1, 0, 0, 0, 0]
    assert rows[0].text == "own 0\nend" and line.upper() in rows[4].text and rows[5].text is None
    assert dedup_lines(docs.limit(0)).count() == 0


def test_a_repeated_row_is_one_document(spark):
    line = "A line of more than forty characters that many share"
    docs = documents(spark, [line] * 4)
    assert dedup_lines(docs.unionByName(docs)).where("n_dropped > 0").count() == 0


def test_shards_are_gapless_and_only_the_new_one_gains(spark):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id").withColumn("first", F.lit(1))
    placed = sharding.assign_shards(rows, 7).withColumn("grown", sharding.shard_of(F.col("doc_id"), 8)).collect()
    for shard in range(7):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 300
    assert all(r.grown in (r.shard, 7) for r in placed)
    assert sharding.assign_shards(rows.limit(0), 7).count() == 0


def test_bpe_gives_the_same_ids_as_a_plain_merge(spark):
    ranks = {bytes([b]): b for b in range(256)}
    for merged in (b"th", b"the", b" the", b"in", b"ing", b" a", b"aa", b"aaaa"):
        ranks[merged] = len(ranks)

    def plain(piece):
        parts = [bytes([b]) for b in piece]
        while len(parts) > 1:
            rank, at = min((ranks.get(parts[i] + parts[i + 1], 10**9), i) for i in range(len(parts) - 1))
            if rank == 10**9:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[p] for p in parts]

    tables = byte_bpe.build_tables(ranks)
    for piece in (b"the", b"thing", b"aaaaaaa", b"tthhe", b"x"):
        assert byte_bpe.merge_bytes(tables, piece) == plain(piece)
    texts = [None, "", "the thing  is\n\n\n a thing. ", "aaaa é 日本", "a" * 50_000]
    encode, decode = byte_bpe.byte_bpe(spark, ranks)
    rows = documents(spark, texts).select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back"))
    assert all(bytes(r.back).decode() == (r.text or "") for r in rows.collect())


def test_bpe_keeps_blanks_before_line_breaks_in_any_order_of_texts(monkeypatch):
    ranks = {bytes([b]): b for b in range(256)} | {b" \n": 256, b"\n\n": 257}
    split = byte_bpe.regex.compile(byte_bpe.SPLIT_PATTERN).findall
    texts = ["a\n\nb", "a \n\nb", "a\n", "a \n", "a\n b", "a  \n\n\n b", "a \t\n b\tc"]

    def plain(text):
        tables = byte_bpe.build_tables(ranks)
        return [i for piece in split(text) for i in byte_bpe.merge_bytes(tables, piece.encode())]

    for order in (texts, texts[::-1]):
        tables = byte_bpe.build_tables(ranks)
        for text in order * 2:
            assert np.frombuffer(byte_bpe.encode_text(tables, split, text), np.int32).tolist() == plain(text)

    monkeypatch.setattr(byte_bpe, "REMEMBERED", 10)
    for at in range(100):
        byte_bpe.encode_text(tables, split, f"a   w{at} x{at}")
    assert len(tables["seen"]) < 20


def test_licences_need_their_sentences_in_order(spark):
    mit = "\n".join(licences.SENTENCES[s] for s in ("mit-grant", "mit-condition", "as-is"))
    broken = "\n".join(licences.SENTENCES[s] for s in ("mit-condition", "mit-grant", "as-is"))
    texts = [mit, broken, "no full stop\nReleased under the MIT License.", "a licence", None, ""]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [["MIT"], [], ["MIT"], [], [], []]


def test_wrapped_licences_are_found_under_their_copyright_line(spark):
    """The usual files: wrapped lines, and an empty line under a made-up copyright line without a full stop."""
    names = {
        "MIT": ["mit-grant", "mit-condition", "as-is"],
        "ISC": ["isc-grant"],
        "GPL-3.0-or-later": ["gpl-free gpl-grant", "gpl-warranty"],
        "BSD": ["bsd-grant", "bsd-source", "bsd-binary"],
        "Apache-2.0": ["apache-grant apache-condition"],
    }
    texts = []
    for said in names.values():
        parts = ["Copyright (c) 2020 Some Holder"]
        parts += [textwrap.fill(" ".join(licences.SENTENCES[s] for s in part.split()), 70) for part in said]
        text = "\n\n".join(parts)
        doubled = "\n\n".join(["First words.", *"\n".join(parts[1:]).split("\n")])
        texts += [text, textwrap.indent(text, " * ", lambda line: True), text.replace("\n", "\r\n"), doubled]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [[name] for name in names for _ in range(4)]


def test_shortage_goes_to_siblings_first(spark):
    rows = [(at, top, leaf, 10) for at, (top, leaf) in enumerate([("a", "small")] * 5 + [("a", "big")] * 95 + [("b", None)] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, leaf string, size long")
    taken = mix_sources(docs, ["top", "leaf"], {}, F.col("size"), budget=1000)
    given = {(r.top, r.leaf): r.given for r in taken.groupBy("top", "leaf").agg(F.sum("n_tokens").alias("given")).collect()}
    assert given == {("a", "small"): 50, ("a", "big"): 450, ("b", None): 500}
    twice = mix_sources(docs.where("leaf = 'small'"), ["top", "leaf"], {}, F.col("size"), budget=80, max_epochs=2)
    assert twice.where("epoch = 0").count() == 5 and twice.where("epoch = 1").count() == 3
    assert mix_sources(docs.limit(0), ["top", "leaf"], {}, F.col("size")).count() == 0
    assert docs.select(count_words(F.lit(" a b\nc ")).alias("n")).first().n == 3


def test_fingerprints_follow_edits(spark):
    text = " ".join(words(1, 300))
    pairs = [(text, text), (text, text[:-40] + "z" * 40), (text, " ".join(words(2, 300))), ("", ""), (None, ""), ("ab", "ab")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    near = [r.near for r in rows.select(likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()]
    assert near[0] == near[3] == near[4] == near[5] == 1 and 0.6 < near[1] < 1 and near[2] < 0.1


def test_nearest_vectors_reach_the_recall_of_brute_force(spark):
    points = np.random.default_rng(3).normal(size=(600, 16))
    points[100:130] = points[0]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0]]
    rows = [(at, p.tolist()) for at, p in enumerate(points)] + [(1000 + at, v) for at, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 50 == 0, count=10).collect()
    hits = 0
    for query in range(0, 600, 50):
        score = points @ points[query]
        best = [at for at in np.lexsort((np.arange(600), -np.round(score, 9))) if at != query][:10]
        hits += len({r.vec_id for r in found if r.query_id == query} & set(best))
    assert hits >= 0.9 * 120
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_vectors_kept_apart_in_one_large_block_meet_in_another(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 20)
    rows = [(group, at, np.full(4, at / 40, "f2").tobytes()) for group in range(20) for at in range(40)]
    members = spark.createDataFrame(rows, "group long, id long, point binary")
    met = {at: set() for at in range(40)}
    for row in neighbours._compared(members, 40).collect():
        met[row.id].update(near.id for near in row.near)
    assert all(others == set(range(40)) - {at} for at, others in met.items())


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: label 1 has an invented insult or, for quality, no symbols."""
    rows = []
    for at in range(400):
        text = words(at, 40)
        rows.append((" ".join(text[:20] + ["blorfing"] * (at % 2) + text[20:]), at % 2))
    return spark.createDataFrame(rows, "text string, label int")


def test_toxicity_finds_disguised_insults(spark, labelled):
    model = toxicity_model(labelled)
    texts = ["w1 w2 blorfing w3", "w1 blorxfing w3", "w1 w2 w3 w4", "", None]
    score = [r.score for r in documents(spark, texts).orderBy("doc_id").select(toxicity(F.col("text"), model).alias("score")).collect()]
    assert min(score[:2]) > 0.7 > 0.3 > max(score[2:])
    assert toxicity_model(labelled.limit(0))["alphabet"] == ""


def test_quality_rules_separate_junk(spark, labelled):
    junk = labelled.withColumn("text", F.when(F.col("label") == 0, F.regexp_replace("text", " ", "%% ")).otherwise(F.col("text")))
    model = learn_rules(junk, trees=5)
    scored = junk.select("label", statistics(F.col("text")).alias("stats")).select("label", quality(F.col("stats"), model).alias("score"))
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("label")).count() == 0
