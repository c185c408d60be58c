"""The replayed joins against record-at-a-time replays, and their laws."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import record_replay as RJ
from compare import assert_same, spark_rows
from conftest import data_dir
from dimflow.plans import enrichment as E
from dimflow.plans.topics import classify
from dimflow.sources.registry import load_registry

COLS = ["join_key", "_id", "ip", "m_label", "m_max", "m_val", "m_time", "unit",
        "d_desc", "optx_hostname", "device", "firmware"]


def _oracle(folder, mode):
    rd = pq.read_table(f"{folder}/reading_messages.parquet").to_pandas()
    dv = pq.read_table(f"{folder}/device_changes.parquet").to_pandas()
    sv = list(pq.read_table(f"{folder}/schema_versions.parquet").to_pandas().itertuples())
    facts, dims = RJ.decode_topics(
        zip(rd.key, rd.value, rd.partition, rd.offset, rd.timestamp),
        zip(dv.key, dv.value, dv.partition, dv.offset, dv.timestamp), sv,
    )
    return RJ.replay(facts, dims, mode), len(facts)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["left", "buffered"])
def test_replay_equals_record_at_a_time(spark, folder_name, mode):
    folder = data_dir(folder_name)
    (expected, pending), n_facts = _oracle(folder, mode)
    fn = E.enrich_left_replay if mode == "left" else E.enrich_buffered_replay
    df = fn(spark, folder)
    assert df.columns == COLS
    got = spark_rows(df)
    assert_same(got, expected, COLS)
    if mode == "left":
        assert len(got) == n_facts
    else:
        assert len(got) + E.pending_readings(spark, folder).count() == n_facts


def test_join_mode_summary_laws(spark):
    rows = {r.mode: r for r in E.join_mode_summary(spark, data_dir("sf0.01")).collect()}
    for r in rows.values():
        assert r.described + r.undescribed + r.held == r.facts
    assert rows["left"].held == 0
    assert rows["buffered"].described >= rows["left"].described


def test_from_time_is_a_suffix_of_the_replay(spark):
    folder = data_dir("sf0.01")
    full = E.enrich_left_replay(spark, folder)
    start = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
    ids = E.load_topics(spark, folder).facts().where(F.col("timestamp") >= F.lit(start)).count()
    part = E.enrich_left_from_time(spark, folder, start)
    assert part.count() == ids
    early = E.enrich_left_from_time(spark, folder, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert_same(spark_rows(early), spark_rows(full), COLS)


def _hand_topics(spark, folder):
    """A tiny hand-made history: equal timestamps, tombstones, early facts, a device never described."""
    from dimflow.functions.avro_binary import encode_framed
    from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT

    reg = load_registry(spark.read.parquet(f"{folder}/schema_versions.parquet"))
    rs, ds = reg.latest(READINGS_SUBJECT), reg.latest(DEVICES_SUBJECT)
    t = lambda s: dt.datetime(2026, 2, 2, 0, 0, s, tzinfo=dt.timezone.utc)
    facts = [  # (partition, offset, ts, _id, join_key)
        (0, 0, t(1), "A:1", "A"),   # before any A message: held, released by A's first
        (0, 1, t(5), "A:2", "A"),   # same second as A v2 and v3: sees the later of them
        (1, 0, t(7), "A:3", "A"),   # after the tombstone: undescribed
        (1, 1, t(2), "B:1", "B"),   # B is never described
        (2, 0, t(9), "A:4", "A"),   # A is back
    ]
    dims = [  # (partition, offset, ts, key, desc or None for a tombstone)
        (3, 0, t(3), "A", "v1"),
        (3, 5, t(5), "A", "v3"),
        (2, 9, t(5), "A", "v2"),
        (3, 6, t(6), "A", None),
        (3, 7, t(8), "A", "v4"),
    ]
    r = spark.createDataFrame(
        [(None, None, "readings", p, o, ts, i, k) for p, o, ts, i, k in facts],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, _id string, join_key string",
    )
    r = r.select("key", encode_framed(rs, {"_id": F.col("_id"), "join_key": F.col("join_key")}).alias("value"),
                 "topic", "partition", "offset", "timestamp")
    d = spark.createDataFrame(
        [(k, desc, "devices", p, o, ts) for p, o, ts, k, desc in dims],
        "k string, desc string, topic string, partition int, offset long, timestamp timestamp",
    )
    d = d.select(
        F.encode("k", "UTF-8").alias("key"),
        F.when(F.col("desc").isNotNull(), encode_framed(ds, {"join_key": F.col("k"), "d_desc": F.col("desc")})).alias("value"),
        "topic", "partition", "offset", "timestamp",
    )
    return classify(reg, r, d)


def test_hand_worked_history(spark):
    topics = _hand_topics(spark, data_dir("sf0.001"))
    left = {r["_id"]: r["d_desc"] for r in E.enrich(topics, "left").collect()}
    assert left == {"A:1": None, "A:2": "v3", "A:3": None, "B:1": None, "A:4": "v4"}
    buffered = {r["_id"]: r["d_desc"] for r in E.enrich(topics, "buffered").collect()}
    assert buffered == {"A:1": "v1", "A:2": "v3", "A:3": None, "A:4": "v4"}


def test_custom_merge_hook_sees_the_left_join_versions(spark):
    folder = data_dir("sf0.01")
    custom = E.enrich_custom_merge(spark, folder)
    assert custom.columns == [
        "join_key", "_id", "m_label", "m_time", "m_val", "utilisation", "device", "hostname", "described",
    ]
    left = E.enrich_left_replay(spark, folder)
    assert custom.count() == left.count()
    summary = {r.mode: r for r in E.join_mode_summary(spark, folder).collect()}
    assert custom.where(F.col("described")).count() == summary["left"].described
    assert custom.where(~F.col("described") & (F.col("device") != "unknown")).count() == 0
