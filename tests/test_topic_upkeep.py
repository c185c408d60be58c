"""Migrated and synchronised topics, restated readings and rollouts against plain computations over the messages."""

import datetime as dt
from collections import Counter

import plain_avro
import pytest

from compare import as_multiset, spark_rows
from conftest import data_dir
from dimflow import session
from dimflow.operators.changelog import current_table
from dimflow.plans import device_state, enrichment, topic_upkeep
from dimflow.plans.topics import classify, load_topics
from dimflow.sources.registry import load_registry
from record_replay import DIM_ONLY, decode_topics, merge

FOLDERS = ["sf0.01", "odd"]


def _plain_topics(spark, folder):
    """Facts and device messages in arrival order, decoded record by record, with the bytes of each fact."""
    readings, devices, schemas = (
        spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("reading_messages", "device_changes", "schema_versions")
    )
    facts, dims = decode_topics(
        [(r.key, r.value, r.partition, r.offset, r.timestamp) for r in readings],
        [(r.key, r.value, r.partition, r.offset, r.timestamp) for r in devices], schemas,
    )
    raw = {(r.partition, r.offset): bytes(r.value) for r in readings if r.value is not None}
    return facts, sorted(dims, key=lambda dim: (dim[0], *dim[2:4])), raw


@pytest.mark.parametrize("name", FOLDERS)
def test_synchronised_devices_equal_the_latest_dump_rows(spark, name):
    folder = data_dir(name)
    wanted = {}
    for row in spark.read.parquet(f"{folder}/metric_dump.parquet").collect():
        if row._id is not None:
            rank = tuple((value is not None, value) for value in (row.m_time, row.d_desc, row.optx_hostname, row.device))
            wanted[row._id[:23]] = max(wanted.get(row._id[:23], rank), rank)
    messages = topic_upkeep.sync_devices_topic(spark, folder)
    assert messages.count() == messages.select("key").distinct().count() > 0
    t = load_topics(spark, folder)
    appended = topic_upkeep.append_to_topic(messages, t.raw_devices, session.new_run_dir(spark, "appended"))
    whole = t.raw_devices.unionByName(appended.select(*t.raw_devices.columns))
    current = current_table(classify(t.registry, t.raw_readings, whole).changes(), topic_upkeep.DESCRIPTION)
    table = {row.join_key: tuple((value is not None, value) for value in row[1:4]) for row in current.collect()}
    assert table == {key: rank[1:] for key, rank in wanted.items()}
    dump = spark.read.parquet(f"{folder}/metric_dump.parquet")
    assert topic_upkeep.device_changes_to(topic_upkeep.wanted_devices(dump), current, t.registry).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_restated_readings_meet_the_version_of_their_time(spark, name):
    folder = data_dir(name)
    facts, dims, raw = _plain_topics(spark, folder)
    versions, readings = {}, {}
    for arrived, _, _, _, (key, record) in dims:
        versions.setdefault(key, []).append((arrived, record))
    for arrived, _, partition, offset, record in facts:
        copy = readings.get(raw[partition, offset])
        readings[raw[partition, offset]] = (min(arrived, copy[0]) if copy else arrived, record)
    expected = []
    for arrived, record in readings.values():
        try:
            taken = dt.datetime.strptime(record["m_time"] or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            taken = arrived
        known = versions.get(record["join_key"], [])
        device = next((r for at, r in reversed(known) if at <= taken), known[0][1] if known else None)
        expected.append({"measured_at": taken, **merge(record, device)})
    found = enrichment.restate_readings(spark, folder)
    assert found.columns[:2] == ["measured_at", "join_key"] and set(DIM_ONLY) < set(found.columns)
    assert as_multiset(spark_rows(found), found.columns) == as_multiset(expected, found.columns)


@pytest.mark.parametrize("name", FOLDERS)
def test_rollout_counts_each_described_device_once_a_day(spark, name):
    folder = data_dir(name)
    _, dims, _ = _plain_topics(spark, folder)
    described = [arrived for arrived, _, _, _, (_, record) in dims if record is not None]
    firmwares = {record.get("firmware") for _, _, _, _, (_, record) in dims if record is not None}
    day, last, expected = min(described).date(), dims[-1][0].date(), {}
    while day <= last:
        state = {}
        for arrived, _, _, _, (key, record) in dims:
            if arrived.date() <= day:
                state[key] = record
        count = Counter(record.get("firmware") for record in state.values() if record is not None)
        expected |= {(day, firmware): count[firmware] for firmware in firmwares}
        day += dt.timedelta(days=1)
    rows = device_state.firmware_rollout(spark, folder).collect()
    assert len(rows) == len(expected) and {(row.day, row.firmware): row.devices for row in rows} == expected


def test_devices_are_published_only_where_they_differ(spark):
    registry = load_registry(spark.read.parquet(f"{data_dir('sf0.001')}/schema_versions.parquet"))
    shape = "join_key string, d_desc string, optx_hostname string, device string"
    wanted = spark.createDataFrame([("a", None, "h", "m"), ("b", "x", None, "m"), ("c", "new", "h", "m")], shape)
    current = spark.createDataFrame([("a", None, "h", "m"), ("b", "x", "h", "m"), ("gone", "x", "h", "m")], shape)
    rows = {bytes(row.key).decode(): row.value for row in topic_upkeep.device_changes_to(wanted, current, registry).collect()}
    assert set(rows) == {"b", "c", "gone"} and rows["gone"] is None and rows["b"][:5] == bytes([0]) + (201).to_bytes(4, "big")
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/schema_versions.parquet").where("id = 201").first().schema
    record = plain_avro.decode(bytes(rows["c"]), {201: plain_avro.parse_fields(schema)})[2]
    assert record == {"join_key": "c", "d_desc": "new", "optx_hostname": "h", "device": "m"}
