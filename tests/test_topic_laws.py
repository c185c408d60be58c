"""Topic reports against plain-Python computations over the decoded messages."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import plain_avro as R
import record_replay as RJ
from conftest import data_dir
from dimflow.plans import device_state, prepare


def _utc(ts):
    return ts.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None)


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v is not None and v.tzinfo else v


def _decoded(folder):
    rd = pq.read_table(f"{folder}/reading_messages.parquet").to_pandas()
    dv = pq.read_table(f"{folder}/device_changes.parquet").to_pandas()
    sv = list(pq.read_table(f"{folder}/schema_versions.parquet").to_pandas().itertuples())
    facts, dims = RJ.decode_topics(
        zip(rd.key, rd.value, rd.partition, rd.offset, rd.timestamp),
        zip(dv.key, dv.value, dv.partition, dv.offset, dv.timestamp), sv,
    )
    return rd, dv, sv, facts, dims


def test_published_messages_decode_to_the_prepared_tables(spark):
    folder = data_dir("sf0.01")
    sv = list(pq.read_table(f"{folder}/schema_versions.parquet").to_pandas().itertuples())
    rs = {int(r.id): R.parse_fields(r.schema) for r in sv if r.subject == "readings-value"}
    ds = {int(r.id): R.parse_fields(r.schema) for r in sv if r.subject == "devices-value"}
    msgs = prepare.publish_tables(spark, folder).collect()
    dump = pq.read_table(f"{folder}/metric_dump.parquet").to_pandas()
    facts = [m for m in msgs if m.topic == "readings"]
    devices = [m for m in msgs if m.topic == "devices"]
    assert len(facts) == len(dump)
    assert len(devices) == dump["_id"].dropna().str[:23].nunique()
    for m in devices:
        reason, sid, rec = R.decode(bytes(m.value), ds)
        assert reason is None and sid == 201 and rec["join_key"] == bytes(m.key).decode("utf-8")
    for m in facts:
        reason, sid, rec = R.decode(bytes(m.value), rs)
        assert reason is None and sid == 101 and m.key is None


def test_device_reading_gaps(spark):
    folder = data_dir("sf0.01")
    _, _, _, facts, _ = _decoded(folder)
    times = defaultdict(set)
    for ts, _, p, o, rec in facts:
        try:
            times[rec["join_key"]].add(dt.datetime.strptime(rec["m_time"], "%Y-%m-%d %H:%M:%S"))
        except (TypeError, ValueError):
            continue
    expected = set()
    for k, ts in times.items():
        ordered = sorted(ts)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).total_seconds() > 900:
                expected.add((k, a, b, int((b - a).total_seconds())))
    got = {
        (r.join_key, _naive(r.gap_start), _naive(r.gap_end), r.gap_seconds)
        for r in device_state.device_reading_gaps(spark, folder).collect()
    }
    assert got == expected
