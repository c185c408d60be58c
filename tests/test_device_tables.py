"""Changelog folds against plain-Python folds of the same decoded messages."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import record_replay as RJ
from conftest import data_dir
from dimflow.plans import device_state, enrichment


def _changes(folder):
    rd = pq.read_table(f"{folder}/reading_messages.parquet").to_pandas()
    dv = pq.read_table(f"{folder}/device_changes.parquet").to_pandas()
    sv = list(pq.read_table(f"{folder}/schema_versions.parquet").to_pandas().itertuples())
    facts, dims = RJ.decode_topics(
        zip(rd.key, rd.value, rd.partition, rd.offset, rd.timestamp),
        zip(dv.key, dv.value, dv.partition, dv.offset, dv.timestamp), sv,
    )
    return facts, sorted(dims, key=lambda d: (d[0], d[2], d[3]))


def _utc(ts):
    return ts.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None)


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_current_and_as_of(spark, folder_name):
    folder = data_dir(folder_name)
    _, dims = _changes(folder)
    as_of = dt.datetime(2026, 2, 9)
    for cutoff, fn in [(None, device_state.current_devices), (as_of, device_state.dimension_as_of)]:
        latest = {}
        for ts, _, p, o, (key, rec) in dims:
            if cutoff is None or _utc(ts) <= cutoff:
                latest[key] = (rec, _utc(ts))
        expected = {k: v for k, v in latest.items() if v[0] is not None}
        got = {r.join_key: r for r in fn(spark, folder).collect()}
        assert set(got) == set(expected)
        for k, (rec, ts) in expected.items():
            assert got[k].d_desc == rec.get("d_desc") and got[k].firmware == rec.get("firmware")
            assert _naive(got[k].updated_at) == ts


def test_history_and_summary(spark):
    folder = data_dir("sf0.01")
    _, dims = _changes(folder)
    per_key = {}
    for ts, _, p, o, (key, rec) in dims:
        per_key.setdefault(key, []).append((_utc(ts), rec))
    hist = {(r.join_key, r.version): r for r in device_state.device_history(spark, folder).collect()}
    n_live = 0
    for key, msgs in per_key.items():
        for i, (ts, rec) in enumerate(msgs):
            if rec is None:
                assert (key, i + 1) not in hist
                continue
            n_live += 1
            h = hist[(key, i + 1)]
            assert _naive(h.valid_from) == ts and h.d_desc == rec.get("d_desc")
            nxt = msgs[i + 1][0] if i + 1 < len(msgs) else None
            assert (_naive(h.valid_to) if h.valid_to else None) == nxt
    assert len(hist) == n_live
    summary = {r.join_key: r for r in device_state.device_change_summary(spark, folder).collect()}
    for key, msgs in per_key.items():
        s = summary[key]
        assert s.messages == len(msgs)
        assert s.tombstones == sum(1 for _, r in msgs if r is None)
        assert s.deleted == (msgs[-1][1] is None)


def test_waiting_and_release(spark):
    folder = data_dir("sf0.01")
    facts, dims = _changes(folder)
    first_dim = {}
    for ts, _, p, o, (key, rec) in dims:
        first_dim.setdefault(key, _utc(ts))
    waits = {(r.partition, r.offset): r.wait_ms for r in enrichment.release_wait_times(spark, folder).collect()}
    expected = {}
    for ts, _, p, o, rec in facts:
        k = rec["join_key"]
        if k in first_dim and _utc(ts) < first_dim[k]:
            expected[(p, o)] = (first_dim[k] - _utc(ts)) // dt.timedelta(milliseconds=1)
    assert waits == expected
    backlog = {_naive(r.hour_start): r.waiting for r in enrichment.pending_backlog_hourly(spark, folder).collect()}
    for hour, waiting in backlog.items():
        end = hour + dt.timedelta(hours=1)
        n = sum(
            1 for ts, _, p, o, rec in facts
            if _utc(ts) < end and not (rec["join_key"] in first_dim and first_dim[rec["join_key"]] < end)
        )
        assert waiting == n, hour
