"""Jobs over the whole fleet's history, compared with plain computations over the same tables."""

import math
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from dimflow.functions.keys import CALENDAR_SECONDS
from dimflow.operators import decode
from dimflow.plans import device_state, recovery, topic_upkeep
from dimflow.plans.topics import load_topics

FOLDERS = ["sf0.001", "odd"]
DESCRIPTION = ("d_desc", "optx_hostname", "device")


def dump_rows(folder):
    return pq.read_table(f"{folder}/metric_dump.parquet").to_pylist()


def in_calendar(row):
    return row["_id"] is not None and row["m_time"] is not None and CALENDAR_SECONDS[0] <= row["m_time"] <= CALENDAR_SECONDS[1]


def finite(value):
    return value is not None and math.isfinite(value)


@pytest.mark.parametrize("name", FOLDERS)
def test_derived_changelog_has_every_change_of_a_description(spark, name):
    folder = data_dir(name)
    described = defaultdict(dict)
    rank = lambda description: [(text is not None, text or "") for text in description]
    for row in filter(in_calendar, dump_rows(folder)):
        own, description = described[row["_id"][:23]], tuple(row[c] for c in DESCRIPTION)
        own[row["m_time"]] = max(own.get(row["m_time"], description), description, key=rank)
    expected = {}
    for key, own in described.items():
        last = ()
        for at in sorted(own):
            if own[at] != last:
                expected[key, at] = last = own[at]
    topic = topic_upkeep.derive_device_changelog(spark, folder)
    read = decode.classify_device_changes(topic.selectExpr("*", "0 AS partition", "0L AS offset"), load_topics(spark, folder).registry)
    rows = read.selectExpr("*", "unix_seconds(timestamp) AS at").collect()
    assert len(rows) == len(expected) and {r.schema_id for r in rows} == {201}
    assert {(r.key, r["at"]): tuple(r[c] for c in DESCRIPTION) for r in rows} == expected
    assert all(r.key == r.join_key and r.reason is None for r in rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_firmware_effects_equal_plain_means(spark, name):
    folder = data_dir(name)
    versions = device_state.device_history(spark, folder).selectExpr("join_key", "version", "firmware", "unix_micros(valid_from) / 1e6 AS a", "unix_micros(valid_to) / 1e6 AS b")
    runs = defaultdict(list)
    for r in sorted(versions.where("firmware IS NOT NULL").collect(), key=lambda r: (r.join_key, r.version)):
        own = runs[r.join_key]
        if own and own[-1]["last"] == r.version - 1 and own[-1]["firmware"] == r.firmware:
            own[-1].update(last=r.version, b=r.b)
        else:
            own.append({"firmware": r.firmware, "first": r.version, "last": r.version, "a": r.a, "b": r.b, "values": defaultdict(list)})
    for row in dump_rows(folder):
        if row["_id"] is not None and row["m_label"] is not None and row["m_time"] is not None and finite(row["m_val"]):
            for run in runs.get(row["_id"][:23], []):
                if run["a"] <= row["m_time"] and (run["b"] is None or row["m_time"] < run["b"]):
                    run["values"][row["m_label"]].append(row["m_val"])
    expected = defaultdict(list)
    for own in runs.values():
        for one, two in zip(own, own[1:]):
            if one["last"] + 1 == two["first"]:
                for label in one["values"].keys() & two["values"].keys():
                    means = [math.fsum(run["values"][label]) / len(run["values"][label]) for run in (one, two)]
                    expected[one["firmware"], two["firmware"], label].append(means)
    rows = device_state.firmware_change_effects(spark, folder).collect()
    assert {(r.from_firmware, r.to_firmware, r.m_label): r.changes for r in rows} == {k: len(v) for k, v in expected.items()}
    for r in rows:
        before, after = zip(*expected[r.from_firmware, r.to_firmware, r.m_label])
        assert r.before_avg == pytest.approx(math.fsum(before) / len(before)) and r.after_avg == pytest.approx(math.fsum(after) / len(after))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_corrections_turn_the_old_history_into_the_one_with_readable_messages(spark, name, tmp_path):
    folder = data_dir(name)
    pq.write_table(pq.read_table(f"{folder}/schema_versions.parquet"), tmp_path / "schema_versions.parquet")
    registry = load_topics(spark, folder).registry
    for table, subject in (("reading_messages", "readings-value"), ("device_changes", "devices-value")):
        rows = pq.read_table(f"{folder}/{table}.parquet")
        known = {v.schema_id for v in registry.versions(subject)}
        first = b"\0" + registry.by_version(subject, 1).schema_id.to_bytes(4, "big")
        unknown = lambda v: v is not None and len(v) >= 5 and v[0] == 0 and int.from_bytes(v[1:5], "big") not in known
        values = [first + v[5:] if unknown(v) else v for v in rows["value"].to_pylist()]
        at = rows.column_names.index("value")
        pq.write_table(rows.set_column(at, "value", pa.array(values, pa.binary())), tmp_path / f"{table}.parquet")

    def replay(path):
        t = load_topics(spark, str(path))
        return {(r.partition, r.offset): tuple(r)[2:] for r in recovery.enriched_in_place(t, t.facts(), t.changes()).collect()}

    before, after = replay(folder), replay(tmp_path)
    rows = recovery.recover_quarantined_messages(spark, folder).collect()
    expected = {at: row for at, row in after.items() if before.get(at) != row}
    assert {(r.partition, r.offset): tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected) > 0
    assert all((r.change == "new") == ((r.partition, r.offset) not in before) for r in rows)
    assert recovery.recover_quarantined_messages(spark, str(tmp_path)).count() == 0
