"""The codec of framed records against a plain-Python reader and writer of the same bytes."""

import math

import pyarrow.parquet as pq
import pytest

import plain_avro as R
from conftest import data_dir
from dimflow.functions.avro_binary import decode_framed, encode_framed, parse_schema
from dimflow.operators import decode as D
from dimflow.sources.registry import load_registry

FIELDS = "_id ip m_label m_max m_val m_time join_key unit".split()


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_readings_decode_like_reference(spark, folder_name):
    folder = data_dir(folder_name)
    reg = load_registry(spark.read.parquet(f"{folder}/schema_versions.parquet"))
    sv = pq.read_table(f"{folder}/schema_versions.parquet").to_pandas()
    schemas = {int(r.id): R.parse_fields(r.schema) for r in sv.itertuples() if r.subject == "readings-value"}
    got = {
        (r.partition, r.offset): r
        for r in D.classify_readings(spark.read.parquet(f"{folder}/reading_messages.parquet"), reg).collect()
    }
    pdf = pq.read_table(f"{folder}/reading_messages.parquet").to_pandas()
    assert len(got) == len(pdf.drop_duplicates(["partition", "offset"]))
    for m in pdf.itertuples():
        g = got[(m.partition, m.offset)]
        reason, sid, rec = R.decode(m.value, schemas)
        if reason is None and rec.get("join_key") is None:
            reason = "null_join_key"
        assert g.reason == reason, (m.partition, m.offset)
        if rec is not None:
            for f in FIELDS:
                assert _same(g[f], rec.get(f)), (f, g[f], rec.get(f))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_device_changes_decode_like_reference(spark, folder_name):
    folder = data_dir(folder_name)
    reg = load_registry(spark.read.parquet(f"{folder}/schema_versions.parquet"))
    sv = pq.read_table(f"{folder}/schema_versions.parquet").to_pandas()
    schemas = {int(r.id): R.parse_fields(r.schema) for r in sv.itertuples() if r.subject == "devices-value"}
    got = {
        (r.partition, r.offset): r
        for r in D.classify_device_changes(spark.read.parquet(f"{folder}/device_changes.parquet"), reg).collect()
    }
    for m in pq.read_table(f"{folder}/device_changes.parquet").to_pandas().itertuples():
        g = got[(m.partition, m.offset)]
        if m.key is None:
            assert g.reason == "null_key"
            continue
        assert g.key == m.key.decode("utf-8")
        if m.value is None:
            assert g.reason is None and g.tombstone
            continue
        reason, sid, rec = R.decode(m.value, schemas)
        assert g.reason == reason
        if rec is not None:
            for f in ["join_key", "d_desc", "optx_hostname", "device", "firmware"]:
                assert g[f] == rec.get(f)


SCHEMA = (
    '{"type":"record","name":"r","fields":[{"name":"s","type":["string","null"]},'
    '{"name":"d","type":["double","null"]},{"name":"t","type":["null","string"]}]}'
)


def test_encode_bytes_and_round_trip(spark):
    from pyspark.sql import functions as F

    schema = parse_schema("x-value", 1, 77, SCHEMA)
    fields = R.parse_fields(SCHEMA)
    # made-up records for the test: empty, long, non-ASCII text, special doubles
    records = [
        {"s": "", "d": 0.0, "t": None},
        {"s": "a" * 300, "d": -0.0, "t": "ünïcode ✓"},
        {"s": None, "d": float("inf"), "t": "x" * 20000},
        {"s": "x", "d": 5e-324, "t": ""},
        {"s": "y", "d": -1.7976931348623157e308, "t": None},
        {"s": "z", "d": None, "t": "q"},
        {"s": "n", "d": 123456.789, "t": "7"},
    ]
    df = spark.createDataFrame(records, "s string, d double, t string")
    out = df.select(
        "*", encode_framed(schema, {c: F.col(c) for c in ["s", "d", "t"]}).alias("value")
    ).collect()
    for row, rec in zip(out, records):
        assert bytes(row.value) == R.encode(77, fields, rec)
    back = decode_framed(
        spark.createDataFrame([(bytes(r.value),) for r in out], "value binary"), "value", [schema],
        list(schema.fields), prefix="__t",
    ).collect()
    for row, rec in zip(back, records):
        assert row["__t_ok"]
        for k, v in rec.items():
            assert _same(row[k], v) and (v != 0.0 or v is None or math.copysign(1, row[k]) == math.copysign(1, v))


def test_truncated_and_trailing_bytes_are_bad(spark):
    schema = parse_schema("x-value", 1, 77, SCHEMA)
    fields = R.parse_fields(SCHEMA)
    good = R.encode(77, fields, {"s": "hello", "d": 1.5, "t": "w"})
    # deliberately corrupted values, made up for the test
    cases = [good, good[:-1], good + b"\x00", good[:8], b"\x00\x00\x00\x00\x4d\x00\x0a\xff\xfe", b"\x01" + good[1:]]
    rows = decode_framed(
        spark.createDataFrame([(c,) for c in cases], "value binary"), "value", [schema], list(schema.fields),
        prefix="__t",
    ).collect()
    assert [r["__t_ok"] for r in rows] == [True, False, False, False, False, False]
    assert rows[-1]["schema_id"] is None


def test_numbers_at_and_beyond_their_limits(spark):
    text = '{"type":"record","name":"r","fields":[{"name":"i","type":"int"},{"name":"l","type":["null","long"]},{"name":"b","type":"boolean"}]}'
    schema = parse_schema("x-value", 1, -5, text)
    rows = [(2**31 - 1, -(2**63), True), (-(2**31), 2**63 - 1, False), (0, None, True), (None, 1, True)]
    df = spark.createDataFrame(rows, "i int, l long, b boolean")
    values = [r.value for r in df.select(encode_framed(schema, {c: df[c] for c in df.columns}).alias("value")).collect()]
    assert values[3] is None  # i can't be null
    frame = bytes(values[0][:5])
    # made-up bodies: a long of more than 64 bits, an int of more than 32, an endless varint, a bad boolean, no such branch
    values += [frame + x for x in (b"\0\2" + b"\xff" * 9 + b"\2\1", b"\x80\x80\x80\x80\x20\0\1", b"\xff" * 12, b"\0\0\2", b"\0\4\0")]
    back = decode_framed(
        spark.createDataFrame([(v,) for v in values], "value binary").coalesce(1), "value", [schema],
        list(schema.fields), keep_value=False,
    ).collect()
    assert [(r.i, r.l, r.b) for r in back[:3]] == rows[:3]
    assert [r["__avro_ok"] for r in back] == [True] * 3 + [False] * 6
    assert all(r.i is None and r.l is None and r.b is None for r in back[3:])
