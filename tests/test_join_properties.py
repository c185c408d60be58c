"""Property tests: random small histories, the joins against record-at-a-time replays."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import record_replay as RJ
from compare import assert_same, spark_rows
from conftest import data_dir
from dimflow.functions.avro_binary import encode_framed
from dimflow.plans import enrichment as E
from dimflow.plans.topics import classify
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, load_registry

COLS = ["join_key", "_id", "ip", "m_label", "m_max", "m_val", "m_time", "unit",
        "d_desc", "optx_hostname", "device", "firmware"]
KEYS = ["A", "B", "C", "a"]
T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)

facts_st = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 400), st.sampled_from(KEYS), st.floats(allow_nan=False, width=32)),
    max_size=25,
)
dims_st = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 400), st.sampled_from(KEYS), st.one_of(st.none(), st.text("xyz", max_size=3))),
    max_size=12,
)


def _topics(spark, reg, facts, dims):
    rs, ds = reg.latest(READINGS_SUBJECT), reg.latest(DEVICES_SUBJECT)
    # made-up messages for the test; timestamps step in hours so histories cross days
    frows = [(p, i, T0 + dt.timedelta(hours=h), f"{k}:{i}", k, v) for i, (p, h, k, v) in enumerate(facts)]
    drows = [(p, 1000 + i, T0 + dt.timedelta(hours=h), k, d) for i, (p, h, k, d) in enumerate(dims)]
    r = spark.createDataFrame(
        frows, "partition int, offset long, timestamp timestamp, _id string, join_key string, m_val double"
    ).select(
        F.lit(None).cast("binary").alias("key"),
        encode_framed(rs, {"_id": F.col("_id"), "join_key": F.col("join_key"), "m_val": F.col("m_val")}).alias("value"),
        F.lit("readings").alias("topic"), "partition", "offset", "timestamp",
    )
    d = spark.createDataFrame(
        drows, "partition int, offset long, timestamp timestamp, k string, d string"
    ).select(
        F.encode("k", "UTF-8").alias("key"),
        F.when(F.col("d").isNotNull(), encode_framed(ds, {"join_key": F.col("k"), "d_desc": F.col("d")})).alias("value"),
        F.lit("devices").alias("topic"), "partition", "offset", "timestamp",
    )
    oracle_facts = [(ts, 1, p, o, {"_id": i, "join_key": k, "m_val": float(v)}) for p, o, ts, i, k, v in frows]
    oracle_dims = [(ts, 0, p, o, (k, None if d is None else {"join_key": k, "d_desc": d})) for p, o, ts, k, d in drows]
    return classify(reg, r, d), oracle_facts, oracle_dims


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(facts=facts_st, dims=dims_st)
def test_joins_equal_replays(spark, facts, dims):
    reg = load_registry(spark.read.parquet(f"{data_dir('sf0.001')}/schema_versions.parquet"))
    topics, of, od = _topics(spark, reg, facts, dims)
    for mode in ("left", "buffered"):
        expected, pending = RJ.replay(of, od, mode)
        got = spark_rows(E.enrich(topics, mode))
        assert_same(got, expected, COLS)
        if mode == "left":
            assert len(got) == len(facts)
        else:
            assert len(got) + E.pending_facts(topics).count() == len(facts)
