"""Reports with approximate or structural answers, checked by their stated tolerances."""

import math
import statistics

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from dimflow.plans import enrichment


def _union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for node, attr in pairs:
        if attr in by_attr:
            a, b = find(node), find(by_attr[attr])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_attr[attr] = node
    return {n: find(n) for n in nodes}


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    lo = max(0, math.floor(q * n - 0.01 * n) - 1)
    hi = min(n - 1, math.ceil(q * n + 0.01 * n))
    return values[lo] <= got <= values[hi]


def test_merged_schema_and_clashes(spark):
    from dimflow.functions.avro_binary import Field
    from dimflow.operators.merge import merged_fields

    rows = enrichment.merged_schema(spark, data_dir("sf0.01")).orderBy("position").collect()
    assert [r.name for r in rows] == [
        "join_key", "_id", "ip", "m_label", "m_max", "m_val", "m_time", "unit",
        "d_desc", "optx_hostname", "device", "firmware",
    ]
    assert rows[0].source == "fact" and rows[-1].source == "dimension" and rows[4].type == "double"
    with pytest.raises(ValueError):
        merged_fields([Field("join_key", "string"), Field("Name", "string")], [Field("name", "string")], "join_key")
    with pytest.raises(ValueError):
        merged_fields([Field("join_key", "string"), Field("v", "string")], [Field("v", "double")], "join_key")


def _dump(spark, folder, rows):
    """A dump of readings made up for the test: (device, metric, value) of a ceiling of 100."""
    rows = [(f"{key:<23}:{at:016x}", label, 100.0, value, at) for at, (key, label, value) in enumerate(rows)]
    spark.createDataFrame(rows, "_id string, m_label string, m_max double, m_val double, m_time long").write.parquet(
        f"{folder}/metric_dump.parquet"
    )
    return str(folder)
