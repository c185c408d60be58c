"""Strict mode stops the streaming join on a device message without a key and on a reading without a join key."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import data_dir
from dimflow.functions.avro_binary import encode_framed
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, load_registry
from dimflow.streaming import enrich_stream

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def _messages(spark, folder, key, join_key):
    registry = load_registry(spark.read.parquet(f"{data_dir('sf0.001')}/schema_versions.parquet"))
    # one device message and one reading, made up for the test, keyed or not
    arrived = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = [(key, "devices", 0, 0, arrived, "dev-1"), (None, "readings", 0, 0, arrived, join_key)]
    df = spark.createDataFrame(rows, "k string, topic string, partition int, offset long, timestamp timestamp, join_key string")
    fields = {"join_key": F.col("join_key")}
    device, reading = (encode_framed(registry.latest(subject), fields) for subject in (DEVICES_SUBJECT, READINGS_SUBJECT))
    df.select(
        F.encode("k", "UTF-8").alias("key"), F.when(F.col("topic") == "devices", device).otherwise(reading).alias("value"),
        "topic", "partition", "offset", "timestamp",
    ).write.parquet(folder)
    return registry, spark.readStream.schema(ENVELOPE).parquet(folder)


@pytest.mark.parametrize(("key", "join_key"), [(None, "dev-1"), ("dev-1", None), ("dev-1", "dev-1")])
def test_strict_fails_only_on_a_missing_key(spark, tmp_path, key, join_key):
    registry, stream = _messages(spark, str(tmp_path / "in"), key, join_key)
    joined, bad = enrich_stream.start_enrichment(spark, stream, registry, "left", str(tmp_path / "out"), strict=True)
    if key and join_key:
        joined.awaitTermination()
        assert joined.exception() is None
    else:
        with pytest.raises(StreamingQueryException):
            joined.awaitTermination()
    bad.stop()
