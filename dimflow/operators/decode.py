"""Decode the two topics into typed rows and classify unusable messages.

Readings are unkeyed messages whose value is a framed ``readings-value``
record; device changes are keyed by the device key and carry a framed
``devices-value`` record, or a null value as a tombstone.  Each message is
projected by name onto the subject's latest (highest) version: a field the
message's own version lacks is null, never its declared default.

The checks that make a message unusable, in the order in which the first
failing one is reported:

* ``null_key``        devices only: the message has no key
* ``null_value``      readings only (a null device value is a tombstone)
* ``bad_frame``       fewer than 5 bytes, or a first byte other than 0x00
* ``unknown_schema``  the id is not a version of the topic's subject
* ``bad_body``        the rest is not exactly one valid record of that version
* ``null_join_key``   readings only: the decoded ``join_key`` is null
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.avro_binary import decode_framed
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry

POSITION = ["partition", "offset", "timestamp"]

NULL_KEY = "null_key"
NULL_VALUE = "null_value"
BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
NULL_JOIN_KEY = "null_join_key"


def _frame_reason(prefix: str) -> Column:
    return (
        F.when(F.col("schema_id").isNull(), F.lit(BAD_FRAME))
        .when(~F.col(f"{prefix}_known"), F.lit(UNKNOWN_SCHEMA))
        .when(~F.col(f"{prefix}_ok"), F.lit(BAD_BODY))
    )


def classify_readings(messages: DataFrame, registry: Registry, raw: bool = True) -> DataFrame:
    """Every readings message with its decoded fields and its ``reason``.

    ``reason`` is null for a usable fact.  Columns: topic, partition, offset,
    timestamp, key, value, schema_id, the latest readings fields, reason.
    Without ``raw``, key and value are left out, and their bytes stay behind.
    """
    fields = registry.latest_fields(READINGS_SUBJECT)
    names = [f.name for f in fields]
    kept = ["key", "value"] if raw else []
    src = messages.select("topic", *POSITION, *kept[:1], "value", F.isnull("value").alias("__null"))
    dec = decode_framed(src, "value", registry.versions(READINGS_SUBJECT), fields, prefix="__r", keep_value=raw)
    reason = (
        F.when(F.col("__null"), F.lit(NULL_VALUE))
        .otherwise(_frame_reason("__r"))
    )
    reason = F.coalesce(reason, F.when(F.col("join_key").isNull(), F.lit(NULL_JOIN_KEY)))
    return dec.select(
        "topic", *POSITION, *kept,
        F.when(F.col("__r_ok"), F.col("schema_id")).alias("schema_id"),
        *names, reason.alias("reason"),
    )


def classify_device_changes(messages: DataFrame, registry: Registry, raw: bool = True) -> DataFrame:
    """Every devices message with its decoded fields, tombstone flag and ``reason``.

    Columns: topic, partition, offset, timestamp, key (UTF-8 text, exact),
    key_bytes, value, tombstone, schema_id, the latest devices fields, reason.
    Without ``raw``, value is left out.
    """
    fields = registry.latest_fields(DEVICES_SUBJECT)
    names = [f.name for f in fields]
    src = messages.select("topic", *POSITION, "key", "value", F.isnull("value").alias("__null"))
    dec = decode_framed(src, "value", registry.versions(DEVICES_SUBJECT), fields, prefix="__d", keep_value=raw)
    tombstone = F.col("__null")
    reason = (
        F.when(F.col("key").isNull(), F.lit(NULL_KEY))
        .when(tombstone, F.lit(None).cast("string"))
        .otherwise(_frame_reason("__d"))
    )
    return dec.select(
        "topic", *POSITION,
        F.col("key").cast("string").alias("key"),
        F.col("key").alias("key_bytes"),
        *(["value"] if raw else []),
        tombstone.alias("tombstone"),
        F.when(~tombstone & F.col("__d_ok"), F.col("schema_id")).alias("schema_id"),
        *[F.when(~tombstone, F.col(n)).alias(n) for n in names],
        reason.alias("reason"),
    )


def decoded_readings(classified: DataFrame, registry: Registry) -> DataFrame:
    """Decodable readings (null join keys included), in the decode_readings shape."""
    names = [f.name for f in registry.latest_fields(READINGS_SUBJECT)]
    ok = F.col("reason").isNull() | (F.col("reason") == NULL_JOIN_KEY)
    return classified.where(ok).select(*POSITION, "schema_id", *names)


def facts(classified: DataFrame, registry: Registry) -> DataFrame:
    """Usable facts: decodable readings with a non-null join key."""
    names = [f.name for f in registry.latest_fields(READINGS_SUBJECT)]
    return classified.where(F.col("reason").isNull()).select(*POSITION, "schema_id", *names)


def decoded_device_changes(classified: DataFrame, registry: Registry) -> DataFrame:
    """Usable device messages: keyed versions and tombstones."""
    names = [f.name for f in registry.latest_fields(DEVICES_SUBJECT)]
    return classified.where(F.col("reason").isNull()).select(
        *POSITION, "key", "tombstone", "schema_id", *names
    )


def rejected_readings(classified: DataFrame) -> DataFrame:
    """Unusable readings messages with their reason and their bytes."""
    return classified.where(F.col("reason").isNotNull()).select("topic", *POSITION, "reason", "key", "value")


def rejected_device_changes(classified: DataFrame) -> DataFrame:
    """Unusable devices messages with their reason and their bytes."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", *POSITION, "reason", F.col("key_bytes").alias("key"), "value"
    )


def quarantine(classified_readings: DataFrame, classified_devices: DataFrame) -> DataFrame:
    """Unusable messages of both topics with their reason and their bytes."""
    return rejected_readings(classified_readings).unionByName(rejected_device_changes(classified_devices))
