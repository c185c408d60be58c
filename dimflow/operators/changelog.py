"""Fold a device changelog (keyed versions and tombstones) into tables.

Arrival order within a key is (timestamp, partition, offset).  The message
key names the device, exactly as written: keys that differ only in case or
blanks are different devices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.ordering import sequence_by_key

ARRIVAL = ["timestamp", "partition", "offset"]


def arrival_order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def current_table(changes: DataFrame, fields: list[str], as_of: Column | None = None) -> DataFrame:
    """The last message per key wins; a tombstone deletes the key.

    ``changes`` holds decoded device messages (key, tombstone, fields and the
    arrival columns).  With ``as_of`` only messages at or before it count.
    Columns: join_key (the message key), fields, updated_at.  An aggregation
    with a partial (map-side) step, so a hot key never gathers in one task.
    """
    src = changes if as_of is None else changes.where(F.col("timestamp") <= as_of)
    payload = F.struct("tombstone", *fields, F.col("timestamp").alias("updated_at"))
    last = src.groupBy("key").agg(F.max_by(payload, arrival_order()).alias("last"))
    return last.where(~F.col("last.tombstone")).select(
        F.col("key").alias("join_key"), *[F.col(f"last.{f}").alias(f) for f in fields], "last.updated_at"
    )


def history(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Each key's versions with validity intervals.

    Messages are numbered 1, 2, ... per key in arrival order (tombstones
    included); every non-tombstone message is valid from its timestamp to
    the next message's timestamp (open for the last).
    """
    seq = sequence_by_key(
        changes.select("key", *ARRIVAL, "tombstone", *fields),
        ["key"], ARRIVAL, "timestamp", lead_cols=("timestamp",), seq_name="version",
    )
    return seq.where(~F.col("tombstone")).select(
        F.col("key").alias("join_key"),
        F.col("version").cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"),
        F.col("next_timestamp").alias("valid_to"),
        *fields,
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Per key: messages, live versions, tombstones, first and last seen, deleted now."""
    return changes.groupBy(F.col("key").alias("join_key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("tombstone"), 1)).alias("live_versions"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max_by(F.col("tombstone"), arrival_order()).alias("deleted"),
    )


def compact(messages: DataFrame) -> DataFrame:
    """Log compaction: the highest-offset message of each (partition, key bytes).

    Null keys are dropped; tombstones and undecodable values are kept.
    """
    keep = F.struct("value", "offset", "timestamp")
    return (
        messages.where(F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(F.max_by(keep, F.col("offset")).alias("m"))
        .select("key", "m.value", "partition", "m.offset", "m.timestamp")
    )
