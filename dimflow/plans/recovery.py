"""Recover quarantined messages whose schema was missing, and correct the enriched history."""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import session
from dimflow.operators import decode
from dimflow.operators.asof import live_dimension, match_versions
from dimflow.operators.merge import default_merge
from dimflow.plans.topics import Topics, load_topics
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry

PLACE = ["partition", "offset"]


def under_first_version(rejected: DataFrame, registry: Registry, subject: str) -> DataFrame:
    """The ``rejected`` messages of unknown schema, framed as version 1 of ``subject``."""
    frame = struct.pack(">bi", 0, registry.by_version(subject, 1).schema_id)
    body = F.expr(f"substring(value, {len(frame) + 1})")
    return rejected.where(F.col("reason") == decode.UNKNOWN_SCHEMA).withColumn("value", F.concat(F.lit(frame), body))


def enriched_in_place(t: Topics, facts: DataFrame, changes: DataFrame) -> DataFrame:
    """The left join's rows, each with the partition and offset of its reading."""
    matched = match_versions(facts, changes, t.dim_fields, bounds=t.raw_readings)
    merge = default_merge(t.registry.latest_fields(READINGS_SUBJECT), t.registry.latest_fields(DEVICES_SUBJECT), "join_key")
    return matched.select(*PLACE, *merge(F.struct(*t.fact_fields), live_dimension(matched, "left")))


def recover_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the enriched history gains or corrects once messages of unknown schema can be read.

    Such messages are read as version 1 of their topic's subject and count at
    their original place.  A recovered reading is a new row; a recovered device
    message can only change rows of its own device, so only those are enriched
    again.  Below the shared folder the job writes the enriched table before and
    after, and the quarantine without what was recovered; messages that still
    cannot be used stay there with their new reason.
    """
    t = load_topics(spark, folder)
    quarantine = t.save_quarantine("before_recovery")
    of_readings = quarantine.where(F.col("topic") == "readings")
    of_devices = quarantine.where(F.col("topic") == "devices")
    readings = session.materialize(
        decode.classify_readings(under_first_version(of_readings, t.registry, READINGS_SUBJECT), t.registry), "read_again"
    )
    devices = session.materialize(
        decode.classify_device_changes(under_first_version(of_devices, t.registry, DEVICES_SUBJECT), t.registry), "devices_again"
    )
    verdicts = readings.select("topic", *PLACE, F.struct("reason").alias("again")).unionByName(
        devices.select("topic", *PLACE, F.struct("reason").alias("again"))
    )
    judged = quarantine.join(verdicts, ["topic", *PLACE], "left")
    left = judged.where(F.col("again").isNull() | F.col("again.reason").isNotNull())
    session.materialize(left.withColumn("reason", F.coalesce("again.reason", "reason")).drop("again"), "after_recovery_quarantine")

    facts, changes = t.facts(), session.materialize(t.changes(), "device_changes")
    before = session.materialize(enriched_in_place(t, facts, changes), "enriched_before_recovery")
    more_changes = decode.decoded_device_changes(devices, t.registry)
    touched = facts.join(more_changes.select(F.col("key").alias("join_key")).distinct(), "join_key", "left_semi")
    again = touched.select(*facts.columns).unionByName(decode.facts(readings, t.registry))
    after = enriched_in_place(t, again, changes.unionByName(more_changes))

    columns = [name for name in before.columns if name not in PLACE]
    old = before.select(*PLACE, F.struct(*columns).alias("old"))
    compared = after.join(old, PLACE, "left").where(~F.struct(*columns).eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "new").otherwise("corrected")
    corrections = session.materialize(compared.select(*PLACE, change.alias("change"), *columns), "corrections")
    kept = before.join(corrections, PLACE, "left_anti")
    session.materialize(kept.unionByName(corrections.drop("change")), "enriched_after_recovery")
    return corrections
