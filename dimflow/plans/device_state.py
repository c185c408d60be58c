"""The device table and its history, folded from the devices changelog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow import session
from dimflow.functions.keys import prefix_key
from dimflow.operators.changelog import change_summary, current_table, history
from dimflow.operators.ordering import sequence_by_key
from dimflow.plans.topics import load_topics
from dimflow.sources import tables

DEFAULT_AS_OF = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)


def current_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Current device table: latest message per key, tombstoned keys removed."""
    t = load_topics(spark, folder)
    return current_table(t.changes(), _device_fields(t))


def _device_fields(t) -> list[str]:
    return [f for f in t.dim_fields if f != "join_key"]


def dimension_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The device table as it stood at ``as_of``."""
    t = load_topics(spark, folder)
    return current_table(t.changes(), _device_fields(t), as_of=F.lit(as_of))


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's versions with validity intervals."""
    t = load_topics(spark, folder)
    return history(t.changes(), _device_fields(t))


def firmware_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices run each firmware at the end of each day.

    A version adds one device from the day it starts and takes it away on the
    day it ends.  These changes are added up by day, then over the days of each
    firmware; what is not stated counts as a firmware of its own.
    """
    t = load_topics(spark, folder)
    changes = session.materialize(t.changes(), "device_changes")
    versions = session.materialize(history(changes, ["firmware"]), "device_history")
    begun, ended = F.to_date("valid_from"), F.to_date("valid_to")
    moves = versions.select("firmware", F.explode(F.array(
        F.struct(begun.alias("day"), F.lit(1).alias("devices")), F.struct(ended.alias("day"), F.lit(-1).alias("devices")),
    )).alias("move")).select("firmware", "move.*").where(F.col("day").isNotNull())
    first = versions.select(F.min(begun)).scalar()
    last = changes.select(F.to_date(F.max("timestamp"))).scalar()
    grid = versions.select("firmware").distinct().select(
        "firmware", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("devices")
    )
    per_day = grid.unionByName(moves).groupBy("firmware", "day").agg(F.sum("devices").alias("change"))
    so_far = Window.partitionBy("firmware").orderBy("day")
    return per_day.select("day", "firmware", F.sum("change").over(so_far).alias("devices"))


def firmware_runs(versions: DataFrame) -> DataFrame:
    """Spans in which a device kept one firmware: ``(join_key, run, firmware, adjoins, starts, ends)``.

    ``versions`` is a device history, read several times.  Runs are numbered per
    device; ``adjoins`` tells that no version lies between a run and the one
    before.  ``starts`` and ``ends`` are whole epoch seconds, the latter not
    included, and null for a run that goes on.  Each run is found from the last
    version of the one before, so no device's history is needed in one task.
    """
    order = ["valid_from", "version"]
    known = versions.where(F.col("firmware").isNotNull())
    seq = sequence_by_key(known, ["join_key"], order, "valid_from", lead_cols=("version", "firmware", "valid_from"), seq_name="place")
    follows = F.col("next_version") == F.col("version") + 1
    lasts = seq.where(~F.coalesce(follows & (F.col("next_firmware") == F.col("firmware")), F.lit(False)))
    lasts = lasts.select("join_key", *order, "valid_to", F.struct(
        F.col("next_firmware").alias("firmware"), follows.alias("adjoins"), F.col("next_valid_from").alias("valid_from")
    ).alias("then"))
    lasts = session.materialize(lasts, "last_versions")
    lasts = sequence_by_key(lasts, ["join_key"], order, "valid_from", seq_name="run")
    first = F.min_by(F.struct("firmware", F.lit(False).alias("adjoins"), "valid_from"), F.struct(*order))
    begun = known.groupBy("join_key").agg(first.alias("then")).withColumn("run", F.lit(1).cast("long"))
    begun = begun.unionByName(lasts.select("join_key", "then", (F.col("run") + 1).alias("run")))
    second = lambda at: F.ceil(F.unix_micros(at) / 1_000_000)
    return begun.join(lasts.select("join_key", "run", "valid_to"), ["join_key", "run"]).select(
        "join_key", "run", "then.firmware", "then.adjoins",
        second(F.col("then.valid_from")).alias("starts"), second(F.col("valid_to")).alias("ends"),
    )


def firmware_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Mean readings of devices before and after a firmware change, per old and new version and metric.

    Readings meet runs by device and day.  Days beyond the first and last start of a
    run count as those, so an open run is spread over the changelog's days only.
    """
    t = load_topics(spark, folder)
    versions = session.materialize(history(t.changes(), ["firmware"]), "device_history")
    runs = session.materialize(firmware_runs(versions), "firmware_runs")
    first, last = runs.agg(F.min("starts"), F.max("starts")).first()
    day = lambda at: F.floor(F.least(F.greatest(at, F.lit(first)), F.lit(last)) / 86_400)
    until = day(F.coalesce("ends", F.lit(last)))
    spread = runs.withColumn("day", F.explode(F.sequence(day(F.col("starts")), until))).hint("merge")
    value = F.col("m_val")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    readings = tables.read_spread(spark, folder, tables.METRIC_DUMP).where(F.col("m_label").isNotNull() & F.col("m_time").isNotNull() & finite)
    readings = readings.select(prefix_key(F.col("_id")).alias("join_key"), "m_label", "m_time", "m_val", day(F.col("m_time")).alias("day"))
    within = (F.col("m_time") >= F.col("starts")) & (F.col("ends").isNull() | (F.col("m_time") < F.col("ends")))
    means = readings.join(spread, ["join_key", "day"]).where(within)
    means = means.groupBy("join_key", "run", "firmware", "adjoins", "m_label").agg(F.avg("m_val").alias("mean"))
    means = session.materialize(means, "means_by_run")
    before = means.select(
        "join_key", "m_label", (F.col("run") + 1).alias("run"), F.col("firmware").alias("from_firmware"), F.col("mean").alias("before")
    )
    changes = means.where("adjoins").join(before, ["join_key", "m_label", "run"])
    return changes.groupBy("from_firmware", F.col("firmware").alias("to_firmware"), "m_label").agg(
        F.count(F.lit(1)).alias("changes"), F.avg("before").alias("before_avg"), F.avg("mean").alias("after_avg")
    )


def device_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: messages, live versions, tombstones, first/last seen, deleted now."""
    return change_summary(load_topics(spark, folder).changes())


def orphan_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices currently described that never sent a reading."""
    t = load_topics(spark, folder)
    cur = current_table(t.changes(), _device_fields(t))
    fact_keys = t.facts().select("join_key").distinct()
    return cur.join(fact_keys, "join_key", "left_anti").select("join_key", "device", "updated_at")


def late_description_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: first reading and first description arrival, flagging late descriptions."""
    t = load_topics(spark, folder)
    f = t.facts().groupBy("join_key").agg(
        F.count(F.lit(1)).alias("facts"), F.min("timestamp").alias("first_fact_at")
    )
    d = t.changes().groupBy(F.col("key").alias("join_key")).agg(
        F.min("timestamp").alias("first_dimension_at")
    )
    j = f.join(d, "join_key", "full")
    return j.select(
        "join_key",
        F.coalesce(F.col("facts"), F.lit(0)).cast("long").alias("facts"),
        "first_fact_at", "first_dimension_at",
        (F.col("first_fact_at") < F.col("first_dimension_at")).alias("described_late"),
    )


def device_reading_gaps(spark: SparkSession, folder: str, min_gap_seconds: int = 900) -> DataFrame:
    """Silences in each device's readings: consecutive reading times further apart than a threshold.

    Reading times are the decoded ``m_time`` of the device's facts (distinct
    times, in order); a device that goes quiet for longer than
    ``min_gap_seconds`` shows one row per silence.  Ordering is per
    (device, day) with the skew-safe helper, so a hot device is not one task.
    """
    from dimflow.functions.keys import parse_reading_time
    from dimflow.operators.ordering import sequence_by_key

    facts = load_topics(spark, folder).facts()
    times = (
        facts.select("join_key", parse_reading_time(F.col("m_time")).alias("taken"))
        .where(F.col("taken").isNotNull())
        .distinct()
    )
    seq = sequence_by_key(times, ["join_key"], ["taken"], "taken", lead_cols=("taken",))
    gap = F.unix_seconds("next_taken") - F.unix_seconds("taken")
    return seq.where(gap > min_gap_seconds).select(
        "join_key",
        F.col("taken").alias("gap_start"),
        F.col("next_taken").alias("gap_end"),
        gap.alias("gap_seconds"),
    )
