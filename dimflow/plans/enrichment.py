"""Replay the recorded topics through the enrichment joins, and report on them.

``left``      every fact is emitted once, with the device version current
              when it arrived, or with null device columns.
``buffered``  a fact whose device has never been described waits; the
              device's first message releases every waiting fact merged with
              that message; later facts meet the current version.  Facts of
              devices never described stay pending.

Both read the same plan (see ``dimflow.operators.asof``) and differ only in
which facts are emitted and which version they are merged with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow import session
from dimflow.functions.keys import parse_reading_time
from dimflow.operators import decode
from dimflow.operators.asof import emitted, live_dimension, match_versions
from dimflow.operators.merge import MergeFn, default_merge, merged_fields
from dimflow.plans.topics import Topics, load_topics
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry
from dimflow.sources import tables

JOIN_KEY = "join_key"
DEFAULT_START = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)


def matched_facts(t: Topics, start: Column | None = None) -> DataFrame:
    """Every fact (arrived at or after ``start``) with the version it meets."""
    return match_versions(t.facts(start), t.changes(), t.dim_fields, bounds=t.raw_readings, key_col=JOIN_KEY)


def enrich(t: Topics, mode: str, merge: MergeFn | None = None, start: Column | None = None) -> DataFrame:
    """Enriched rows of one join mode, merged by ``merge`` (the standard merge by default)."""
    return merge_matched(t, matched_facts(t, start), mode, merge)


def merge_matched(t: Topics, matched: DataFrame, mode: str, merge: MergeFn | None = None) -> DataFrame:
    """What a join mode emits of facts that have been matched with device versions."""
    if merge is None:
        merge = default_merge(
            t.registry.latest_fields(READINGS_SUBJECT), t.registry.latest_fields(DEVICES_SUBJECT), JOIN_KEY
        )
    rows = emitted(matched, mode)
    return rows.select(*merge(F.struct(*t.fact_fields), live_dimension(rows, mode)))


def enrich_left_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Stream-table left join, replayed over the recorded topics; unusable messages are written to a quarantine."""
    t = load_topics(spark, folder)
    t.save_quarantine("enrich_left")
    return enrich(t, "left")


def enrich_buffered_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Buffered join, replayed over the recorded topics; unusable messages are written to a quarantine."""
    t = load_topics(spark, folder)
    t.save_quarantine("enrich_buffered")
    return enrich(t, "buffered")


def first_offsets(messages: DataFrame, start: Column) -> DataFrame:
    """Per topic and partition, the offset of the first message that arrived at or after ``start``."""
    return messages.where(F.col("timestamp") >= start).groupBy("topic", "partition").agg(F.min("offset").alias("offset"))


def enrich_left_from_time(spark: SparkSession, folder: str, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Backfill: left-join only facts that arrived at or after ``start``.

    Device state still comes from the whole changelog, earlier messages
    included.  The run has a folder of its own, so what earlier runs wrote stays
    as it is: ``output``, and ``offsets``, from which a live job would start
    reading to write the same rows.
    """
    t = load_topics(spark, folder)
    out_dir = session.new_run_dir(spark, "backfill")
    first_offsets(t.raw_readings, F.lit(start)).write.parquet(f"{out_dir}/offsets")
    rows = enrich(t, "left", start=F.lit(start))
    rows.write.parquet(f"{out_dir}/output")
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/output")


def restate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading once, with its device as described when the reading was taken, not when it arrived.

    Copies of a message are one reading.  It was taken at its ``m_time``, or
    if that is no time, when its first copy arrived.  Before a device's first
    description, that one counts.  Messages are made distinct before they are
    decoded, and matched like arrivals, with the time of measurement moved into
    the span of the changelog, beyond which nothing changes.
    """
    t = load_topics(spark, folder)
    t.save_quarantine("restate_readings")
    copies = t.raw_readings.where(F.col("value").isNotNull()).groupBy("value")
    distinct = copies.agg(*[F.min(name).alias(name) for name in ("topic", "partition", "offset", "timestamp")])
    facts = decode.facts(decode.classify_readings(distinct, t.registry, raw=False), t.registry)
    measured = F.coalesce(parse_reading_time(F.col("m_time")), "timestamp")
    changelog = t.raw_devices.select(
        F.explode(F.array(F.min("timestamp") - F.expr("INTERVAL 1 SECOND"), F.max("timestamp"))).alias("timestamp")
    )
    first, last = changelog.agg(F.min("timestamp"), F.max("timestamp")).first()
    within = F.least(F.greatest("measured_at", F.lit(first)), F.lit(last))
    facts = facts.withColumn("measured_at", measured).withColumn("timestamp", within)
    matched = match_versions(facts, t.changes(), t.dim_fields, bounds=changelog, key_col=JOIN_KEY)
    merge = default_merge(
        t.registry.latest_fields(READINGS_SUBJECT), t.registry.latest_fields(DEVICES_SUBJECT), JOIN_KEY
    )
    return matched.select("measured_at", *merge(F.struct(*t.fact_fields), live_dimension(matched, "buffered")))


def enrich_custom_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Left join with a caller-supplied merge: here a compact utilisation view.

    The hook receives the fact and the device version (null when there is
    none) as structs and returns the output columns.
    """

    def utilisation(fact: Column, dim: Column) -> list[Column]:
        return [
            fact["join_key"].alias("join_key"),
            fact["_id"].alias("_id"),
            fact["m_label"].alias("m_label"),
            fact["m_time"].alias("m_time"),
            fact["m_val"].alias("m_val"),
            F.when(fact["m_max"] > 0, fact["m_val"] / fact["m_max"]).alias("utilisation"),
            F.coalesce(dim["device"], F.lit("unknown")).alias("device"),
            F.lower(F.trim(dim["optx_hostname"])).alias("hostname"),
            dim.isNotNull().alias("described"),
        ]

    return enrich(load_topics(spark, folder), "left", merge=utilisation)


def merged_schema_rows(spark: SparkSession, registry: Registry) -> DataFrame:
    fields = merged_fields(
        registry.latest_fields(READINGS_SUBJECT), registry.latest_fields(DEVICES_SUBJECT), JOIN_KEY
    )
    return spark.createDataFrame(
        [(m.position, m.name, m.type, m.source) for m in fields],
        "position int, name string, type string, source string",
    )


def merged_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the enriched record, derived from the latest registered schemas."""
    from dimflow.sources.registry import load_registry

    return merged_schema_rows(spark, load_registry(tables.read_table(spark, folder, tables.SCHEMA_VERSIONS)))


# ---------------------------------------------------------------- reports

def pending_facts(t: Topics) -> DataFrame:
    """Facts whose key has no device message at all (tombstones count)."""
    keys = t.changes().select(F.col("key").alias(JOIN_KEY)).distinct()
    return t.facts().join(keys, JOIN_KEY, "left_anti")


def pending_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the buffered join still holds once both topics are drained."""
    p = pending_facts(load_topics(spark, folder))
    return p.select(
        "partition", "offset", F.col("timestamp").alias("arrived_at"),
        JOIN_KEY, "_id", "ip", "m_label", "m_max", "m_val", "m_time", "unit",
    )


def pending_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per never-described key: how many readings wait, and since when."""
    p = pending_facts(load_topics(spark, folder))
    return p.groupBy(JOIN_KEY).agg(
        F.count(F.lit(1)).alias("waiting"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


def _first_dimension(t: Topics) -> DataFrame:
    return t.changes().groupBy(F.col("key").alias(JOIN_KEY)).agg(
        F.min("timestamp").alias("first_dimension_at")
    )


def release_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long the buffered join held readings that arrived before their device's first message."""
    t = load_topics(spark, folder)
    j = t.facts().join(_first_dimension(t), JOIN_KEY, "inner").where(
        F.col("timestamp") < F.col("first_dimension_at")
    )
    return j.select(
        "partition", "offset", JOIN_KEY,
        F.col("timestamp").alias("arrived_at"),
        F.col("first_dimension_at").alias("released_at"),
        (F.unix_millis("first_dimension_at") - F.unix_millis("timestamp")).alias("wait_ms"),
    )


def _hour(c: str) -> Column:
    return F.date_trunc("hour", F.col(c))


def pending_backlog_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Readings held by the buffered join at the end of every UTC hour.

    A fact waits at the end of hour ``h`` when it arrived in ``h`` or before
    and its key's first device message came after ``h``.  Arrivals add one
    at their hour, releases remove one at theirs, and a running sum over the
    (few) hours of the span gives the backlog.
    """
    t = load_topics(spark, folder)
    f = t.facts().join(_first_dimension(t), JOIN_KEY, "left")
    arrived, described = _hour("timestamp"), _hour("first_dimension_at")
    released = F.when(described.isNotNull(), F.greatest(described, arrived))
    moves = f.groupBy(arrived.alias("arrived"), released.alias("released")).agg(F.count(F.lit(1)).alias("facts"))
    moves = session.materialize(moves, "hourly_moves")
    arrivals = moves.groupBy(F.col("arrived").alias("hour_start")).agg(F.sum("facts").alias("plus"))
    releases = moves.where("released IS NOT NULL").groupBy(F.col("released").alias("hour_start")).agg(F.sum("facts").alias("minus"))
    span = t.raw_readings.select("timestamp").unionByName(t.raw_devices.select("timestamp")).agg(
        F.min(_hour("timestamp")).alias("lo"), F.max(_hour("timestamp")).alias("hi")
    )
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    deltas = hours.join(arrivals, "hour_start", "left").join(releases, "hour_start", "left")
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(
        "hour_start",
        F.sum(F.coalesce(F.col("plus"), F.lit(0)) - F.coalesce(F.col("minus"), F.lit(0)))
        .over(running)
        .cast("long")
        .alias("waiting"),
    )


def join_mode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per join mode: facts, emitted with a description, emitted without, held."""
    t = load_topics(spark, folder)
    m = matched_facts(t)
    dim = F.col("dim")
    live = dim.isNotNull() & ~dim["tombstone"]
    stats = m.agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(live & ~F.col("early"), 1)).alias("left_described"),
        F.count(F.when(live, 1)).alias("buffered_described"),
        F.count(F.when(~F.col("has_dim"), 1)).alias("held"),
    )
    left = stats.select(
        F.lit("left").alias("mode"), "facts",
        F.col("left_described").alias("described"),
        (F.col("facts") - F.col("left_described")).alias("undescribed"),
        F.lit(0).cast("long").alias("held"),
    )
    buffered = stats.select(
        F.lit("buffered").alias("mode"), "facts",
        F.col("buffered_described").alias("described"),
        (F.col("facts") - F.col("buffered_described") - F.col("held")).alias("undescribed"),
        "held",
    )
    return left.unionByName(buffered)


def match_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of arrival: share of readings the left join enriched."""
    m = matched_facts(load_topics(spark, folder))
    dim = F.col("dim")
    live = dim.isNotNull() & ~dim["tombstone"] & ~F.col("early")
    agg = m.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("facts"), F.count(F.when(live, 1)).alias("matched")
    )
    return agg.withColumn("match_rate", F.col("matched").cast("double") / F.col("facts"))


def hourly_model_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly readings per device model and metric label over the left-enriched replay."""
    rows = enrich(load_topics(spark, folder), "left")
    hour = F.date_trunc("hour", parse_reading_time(F.col("m_time")))
    return (
        rows.withColumn("hour_start", hour)
        .where(F.col("hour_start").isNotNull())
        .groupBy("hour_start", "device", "m_label")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("m_val").alias("with_value"),
            F.avg("m_val").alias("avg_val"),
            F.max("m_val").alias("max_val"),
        )
    )
