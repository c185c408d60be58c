"""Keep recorded topics in order: bring them to one schema version, and the devices topic in line with a new dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import session
from dimflow.functions.avro_binary import encode_framed
from dimflow.functions.keys import CALENDAR_SECONDS, prefix_key
from dimflow.operators import decode
from dimflow.operators.changelog import current_table
from dimflow.operators.ordering import with_previous
from dimflow.plans.prepare import AVRO, as_topic
from dimflow.plans.topics import load_topics
from dimflow.sources import tables
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry, load_registry

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]
DESCRIPTION = ["d_desc", "optx_hostname", "device"]


def under_latest_schema(classified: DataFrame, registry: Registry, subject: str) -> DataFrame:
    """Decoded messages in the topic's shape, those of older versions written anew.

    Fields are carried over by name, and one that the older version lacks is
    null.  Current messages and tombstones keep their bytes.
    """
    latest = registry.latest(subject)
    anew = encode_framed(latest, {field.name: F.col(field.name) for field in latest.fields})
    older = F.col("reason").isNull() & (F.col("schema_id") != latest.schema_id)
    if "key_bytes" in classified.columns:
        classified = classified.withColumn("key", F.col("key_bytes"))
    return classified.withColumn("value", F.when(older, anew).otherwise(F.col("value"))).select(*ENVELOPE, "reason")


def migrate_topic_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite both topics under their latest schema versions.

    Messages are decoded once: usable and unusable ones are written to
    neighbouring folders, the latter with their reason and original bytes.
    """
    t = load_topics(spark, folder)
    # a reading without a join key is of no use to the joins, but it can be migrated
    readable = F.when(F.col("reason") != decode.NULL_JOIN_KEY, F.col("reason"))
    readings = under_latest_schema(t.readings.withColumn("reason", readable), t.registry, READINGS_SUBJECT)
    both = readings.unionByName(under_latest_schema(t.devices, t.registry, DEVICES_SUBJECT))
    path = session.new_run_dir(spark, "migrated_topics")
    marked = both.withColumn("usable", F.col("reason").isNull())
    marked.write.partitionBy("usable", "topic").parquet(path)
    written = spark.read.schema(marked.schema).parquet(path)
    return written.where("usable").select(*ENVELOPE)


def wanted_devices(dump: DataFrame) -> DataFrame:
    """Each device as its latest dump row describes it; of equally late rows, the greatest description counts."""
    rows = dump.select(prefix_key(F.col("_id")).alias("join_key"), "m_time", *DESCRIPTION).where(F.col("join_key").isNotNull())
    latest = rows.groupBy("join_key").agg(F.max(F.struct("m_time", *DESCRIPTION)).alias("row"))
    return latest.select("join_key", *[f"row.{name}" for name in DESCRIPTION])


def device_changes_to(wanted: DataFrame, current: DataFrame, registry: Registry) -> DataFrame:
    """The messages (topic, key, value) that turn the ``current`` device table into the ``wanted`` one."""
    new, old = (
        side.select("join_key", F.struct(*DESCRIPTION).alias(name)) for side, name in ((wanted, "new"), (current, "old"))
    )
    differ = new.join(old, "join_key", "full").where(~F.col("new").eqNullSafe(F.col("old")))
    fields = {"join_key": F.col("join_key"), **{name: F.col(f"new.{name}") for name in DESCRIPTION}}
    return differ.select(
        F.lit("devices").alias("topic"),
        F.encode("join_key", "UTF-8").alias("key"),
        F.when(F.col("new").isNotNull(), encode_framed(registry.by_version(DEVICES_SUBJECT, 1), fields)).alias("value"),
    )


def append_to_topic(messages: DataFrame, topic: DataFrame, path: str) -> DataFrame:
    """Write ``messages`` as further files of ``topic``, after its last offset and time, and read them back."""
    last = topic.agg(F.max("offset").alias("offset"), F.max("timestamp").alias("timestamp")).first()
    partitions = topic.agg(F.max("partition")).first()[0]
    appended = as_topic(messages, 1 + (partitions or 0), None)
    appended = appended.withColumn("offset", F.col("offset") + (0 if last.offset is None else last.offset + 1))
    later = F.greatest(F.current_timestamp(), F.lit(last.timestamp) + F.expr("INTERVAL 1 MILLISECOND"))
    appended.withColumn("timestamp", later).write.mode("errorifexists").parquet(path)
    return messages.sparkSession.read.parquet(path)


def sync_devices_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish what a new dump changes about the devices: new and changed ones, and tombstones for those it lacks.

    The topic in ``folder`` is only read; the messages are written as further
    files of it below the shared folder, so that a consumer reads both.
    """
    t = load_topics(spark, folder)
    out_dir = session.new_run_dir(spark, "sync_devices")
    wanted_devices(tables.read_spread(spark, folder, tables.METRIC_DUMP)).write.format(AVRO).save(f"{out_dir}/wanted")
    wanted = spark.read.format(AVRO).load(f"{out_dir}/wanted")
    messages = device_changes_to(wanted, current_table(t.changes(), DESCRIPTION), t.registry)
    return append_to_topic(messages, t.raw_devices, f"{out_dir}/devices").select("topic", "key", "value")


def description_changes(dump: DataFrame) -> DataFrame:
    """``(join_key, timestamp, description)``: each device's first description and every one that differs from the last.

    Of several descriptions for one time, the greatest counts.
    """
    usable = dump.where(F.col("_id").isNotNull() & F.col("m_time").between(*CALENDAR_SECONDS))
    rows = usable.select(
        prefix_key(F.col("_id")).alias("join_key"), F.timestamp_seconds("m_time").alias("timestamp"), F.struct(*DESCRIPTION).alias("description")
    )
    described = rows.groupBy("join_key", "timestamp").agg(F.max("description").alias("description"))
    described = with_previous(session.materialize(described, "descriptions"), ["join_key"], "timestamp", "description")
    changed = F.col("is_first") | ~F.col("description").eqNullSafe(F.col("previous"))
    return described.where(changed).select("join_key", "timestamp", "description")


def derive_device_changelog(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Publish the devices changelog that a wide dump implies: a message for every change of a description over time.

    Messages carry the time of the change and are published in its order, so
    that the streaming joins see each device's versions as they came.
    """
    session.prepare(spark)
    schema = load_registry(tables.read_table(spark, folder, tables.SCHEMA_VERSIONS)).by_version(DEVICES_SUBJECT, 1)
    changes = description_changes(tables.read_spread(spark, folder, tables.METRIC_DUMP))
    fields = {"join_key": F.col("join_key"), **{name: F.col(f"description.{name}") for name in DESCRIPTION}}
    messages = changes.select(
        F.lit("devices").alias("topic"), F.encode("join_key", "UTF-8").alias("key"), encode_framed(schema, fields).alias("value"), "timestamp"
    )
    path = session.new_run_dir(spark, "derived_devices")
    as_topic(messages.orderBy("timestamp", "key"), partitions, F.col("timestamp")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("topic", "key", "value", "timestamp")
