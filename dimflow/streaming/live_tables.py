"""Streaming jobs that land, fold and count the topics.

Every job reads a stream of messages in the message-queue shape, writes
through ``foreachBatch`` or a checkpointed sink, and can be stopped and
restarted at any point.  A ``foreachBatch`` job writes each micro-batch to
a folder named by its batch id, replacing it if the batch runs again, so a
replayed batch after a failure leaves the same result.

Folded tables (current devices, latest readings) are target tables that each
micro-batch brings up to date: a key is in them once, or not at all if it was
deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow.functions.keys import parse_reading_time
from dimflow.operators import decode
from dimflow.operators.changelog import arrival_order, current_table
from dimflow.operators.merge import default_merge
from dimflow.plans.topics import classify, spread
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry
from dimflow.streaming.target_table import TargetTable

READINGS, DEVICES = "readings", "devices"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _start(df: DataFrame, name: str, checkpoint: str, handler, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# ------------------------------------------------------------------ landing

def start_landing(
    messages: DataFrame, registry: Registry, topic: str, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land one topic as decoded rows, unusable messages to a quarantine table.

    Readings are partitioned by arrival date.  Output: ``out_dir/landed``
    and ``out_dir/quarantine``, one folder per batch id.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if topic == READINGS:
            readings = decode.classify_readings(spread(batch), registry)
            good = decode.decoded_readings(readings, registry).withColumn(
                "arrival_date", F.to_date("timestamp")
            )
            bad = readings.where(F.col("reason").isNotNull() & (F.col("reason") != decode.NULL_JOIN_KEY))
            good.write.mode("overwrite").partitionBy("arrival_date").parquet(_batch_path(f"{out_dir}/landed", batch_id))
        else:
            devices = decode.classify_device_changes(spread(batch), registry)
            good = decode.decoded_device_changes(devices, registry)
            bad = devices.where(F.col("reason").isNotNull()).withColumn("key", F.col("key_bytes"))
            good.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/landed", batch_id))
        bad.select("topic", "partition", "offset", "timestamp", "reason", "key", "value").write.mode(
            "overwrite"
        ).parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        batch.unpersist()

    return _start(messages, f"land_{topic}", f"{out_dir}/_checkpoint", land, trigger)


def read_landed(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/landed").select(*columns)


# ------------------------------------------------------------------ drain and count

def start_dump(messages: DataFrame, registry: Registry, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Count each micro-batch's messages per topic and save the batch as JSON lines.

    Every message counts (null keys, tombstones, undecodable values).  The
    lines carry topic, partition, offset, timestamp, key and the decoded
    value (null when it does not decode).
    """
    def dump(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.groupBy("topic").agg(F.count(F.lit(1)).alias("messages")).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/counts", batch_id)
        )
        t = classify(registry, batch.where(F.col("topic") == READINGS), batch.where(F.col("topic") == DEVICES))
        r_fields = [f.name for f in registry.latest_fields(READINGS_SUBJECT)]
        d_fields = [f.name for f in registry.latest_fields(DEVICES_SUBJECT)]
        r = t.readings.select(
            "topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
            F.when(F.col("schema_id").isNotNull(), F.to_json(F.struct(*r_fields))).alias("value"),
        )
        d = t.devices.select(
            "topic", "partition", "offset", "timestamp", "key",
            F.when(F.col("schema_id").isNotNull(), F.to_json(F.struct(*d_fields))).alias("value"),
        )
        r.unionByName(d).write.mode("overwrite").json(f"{out_dir}/batches/batch-{batch_id:06d}")
        batch.unpersist()

    return _start(messages, "dump_topics", f"{out_dir}/_checkpoint", dump, trigger)


def dump_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages per topic over all drained micro-batches."""
    return spark.read.parquet(f"{out_dir}/counts").groupBy("topic").agg(
        F.sum("messages").cast("long").alias("messages")
    )


# ------------------------------------------------------------------ folded tables

def _current_devices(spark: SparkSession, out_dir: str, registry: Registry) -> TargetTable:
    fields = [f"`{f.name}` {f.spark_type.simpleString()}" for f in registry.latest_fields(DEVICES_SUBJECT)]
    return TargetTable(spark, f"{out_dir}/devices", f"{', '.join(fields)}, updated_at timestamp")


def start_current_devices(
    messages: DataFrame, registry: Registry, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the current device table.

    Per micro-batch, each changed key's last message replaces the key's row,
    or deletes it if it is a tombstone; unusable messages go to the quarantine
    folder.
    """
    table = _current_devices(messages.sparkSession, out_dir, registry)
    fields = [name for name in table.schema.fieldNames() if name not in ("join_key", "updated_at")]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        devices = decode.classify_device_changes(spread(batch), registry)
        payload = F.struct("tombstone", *fields, F.col("timestamp").alias("updated_at"))
        last = decode.decoded_device_changes(devices, registry).groupBy(F.col("key").alias("join_key"))
        last = last.agg(F.max_by(payload, arrival_order()).alias("m")).select("join_key", "m.*")

        def changed(stored: DataFrame) -> DataFrame:
            return stored.join(last.select("join_key"), "join_key", "left_anti").unionByName(last.where("NOT tombstone").drop("tombstone"))

        table.update(batch_id, changed)
        decode.rejected_device_changes(devices).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        batch.unpersist()

    return _start(messages, "current_devices", f"{out_dir}/_checkpoint", upsert, trigger)


def read_current_devices(spark: SparkSession, out_dir: str, registry: Registry) -> DataFrame:
    return _current_devices(spark, out_dir, registry).read()


LATEST_READINGS = (
    "join_key string, m_label string, m_val double, m_max double, m_time string, _id string, "
    "taken timestamp, timestamp timestamp, partition int, offset bigint"
)


def start_latest_readings(
    messages: DataFrame, registry: Registry, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest reading per device and metric.

    The latest is the greatest reading time (m_time), ties to the later
    arrival; an older reading arriving later changes nothing.
    """
    table = TargetTable(messages.sparkSession, f"{out_dir}/latest", LATEST_READINGS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        facts = decode.facts(decode.classify_readings(spread(batch), registry, raw=False), registry)
        facts = facts.where(F.col("m_label").isNotNull() & F.col("m_time").isNotNull())
        facts = facts.withColumn("taken", parse_reading_time(F.col("m_time")))
        table.upsert(batch_id, facts, ["join_key", "m_label"], F.struct("taken", "timestamp", "partition", "offset"))

    return _start(messages, "latest_readings", f"{out_dir}/_checkpoint", upsert, trigger)


def read_latest_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = TargetTable(spark, f"{out_dir}/latest", LATEST_READINGS).read()
    return latest.select("join_key", "m_label", "m_val", "m_max", "m_time", "_id")


# ------------------------------------------------------------------ windows

def start_arrivals_per_minute(
    messages: DataFrame, out_dir: str, watermark: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Messages per topic and minute, each minute written once the watermark passes it."""
    counts = (
        messages.withWatermark("timestamp", watermark)
        .groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("topic", F.col("w.start").alias("minute_start"), "messages")
    )
    return (
        counts.writeStream.format("parquet")
        .option("path", f"{out_dir}/closed")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def arrivals_with_open_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed minutes plus those still open in the aggregation state after a drain.

    When a drained stream stops, the last minutes are still inside the
    watermark delay; they are read from the checkpointed state, not dropped.
    """
    closed = spark.read.parquet(f"{out_dir}/closed")
    state = spark.read.format("statestore").load(f"{out_dir}/_checkpoint")
    count_field = state.schema["value"].dataType.fieldNames()[0]
    open_ = state.select(
        F.col("key.topic").alias("topic"),
        F.col("key.window.start").alias("minute_start"),
        F.col("value").getField(count_field).cast("long").alias("messages"),
    )
    return closed.unionByName(open_.join(closed.select("topic", "minute_start"), ["topic", "minute_start"], "left_anti"))


# ------------------------------------------------------------------ stream-static enrichment

def start_static_enrichment(
    spark: SparkSession,
    messages: DataFrame,
    devices_snapshot: DataFrame,
    registry: Registry,
    out_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enrich streamed readings with a device snapshot fixed for the run.

    The snapshot (the current device table) is written once, when the run
    first starts, and read back; a restart of the same run reuses it, so
    every micro-batch of the run joins the same rows.
    """
    from pyspark.errors import AnalysisException

    snap_path = f"{out_dir}/snapshot"
    try:
        snapshot = spark.read.parquet(snap_path)
    except AnalysisException:
        devices_snapshot.write.mode("errorifexists").parquet(snap_path)
        snapshot = spark.read.parquet(snap_path)
    fields = [f for f in snapshot.columns if f not in ("join_key", "updated_at")]
    facts = decode.facts(decode.classify_readings(messages, registry), registry)
    fact_fields = [f.name for f in registry.latest_fields(READINGS_SUBJECT)]
    dim = snapshot.select(F.col("join_key").alias("__k"), F.struct(F.col("join_key"), *fields).alias("dim"))
    joined = facts.join(dim, facts["join_key"] == dim["__k"], "left")
    merge = default_merge(
        registry.latest_fields(READINGS_SUBJECT), registry.latest_fields(DEVICES_SUBJECT), "join_key"
    )
    out = joined.select(*merge(F.struct(*fact_fields), F.col("dim")))
    return (
        out.writeStream.format("parquet")
        .option("path", f"{out_dir}/output")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def device_snapshot(changes: DataFrame, registry: Registry) -> DataFrame:
    fields = [f.name for f in registry.latest_fields(DEVICES_SUBJECT) if f.name != "join_key"]
    return current_table(changes, fields)
