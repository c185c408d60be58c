"""Streaming enrichment: both topics in, enriched records out, restartable.

The input is one stream of messages in the message-queue shape carrying both
topics (as a source subscribed to both would give).  Messages are decoded
and classified as in batch; unusable ones go to a quarantine sink.  Facts
and dimension messages meet in a per-key stateful step (left or buffered);
within a micro-batch a key's rows are taken in arrival order (timestamp,
dimension first, partition, offset), and across micro-batches arrival
decides.  A micro-batch must therefore not mix messages that arrived out of
that order, which a source cut by arrival time guarantees.

The stateful step keeps, per device, the current version and (buffered
join) the waiting facts.  Spark checkpoints that state with the source
offsets, so a stopped job resumes without losing or repeating a fact.
A hot device is a few tasks per micro-batch: the micro-batch size (for instance
``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``) bounds their time, not their memory.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from dimflow.functions.avro_binary import Field, RecordSchema, encode_body, encode_framed, record_schema_json
from dimflow.operators import decode
from dimflow.operators.merge import default_merge, merged_fields
from dimflow.plans.topics import classify
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry
from dimflow.streaming import state_joins

ENRICHED_SUBJECT = "enriched-value"
DEVICE_SHARES = 128  # fixed for the life of a checkpoint, as is LANES
LANES = 4  # shares among which one device's facts are dealt


@dataclass(frozen=True)
class JoinDefinition:
    """What to join: the two topics, the key field and the output topic."""

    readings_topic: str = "readings"
    devices_topic: str = "devices"
    key: str = "join_key"
    output_topic: str = "readings_enriched"


def fail_without_key(classified: DataFrame) -> DataFrame:
    """Fail the query on the first message that lacks a key, or a reading that lacks a join key."""
    missing = F.col("reason").isin(decode.NULL_KEY, decode.NULL_JOIN_KEY)
    said = F.concat(F.lit("message without a key: "), F.col("reason"))
    return classified.withColumn("reason", F.when(missing, F.raise_error(said)).otherwise(F.col("reason")))


def join_input(
    messages: DataFrame, registry: Registry, definition: JoinDefinition, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(rows for the stateful step, quarantined messages) from a stream of both topics; ``strict`` fails on missing keys."""
    t = classify(
        registry,
        messages.where(F.col("topic") == definition.readings_topic),
        messages.where(F.col("topic") == definition.devices_topic),
    )
    if strict:
        t = replace(t, readings=fail_without_key(t.readings), devices=fail_without_key(t.devices))
    fact_names = t.fact_fields
    dim_names = t.dim_fields
    facts = decode.facts(t.readings, registry).select(
        F.col(definition.key).alias("join_key"),
        F.col("timestamp").alias("ts"),
        F.lit(state_joins.SIDE_FACT).alias("side"),
        "partition", "offset",
        F.to_json(F.struct(
            *fact_names, F.col("partition").alias("__partition"), F.col("offset").alias("__offset"),
            F.unix_micros("timestamp").alias("__arrived_at"),
        )).alias("fact"),
        F.lit(None).cast("string").alias("dim"),
        F.lit(False).alias("tombstone"),
    )
    dims = decode.decoded_device_changes(t.devices, registry).select(
        F.col("key").alias("join_key"),
        F.col("timestamp").alias("ts"),
        F.lit(state_joins.SIDE_DIM).alias("side"),
        "partition", "offset",
        F.lit(None).cast("string").alias("fact"),
        F.when(~F.col("tombstone"), F.to_json(F.struct(*dim_names))).alias("dim"),
        "tombstone",
    )
    return facts.unionByName(dims), decode.quarantine(t.readings, t.devices)


def _struct_schema(fields: list[Field], extra: str = "") -> str:
    cols = ", ".join(f"`{f.name}` {f.spark_type.simpleString()}" for f in fields)
    return cols + extra


def _shares(rows: DataFrame) -> DataFrame:
    """Deal devices to shares, and the facts of each device to several, each of which gets all its descriptions."""
    lane = F.pmod(F.hash("partition", "offset"), F.lit(LANES))
    lanes = F.when(F.col("side") == state_joins.SIDE_DIM, F.sequence(F.lit(0), F.lit(LANES - 1))).otherwise(F.array(lane))
    share = F.pmod(F.hash("join_key"), F.lit(DEVICE_SHARES)) * LANES + F.col("lane")
    return rows.withColumn("lane", F.explode(lanes)).withColumn("share", share).drop("lane")


def stateful_join(rows: DataFrame, registry: Registry, mode: str, list_state: bool = True) -> DataFrame:
    """Run the stateful step and return ``fact`` and ``dim`` structs (dim null when absent).

    Waiting facts (buffered mode) are kept in chunks, of which only those with
    released facts are written again; without ``list_state`` all of a key's state is one value.
    """
    if mode == "left" or (mode == "buffered" and list_state):
        joined = _shares(rows.withColumn("ts", F.unix_micros("ts"))).groupBy("share").transformWithStateInPandas(
            state_joins.SharedJoin(holds=mode == "buffered"), state_joins.OUTPUT_SCHEMA, "Append", "None"
        )
    elif mode == "buffered":
        joined = rows.groupBy("join_key").applyInPandasWithState(
            state_joins.buffered_join_step, state_joins.OUTPUT_SCHEMA, state_joins.BUFFERED_STATE_SCHEMA,
            "append", GroupStateTimeout.NoTimeout,
        )
    else:
        raise ValueError(f"unknown join mode {mode!r}")
    fact_schema = _struct_schema(
        registry.latest_fields(READINGS_SUBJECT),
        ", `__partition` int, `__offset` bigint, `__arrived_at` bigint",
    )
    dim_schema = _struct_schema(registry.latest_fields(DEVICES_SUBJECT))
    return joined.select(
        F.from_json("fact", fact_schema).alias("fact"), F.from_json("dim", dim_schema).alias("dim")
    )


def output_schema(registry: Registry, definition: JoinDefinition, schema_id: int) -> RecordSchema:
    """The enriched record's schema, derived from the merged fields."""
    from dimflow.functions.avro_binary import parse_schema

    merged = merged_fields(
        registry.latest_fields(READINGS_SUBJECT), registry.latest_fields(DEVICES_SUBJECT), definition.key
    )
    fields = [Field(m.name, m.type) for m in merged]
    text = record_schema_json("enriched", "metrics", fields)
    return parse_schema(ENRICHED_SUBJECT, 1, schema_id, text)


def merged_rows(joined: DataFrame, registry: Registry, definition: JoinDefinition) -> DataFrame:
    merge = default_merge(
        registry.latest_fields(READINGS_SUBJECT), registry.latest_fields(DEVICES_SUBJECT), definition.key
    )
    return joined.select(*merge(F.col("fact"), F.col("dim")))


def output_messages(rows: DataFrame, schema: RecordSchema, mode: str, definition: JoinDefinition) -> DataFrame:
    """Enriched rows as topic messages.

    left: framed records keyed by the join key; buffered: bare record
    bodies with no key.
    """
    cols = {c: F.col(c) for c in rows.columns}
    if mode == "left":
        key: Column = F.encode(F.col(definition.key), "UTF-8")
        value = encode_framed(schema, cols)
    else:
        key = F.lit(None).cast("binary")
        value = encode_body(schema, cols)
    return rows.select(key.alias("key"), value.alias("value"), F.lit(definition.output_topic).alias("topic"))


def start_enrichment(
    spark: SparkSession,
    messages: DataFrame,
    registry: Registry,
    mode: str,
    out_dir: str,
    definition: JoinDefinition = JoinDefinition(),
    strict: bool = False,
    output_schema_id: int = 901,
    trigger: dict | None = None,
    list_state: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the enrichment and its quarantine as two checkpointed queries.

    Writes ``out_dir/output`` (topic rows), ``out_dir/quarantine`` and the
    output schema text at ``out_dir/output_schema.json``; checkpoints live in
    ``out_dir/_checkpoints``.  With ``strict``, messages that lack their key stop
    the queries instead.  Returns both queries.
    """
    rows, bad = join_input(messages, registry, definition, strict)
    schema = output_schema(registry, definition, output_schema_id)
    enriched = merged_rows(stateful_join(rows, registry, mode, list_state), registry, definition)
    # running count of enriched records, reported with each micro-batch's progress
    out = output_messages(enriched, schema, mode, definition).observe(
        f"enriched_{mode}", F.count(F.lit(1)).alias("records")
    )
    trig = trigger or {"availableNow": True}
    spark.createDataFrame(
        [(ENRICHED_SUBJECT, 1, output_schema_id, record_schema_json(
            "enriched", "metrics", list(schema.fields)))],
        "subject string, version int, id int, schema string",
    ).write.mode("overwrite").json(f"{out_dir}/output_schema")
    q1 = (
        out.writeStream.format("parquet")
        .option("path", f"{out_dir}/output")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{mode}")
        .outputMode("append")
        .trigger(**trig)
        .start()
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .outputMode("append")
        .trigger(**trig)
        .start()
    )
    return q1, q2


def read_output(spark: SparkSession, out_dir: str, schema: RecordSchema, mode: str) -> DataFrame:
    """Decode an enrichment output topic back into enriched rows."""
    from dimflow.functions.avro_binary import decode_framed

    out = spark.read.parquet(f"{out_dir}/output")
    if mode == "left":
        dec = decode_framed(out.select("value"), "value", [schema], list(schema.fields), prefix="__o")
    else:
        header = F.unhex(F.lit(f"00{schema.schema_id & 0xFFFFFFFF:08X}"))
        framed = out.select(F.concat(header, F.col("value")).alias("value"))
        dec = decode_framed(framed, "value", [schema], list(schema.fields), prefix="__o")
    return dec.select(*[f.name for f in schema.fields])


def held_facts(spark: SparkSession, checkpoint: str, registry: Registry, list_state: bool = True) -> DataFrame:
    """The facts the buffered join holds, read from its checkpointed state."""
    fact_schema = _struct_schema(
        registry.latest_fields(READINGS_SUBJECT),
        ", `__partition` int, `__offset` bigint, `__arrived_at` bigint",
    )
    if list_state:
        state = spark.read.format("statestore").option("stateVarName", "held").load(checkpoint)
        held = state.select(F.explode("user_map_value.facts").alias("fact"))
    else:
        state = spark.read.format("statestore").load(checkpoint)
        held = state.select(F.explode("value.groupState.held").alias("fact"))
    held = held.select(F.from_json("fact", fact_schema).alias("f"))
    return held.select(
        F.col("f.__partition").alias("partition"),
        F.col("f.__offset").alias("offset"),
        F.timestamp_micros("f.__arrived_at").alias("arrived_at"),
        "f.join_key", "f._id", "f.ip", "f.m_label", "f.m_max", "f.m_val", "f.m_time", "f.unit",
    )
