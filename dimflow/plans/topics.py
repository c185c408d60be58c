"""Load the recorded topics and the registry once per job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import session
from dimflow.operators import decode
from dimflow.sources import tables
from dimflow.sources.tables import spread
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry, load_registry


@dataclass
class Topics:
    """The two topics, decoded and classified, with their registry."""

    registry: Registry
    raw_readings: DataFrame
    raw_devices: DataFrame
    readings: DataFrame  # every readings message with decoded fields and reason
    devices: DataFrame  # every devices message with decoded fields and reason

    @property
    def fact_fields(self) -> list[str]:
        return [f.name for f in self.registry.latest_fields(READINGS_SUBJECT)]

    @property
    def dim_fields(self) -> list[str]:
        return [f.name for f in self.registry.latest_fields(DEVICES_SUBJECT)]

    def facts(self, start: Column | None = None) -> DataFrame:
        """Decodable readings with a non-null join key, those that arrived before ``start`` not even decoded."""
        messages = self.raw_readings if start is None else self.raw_readings.where(F.col("timestamp") >= start)
        return decode.facts(decode.classify_readings(spread(messages), self.registry, raw=False), self.registry)

    def decoded_readings(self) -> DataFrame:
        readings = decode.classify_readings(spread(self.raw_readings), self.registry, raw=False)
        return decode.decoded_readings(readings, self.registry)

    def changes(self) -> DataFrame:
        """Usable device messages: keyed versions and tombstones."""
        devices = decode.classify_device_changes(spread(self.raw_devices), self.registry, raw=False)
        return decode.decoded_device_changes(devices, self.registry)

    def quarantine(self) -> DataFrame:
        return decode.quarantine(self.readings, self.devices)

    def save_quarantine(self, job: str, topic: str | None = None, strict: bool = False) -> DataFrame:
        """Write the unusable messages of ``topic`` (of both, by default) with reason and bytes, and read them back.

        ``strict`` refuses messages without a key or join key instead.
        """
        rejected = self.quarantine()
        if topic == tables.READING_MESSAGES:
            rejected = decode.rejected_readings(self.readings)
        elif topic == tables.DEVICE_CHANGES:
            rejected = decode.rejected_device_changes(self.devices)
        saved = session.materialize(rejected, f"{job}_quarantine")
        if strict and not saved.where(F.col("reason").isin(decode.NULL_KEY, decode.NULL_JOIN_KEY)).isEmpty():
            raise ValueError("there are messages without a key")
        return saved


def classify(registry: Registry, raw_readings: DataFrame, raw_devices: DataFrame) -> Topics:
    return Topics(
        registry,
        raw_readings,
        raw_devices,
        decode.classify_readings(spread(raw_readings), registry),
        decode.classify_device_changes(spread(raw_devices), registry),
    )


def load_topics(spark: SparkSession, folder: str) -> Topics:
    """Read both topics and the registry from ``folder``, decoded and classified."""
    session.prepare(spark)
    registry = load_registry(tables.read_table(spark, folder, tables.SCHEMA_VERSIONS))
    return classify(
        registry,
        tables.read_table(spark, folder, tables.READING_MESSAGES),
        tables.read_table(spark, folder, tables.DEVICE_CHANGES),
    )
