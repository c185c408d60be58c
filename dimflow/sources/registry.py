"""The schema registry table: subjects, versions, ids and schema text.

The registry is small and of fixed size (it does not grow with the data), so
it is read once on the driver and its parsed schemas are compiled into the
decoding expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimflow.functions.avro_binary import Field, RecordSchema, parse_schema

READINGS_SUBJECT = "readings-value"
DEVICES_SUBJECT = "devices-value"


@dataclass(frozen=True)
class Registry:
    schemas: tuple[RecordSchema, ...]

    def versions(self, subject: str) -> list[RecordSchema]:
        return sorted((s for s in self.schemas if s.subject == subject), key=lambda s: s.version)

    def latest(self, subject: str) -> RecordSchema:
        versions = self.versions(subject)
        if not versions:
            raise ValueError(f"no schema registered for subject {subject}")
        return versions[-1]

    def by_version(self, subject: str, version: int) -> RecordSchema:
        for s in self.versions(subject):
            if s.version == version:
                return s
        raise ValueError(f"subject {subject} has no version {version}")

    def latest_fields(self, subject: str) -> list[Field]:
        return list(self.latest(subject).fields)


def load_registry(schema_versions: DataFrame) -> Registry:
    """Parse every registered schema; the table is bounded, so it is collected."""
    rows = schema_versions.select("subject", "version", "id", "schema").collect()
    unique = {(r.subject, r.version, r.id, r.schema): r for r in rows}
    return Registry(tuple(parse_schema(r.subject, r.version, r.id, r.schema) for r in unique.values()))
