"""Framed Avro records, decoded and encoded by whole Arrow batches.

A framed record is a zero byte, the writer schema's id as four big-endian
bytes, and the Avro binary body of the record.

Supported field types are the unions of ``null`` with ``string``, ``bytes``,
``double``, ``float``, ``long``, ``int`` or ``boolean`` (and those types
without a union), which covers every record the topics carry.

Both directions go field by field, not record by record: NumPy keeps the
position of every record of a batch and moves them all past one field at a
time.  A body is valid only when the walk ends exactly at its last byte, every
number fits its type and every string is valid UTF-8.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dimflow.functions.shipping import ship_by_value

ship_by_value(__name__)

MAGIC_BYTE = 0  # first byte of every framed record
FRAME_HEADER = 5  # magic byte plus four-byte schema id

_SPARK_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bytes": BinaryType(),
    "double": DoubleType(),
    "float": FloatType(),
    "long": LongType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
}
_ARROW_TYPES = {
    "string": pa.string(), "bytes": pa.binary(), "double": pa.float64(), "float": pa.float32(),
    "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(),
}
_FIXED = {"double": np.dtype("<f8"), "float": np.dtype("<f4"), "boolean": np.dtype("u1")}
_PADDING = 32  # zero bytes after a batch, so that a read at any record's end stays inside


@dataclass(frozen=True)
class Field:
    """One record field: its name, value type and union layout."""

    name: str
    type: str
    value_branch: int | None = 0  # union index of the value, None if not a union
    null_branch: int | None = 1  # union index of null, None if not nullable
    default: object = None

    @property
    def spark_type(self) -> DataType:
        return _SPARK_TYPES[self.type]


@dataclass(frozen=True)
class RecordSchema:
    """A registered record schema: subject, version, id and fields."""

    subject: str
    version: int
    schema_id: int
    name: str
    fields: tuple[Field, ...]

    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def parse_schema(subject: str, version: int, schema_id: int, text: str) -> RecordSchema:
    """Parse the JSON text of a flat record schema."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise ValueError(f"schema {schema_id} is not a record")
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        if isinstance(t, list):
            names = [x if isinstance(x, str) else x.get("type") for x in t]
            non_null = [i for i, x in enumerate(names) if x != "null"]
            nulls = [i for i, x in enumerate(names) if x == "null"]
            if len(non_null) != 1 or len(names) > 2:
                raise ValueError(f"field {f['name']}: only unions with null are supported")
            base, vb, nb = names[non_null[0]], non_null[0], (nulls[0] if nulls else None)
        else:
            base = t if isinstance(t, str) else t.get("type")
            vb, nb = None, None
        if base not in _SPARK_TYPES:
            raise ValueError(f"field {f['name']}: type {base} is not supported")
        fields.append(Field(f["name"], base, vb, nb, f.get("default")))
    return RecordSchema(subject, int(version), int(schema_id), doc.get("name", subject), tuple(fields))


def frame_schema_id(value: Column) -> Column:
    """Schema id of a framed value: bytes 2 to 5 as a big-endian signed int."""
    raw = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(raw >= F.lit(2**31), raw - F.lit(2**32)).otherwise(raw).cast("int")


def frame_ok(value: Column) -> Column:
    """True when a value has a full header starting with the magic byte."""
    return (F.octet_length(value) >= FRAME_HEADER) & (
        F.substring(value, 1, 1) == F.unhex(F.lit("00"))
    )


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + length`` of all spans, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


# --------------------------------------------------------------------------
# decoding
# --------------------------------------------------------------------------

def _read_longs(data: np.ndarray, pos: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zig-zag varints at ``pos``: their values, the next positions, and which are whole and fit 64 bits."""
    raw, pos = np.zeros(len(pos), np.uint64), pos.copy()
    more, good = np.ones(len(pos), bool), np.ones(len(pos), bool)
    for shift in range(0, 70, 7):
        byte = np.where(more, data[pos], 0)
        good &= ~more | ((pos < end) & ((shift < 63) | (byte < 2)))
        raw |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        pos += more
        more = byte >= 0x80
        if not more.any():
            break
    return (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64), pos, good


def _text_errors(values: pa.Array) -> np.ndarray:
    """Which binary values are not valid UTF-8; valid runs are tested at once."""
    try:
        values.cast(pa.string())
        return np.zeros(len(values), bool)
    except pa.ArrowInvalid:
        if len(values) == 1:
            return np.ones(1, bool)
    half = len(values) // 2
    return np.concatenate([_text_errors(values[:half]), _text_errors(values[half:])])


def _binary_array(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, valid: np.ndarray) -> pa.Array:
    """The given spans of ``data`` as binary values, null where not ``valid``."""
    lengths = np.where(valid, lengths, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [np.packbits(valid, bitorder="little"), offsets, data[_spans(starts, lengths)]]
    return pa.Array.from_buffers(pa.binary(), len(valid), [pa.py_buffer(x) for x in buffers])


def _read_records(data: np.ndarray, start: np.ndarray, end: np.ndarray, fields: tuple[Field, ...]) -> tuple[np.ndarray, dict]:
    """Read records of one schema side by side.

    Returns which of them are sound, and for each field ``(valid, values)``, or
    ``(valid, starts, lengths)`` for text and bytes.
    """
    sound, pos, found = np.ones(len(start), bool), start, {}
    for f in fields:
        has = sound
        if f.value_branch is not None:
            branch, pos, good = _read_longs(data, pos, end)
            has = good & (branch == f.value_branch)
            sound = sound & (has | (good & (branch == (-1 if f.null_branch is None else f.null_branch))))
            pos = np.where(sound, pos, start)
        if f.type in _FIXED:
            kind = _FIXED[f.type]
            values = data[pos[:, None] + np.arange(kind.itemsize)].view(kind)[:, 0]
            after = pos + kind.itemsize
            good = after <= end
            if f.type == "boolean":
                good, values = good & (values < 2), values == 1
            found[f.name] = has, values
        else:
            values, after, good = _read_longs(data, pos, end)
            if f.type in ("string", "bytes"):
                good = good & (values >= 0) & (values <= end - after)
                found[f.name] = has, after, values
                if f.type == "string":
                    text = _binary_array(data, after, values, has & sound & good)
                    good = good & ~_text_errors(text)
                after = after + np.where(good, values, 0)
            else:
                if f.type == "int":
                    good = good & (values >= -(2**31)) & (values < 2**31)
                found[f.name] = has, values
        sound = sound & (good | ~has)
        pos = np.where(sound, np.where(has, after, pos), start)
    return sound & (pos == end), found


def decode_batch(values: pa.Array, versions: list[RecordSchema], target: list[Field]) -> list[pa.Array]:
    """Decode framed values: schema id, whether it is known, whether the body is sound, and each target field."""
    values, n = values.cast(pa.large_binary()), len(values)
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + n + 1] if n else np.zeros(1, np.int64)
    content = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    data = np.concatenate([content, np.zeros(_PADDING, np.uint8)])
    start, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    framed = values.is_valid().to_numpy(zero_copy_only=False) & (end - start >= FRAME_HEADER) & (data[start] == MAGIC_BYTE)
    ids = data[start[:, None] + np.arange(1, FRAME_HEADER)].view(">i4")[:, 0].astype(np.int32)
    known, sound = np.zeros(n, bool), np.zeros(n, bool)
    valid = {f.name: np.zeros(n, bool) for f in target}
    first = {f.name: np.zeros(n, _FIXED.get(f.type, np.int64)) for f in target}
    length = {f.name: np.zeros(n, np.int64) for f in target if f.type in ("string", "bytes")}
    for version in versions:
        rows = np.flatnonzero(framed & (ids == version.schema_id))
        if not len(rows):
            continue
        known[rows] = True
        sound[rows], found = _read_records(data, start[rows] + FRAME_HEADER, end[rows], version.fields)
        for name in valid.keys() & found.keys():
            has, values_or_starts, *lengths = found[name]
            valid[name][rows] = has & sound[rows]
            first[name][rows] = values_or_starts
            if lengths:
                length[name][rows] = lengths[0]
    columns = [pa.array(ids, mask=~framed), pa.array(known), pa.array(sound)]
    for f in target:
        if f.name in length:
            columns.append(_binary_array(data, first[f.name], length[f.name], valid[f.name]).cast(_ARROW_TYPES[f.type]))
        else:
            columns.append(pa.array(first[f.name], mask=~valid[f.name]).cast(_ARROW_TYPES[f.type]))
    return columns


def decode_framed(
    df: DataFrame,
    value_col: str,
    versions: list[RecordSchema],
    target: list[Field],
    prefix: str = "__avro",
    keep_value: bool = True,
) -> DataFrame:
    """Decode framed values of ``value_col`` under the schema each value names.

    Adds ``schema_id`` (null unless the frame is valid), ``{prefix}_known``
    (the id is one of ``versions``), ``{prefix}_ok`` (the body is exactly one
    valid record of that version) and one column per ``target`` field, read
    by name.  A target field that the value's version lacks is null, never
    its default.  Shared names must have one type in every version.  Without
    ``keep_value``, ``value_col`` itself is left out.
    """
    by_name = {f.name: f for f in target}
    for v in versions:
        for f in v.fields:
            if f.name in by_name and by_name[f.name].type != f.type:
                raise ValueError(
                    f"field {f.name} is {f.type} in schema {v.schema_id} "
                    f"but {by_name[f.name].type} in the target"
                )
    kept = [f for f in df.schema.fields if keep_value or f.name != value_col]
    out_schema = StructType([
        *kept,
        StructField("schema_id", IntegerType()),
        StructField(f"{prefix}_known", BooleanType(), False),
        StructField(f"{prefix}_ok", BooleanType(), False),
        *[StructField(f.name, f.spark_type) for f in target],
    ])
    value_at, kept_at = df.columns.index(value_col), [df.columns.index(f.name) for f in kept]

    def decode_batches(batches):
        for batch in batches:
            arrays = [batch.column(i) for i in kept_at] + decode_batch(batch.column(value_at), versions, target)
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.names)

    return df.mapInArrow(decode_batches, out_schema)


# --------------------------------------------------------------------------
# encoding
# --------------------------------------------------------------------------

def _varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varints of whole numbers: their bytes, and how many each has."""
    numbers = numbers.astype(np.int64)
    raw = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    left = raw[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    lengths = np.maximum((left != 0).sum(axis=1), 1)
    place = np.arange(10)
    parts = (left & np.uint64(0x7F)).astype(np.uint8) | np.where(place < lengths[:, None] - 1, 0x80, 0).astype(np.uint8)
    return parts[place < lengths[:, None]], lengths


def _field_parts(f: Field, values: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """One field of all records as parts ``(bytes, length per record)`` that follow one another."""
    has = values.is_valid().to_numpy(zero_copy_only=False)
    parts = []
    if f.value_branch is not None:
        parts.append(_varints(np.where(has, f.value_branch, f.null_branch or 0)))
    present = values.drop_null().cast(_ARROW_TYPES[f.type])
    own = []
    if f.type in ("string", "bytes"):
        present = present.cast(pa.large_binary())
        offsets = np.frombuffer(present.buffers()[1] or bytes(8), np.int64)[present.offset : present.offset + len(present) + 1]
        content = np.frombuffer(present.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        own = [_varints(np.diff(offsets)), (content, np.diff(offsets))]
    elif f.type in _FIXED:
        kind = _FIXED[f.type]
        flat = present.to_numpy(zero_copy_only=False).astype(kind).view(np.uint8)
        own = [(flat, np.full(len(present), kind.itemsize))]
    else:
        own = [_varints(present.to_numpy(zero_copy_only=False))]
    for flat, lengths in own:
        every = np.zeros(len(values), np.int64)
        every[has] = lengths
        parts.append((flat, every))
    return parts


def encode_batch(header: bytes, fields: list[Field], columns: list[pa.Array]) -> pa.Array:
    """``header`` and the Avro body of each record; null where a field that can't be null is."""
    n, valid = len(columns[0]), np.ones(len(columns[0]), bool)
    parts = [(np.tile(np.frombuffer(header, np.uint8), n), np.full(n, len(header)))]
    for f, values in zip(fields, columns, strict=True):
        if f.null_branch is None:
            valid &= values.is_valid().to_numpy(zero_copy_only=False)
        parts += _field_parts(f, values)
    lengths = np.sum([length for _, length in parts], axis=0)
    start = np.cumsum(lengths) - lengths
    data, at = np.zeros(lengths.sum(), np.uint8), start.copy()
    for flat, length in parts:
        data[_spans(at, length)] = flat
        at += length
    return _binary_array(data, start, lengths, valid)


def _encoded(header: bytes, schema: RecordSchema, columns: dict[str, Column]) -> Column:
    def encode(*arrays: pa.Array) -> pa.Array:
        return encode_batch(header, list(schema.fields), list(arrays))

    values = [columns.get(f.name, F.lit(None)).cast(f.spark_type) for f in schema.fields]
    return F.arrow_udf(encode, "binary")(*values)


def encode_body(schema: RecordSchema, columns: dict[str, Column]) -> Column:
    """Avro body of a record, fields in schema order; missing fields are null."""
    return _encoded(b"", schema, columns)


def encode_framed(schema: RecordSchema, columns: dict[str, Column]) -> Column:
    """Framed record: magic byte, big-endian schema id, then the body."""
    return _encoded(bytes([MAGIC_BYTE]) + schema.schema_id.to_bytes(4, "big", signed=True), schema, columns)


def record_schema_json(name: str, namespace: str, fields: list[Field]) -> str:
    """JSON text of a record schema whose fields are all nullable unions."""
    return json.dumps(
        {
            "type": "record",
            "name": name,
            "namespace": namespace,
            "fields": [{"name": f.name, "type": [f.type, "null"]} for f in fields],
        },
        separators=(",", ":"),
    )
