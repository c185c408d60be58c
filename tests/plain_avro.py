"""A plain-Python reader of framed Avro records, used only to check the
Spark expression codec message by message."""

from __future__ import annotations

import json
import struct


def _varint(buf: bytes, pos: int, max_bytes: int):
    raw, shift = 0, 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            return None
        b = buf[pos + i]
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (raw >> 1) ^ -(raw & 1), i + 1
    return None


def parse_fields(schema_text: str):
    out = []
    for f in json.loads(schema_text)["fields"]:
        t = f["type"]
        base = [x for x in t if x != "null"][0]
        out.append((f["name"], base, t.index(base), t.index("null")))
    return out


def decode(value: bytes | None, schemas: dict[int, list]):
    """Return (reason, schema_id, {field: value}); reason None when valid."""
    if value is None:
        return "null_value", None, None
    if len(value) < 5 or value[0] != 0:
        return "bad_frame", None, None
    sid = struct.unpack(">i", value[1:5])[0]
    if sid not in schemas:
        return "unknown_schema", sid, None
    pos, rec = 5, {}
    for name, base, vb, nb in schemas[sid]:
        if pos >= len(value):
            return "bad_body", sid, None
        branch = value[pos]
        pos += 1
        if branch == 2 * nb:
            rec[name] = None
            continue
        if branch != 2 * vb:
            return "bad_body", sid, None
        if base == "string":
            r = _varint(value, pos, 5)
            if r is None or r[0] < 0 or pos + r[1] + r[0] > len(value):
                return "bad_body", sid, None
            pos += r[1]
            try:
                rec[name] = value[pos:pos + r[0]].decode("utf-8")
            except UnicodeDecodeError:
                return "bad_body", sid, None
            pos += r[0]
        elif base == "double":
            if pos + 8 > len(value):
                return "bad_body", sid, None
            rec[name] = struct.unpack("<d", value[pos:pos + 8])[0]
            pos += 8
        else:
            raise ValueError(base)
    if pos != len(value):
        return "bad_body", sid, None
    return None, sid, rec


def _zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(schema_id: int, fields, record: dict) -> bytes:
    """Frame a record: magic byte, big-endian id, body (fields as parse_fields gives)."""
    out = bytearray(b"\x00" + struct.pack(">i", schema_id))
    for name, base, vb, nb in fields:
        v = record.get(name)
        if v is None:
            out += _zigzag_varint(nb)
            continue
        out += _zigzag_varint(vb)
        if base == "string":
            b = v.encode("utf-8")
            out += _zigzag_varint(len(b)) + b
        elif base == "double":
            out += struct.pack("<d", v)
        else:
            raise ValueError(base)
    return bytes(out)
