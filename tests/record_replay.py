"""Record-at-a-time replays of the enrichment joins, used only as test oracles.

They walk all messages in arrival order (timestamp, dimension before fact,
partition, offset) and keep per-key state in dictionaries, the way a
streaming job sees the topics.
"""

from __future__ import annotations

import plain_avro as R

FACT = ["_id", "ip", "m_label", "m_max", "m_val", "m_time", "unit"]
DIM_ONLY = ["d_desc", "optx_hostname", "device", "firmware"]


def decode_topics(readings, devices, schema_rows):
    """readings/devices: iterables of (key, value, partition, offset, ts)."""
    rs = {int(r.id): R.parse_fields(r.schema) for r in schema_rows if r.subject == "readings-value"}
    ds = {int(r.id): R.parse_fields(r.schema) for r in schema_rows if r.subject == "devices-value"}
    facts, dims = [], []
    for key, value, part, off, ts in readings:
        reason, sid, rec = R.decode(value, rs)
        if reason is None and rec.get("join_key") is not None:
            facts.append((ts, 1, part, off, rec))
    for key, value, part, off, ts in devices:
        if key is None:
            continue
        k = key.decode("utf-8", errors="replace")
        if value is None:
            dims.append((ts, 0, part, off, (k, None)))
            continue
        reason, sid, rec = R.decode(value, ds)
        if reason is None:
            dims.append((ts, 0, part, off, (k, rec)))
    return facts, dims


def merge(fact, dim):
    row = {"join_key": fact.get("join_key")}
    for f in FACT:
        row[f] = fact.get(f)
    for f in DIM_ONLY:
        row[f] = None
    if dim is not None:
        row["join_key"] = dim.get("join_key")
        for f in DIM_ONLY:
            row[f] = dim.get(f)
    return row


def replay(facts, dims, mode):
    """Return (emitted rows, pending facts)."""
    events = sorted(facts + dims, key=lambda e: (e[0], e[1], e[2], e[3]))
    state = {}  # key -> ('live', rec) | ('deleted', None)
    held = {}
    out = []
    for ts, side, part, off, payload in events:
        if side == 0:
            key, rec = payload
            first = key not in state
            state[key] = ("live", rec) if rec is not None else ("deleted", None)
            if mode == "buffered" and first:
                for fact in held.pop(key, []):
                    out.append(merge(fact, rec))
        else:
            key = payload["join_key"]
            if key in state:
                out.append(merge(payload, state[key][1]))
            elif mode == "left":
                out.append(merge(payload, None))
            else:
                held.setdefault(key, []).append(payload)
    pending = [f for fs in held.values() for f in fs]
    return out, pending
