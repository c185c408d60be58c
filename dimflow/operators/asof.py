"""Enrich facts with the dimension version current at their arrival.

Arrival order is (timestamp, side, partition, offset) with dimension
messages before facts on equal timestamps.  So a dimension message at time
``d`` is visible to a fact at time ``t`` exactly when ``d <= t``, and among
several messages of one key at one timestamp the last by (partition,
offset) is the one that counts.

Plan, without any window over the facts (a hot device would be one task):

1. Collapse each key's messages per timestamp (a partial aggregation).
2. Give each version a validity interval ``[valid_from, valid_to)`` up to
   the key's next timestamp, using the bucketed ordering helper.
3. Spread each interval over the UTC days it covers and equi-join the facts
   on (key, day) with the range test.  Intervals of a key are disjoint, so a
   fact meets at most one; the join is a sort-merge join
   whose hot partitions adaptive execution can split.

The key's first interval also reaches back before its first message, and
such "early" facts remember the key's very first message: the buffered join
releases them against it.  The left join treats them as unmatched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow import session
from dimflow.operators.ordering import sequence_by_key

DAY = "day"


def dimension_intervals(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Validity intervals of a changelog, one row per (key, timestamp).

    Columns: key, valid_from, valid_to (null when open), is_first, dim (the
    version in force: struct of tombstone and fields), first_dim (for the
    first interval: the key's first message, which releases held facts).
    """
    payload = F.struct("tombstone", *fields)
    pos = F.struct("partition", "offset")
    per_ts = changes.groupBy("key", "timestamp").agg(
        F.max_by(payload, pos).alias("dim"),
        F.min_by(payload, pos).alias("first_dim"),
    )
    # the ordering helper reads its input twice, and the changelog is to be decoded once
    per_ts = session.materialize(per_ts, "device_versions")
    seq = sequence_by_key(per_ts, ["key"], ["timestamp"], "timestamp", lead_cols=("timestamp",), unit=DAY)
    return seq.select(
        "key",
        F.col("timestamp").alias("valid_from"),
        F.col("next_timestamp").alias("valid_to"),
        (F.col("seq") == 1).alias("is_first"),
        "dim",
        F.when(F.col("seq") == 1, F.col("first_dim")).alias("first_dim"),
    )


def _spread_by_day(intervals: DataFrame, span: Column) -> DataFrame:
    """One row per interval and UTC day it covers.

    ``span`` is a struct (lo, hi) of the first and last day of the facts:
    open intervals run to ``hi``, and the key's first interval reaches back
    to ``lo`` so that facts arriving before it can be released against it.
    """
    with_span = intervals.withColumn("__span", span)
    lo_day, hi_day = F.col("__span.lo"), F.col("__span.hi")
    start = F.when(F.col("is_first"), F.least(lo_day, F.date_trunc(DAY, "valid_from"))).otherwise(
        F.date_trunc(DAY, "valid_from")
    )
    end = F.when(F.col("valid_to").isNull(), hi_day).otherwise(
        F.date_trunc(DAY, F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"))
    )
    end = F.greatest(end, start)
    return with_span.withColumn(
        "day", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    ).drop("__span")


def match_versions(
    facts: DataFrame,
    changes: DataFrame,
    fields: list[str],
    bounds: DataFrame,
    key_col: str = "join_key",
) -> DataFrame:
    """Attach to every fact the dimension version it meets on arrival.

    ``bounds`` is any frame with a ``timestamp`` column that covers the facts'
    arrival times (the raw topic will do); its least and greatest day are
    evaluated as scalar subqueries.  Adds ``dim`` (struct or null), ``early``
    (the fact arrived before the key's first message, ``dim`` is then that
    first message) and ``has_dim`` (the key had any message at all).  One
    output row per input fact.
    """
    day = F.date_trunc(DAY, "timestamp")
    span = bounds.select(F.struct(F.min(day).alias("lo"), F.max(day).alias("hi"))).scalar()
    spread = _spread_by_day(dimension_intervals(changes, fields), span)
    spread = spread.select(
        F.col("key").alias("__k"), F.col("day").alias("__day"),
        "valid_from", "valid_to", "is_first", "dim", "first_dim",
    ).hint("merge")  # the planner's size estimate leaves out the spreading, so it must not choose a broadcast
    f = facts.withColumn("__day", F.date_trunc(DAY, "timestamp"))
    ts = F.col("timestamp")
    cond = (
        (f[key_col] == spread["__k"])
        & (f["__day"] == spread["__day"])
        & ((ts >= spread["valid_from"]) | spread["is_first"])
        & (spread["valid_to"].isNull() | (ts < spread["valid_to"]))
    )
    joined = f.join(spread, cond, "left")
    early = F.coalesce(ts < F.col("valid_from"), F.lit(False))
    return joined.select(
        *[f[c] for c in facts.columns],
        F.when(early, F.col("first_dim")).otherwise(F.col("dim")).alias("dim"),
        early.alias("early"),
        F.col("__k").isNotNull().alias("has_dim"),
    )


def live_dimension(matched: DataFrame, mode: str) -> Column:
    """The dimension record a fact is merged with, or null.

    ``left``: the version current at arrival, null when there is none or it
    is a tombstone.  ``buffered``: also the releasing first message for
    early facts.  A tombstone merges as an absent dimension.
    """
    dim = F.col("dim")
    usable = dim.isNotNull() & ~dim["tombstone"]
    if mode == "left":
        usable = usable & ~F.col("early")
    elif mode != "buffered":
        raise ValueError(f"unknown join mode {mode!r}")
    return F.when(usable, dim)


def emitted(matched: DataFrame, mode: str) -> DataFrame:
    """Facts a join emits: all of them (left), or those whose key was ever described (buffered)."""
    return matched if mode == "left" else matched.where(F.col("has_dim"))
