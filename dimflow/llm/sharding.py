"""Put rows into shards by jump consistent hashing.

The key and the number of shards alone decide a row's shard: no ring table, no
state.  With one more shard, only the rows that move into it change place.

Rows of a shard are numbered without gaps.  A shard is split into buckets by
the key's hash, each bucket is numbered on its own, and a small table of bucket
sizes gives the number each bucket starts from; no task sees a whole shard.

Rows with a null key share one shard.  Rows with equal keys share a shard and
get different slots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import own_name

ROWS_PER_BUCKET = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key (Lamping and Veach, 2014)."""
    state, shard, jump = keys.astype(np.uint64), np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    while (going := jump < shards).any():
        shard[going] = jump[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        drawn = (state[going] >> np.uint64(33)).astype(np.float64) + 1
        jump[going] = ((shard[going] + 1) * (2.0**31 / drawn)).astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key of any type."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard``, and ``slot``: the row's number within its shard, from 0.

    Columns of ``rows`` with these names are replaced.
    """
    digest, bucket, first, shard, slot = map(own_name, ("digest", "bucket", "first", "shard", "slot"))
    buckets = rows.count() // (shards * ROWS_PER_BUCKET) + 1
    placed = (
        rows.withColumn(digest, F.xxhash64(key))
        .withColumn(bucket, F.pmod(F.shiftright(digest, 20), F.lit(buckets)))
        .withColumn(shard, shard_of(F.col(key), shards))
    )
    sizes = placed.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias(first))
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))
    within = Window.partitionBy(shard, bucket).orderBy(digest, key)
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    numbered = placed.withColumn(slot, F.row_number().over(within) - 1).join(firsts, [shard, bucket])
    return numbered.select(*kept, F.col(shard).alias("shard"), (F.col(slot) + F.col(first)).alias("slot"))


ship_by_value(__name__)
