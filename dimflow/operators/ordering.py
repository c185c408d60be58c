"""Per-key ordering that stays skew-safe.

Numbering the rows of a key, or finding the next row of a key, is a window
over the whole key in plain Spark: one task per key, however hot the key is.
These helpers split each key's timeline into time buckets, run the window
inside each (key, bucket), and stitch buckets together with a small
per-(key, bucket) table whose size grows with the time span, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, unit: str = "day") -> Column:
    return F.date_trunc(unit, ts)


def with_previous(df: DataFrame, keys: list[str], time_col: str, value: str) -> DataFrame:
    """``(keys, time_col, value, previous, is_first)``: each row with the value of its key's row before it.

    Times must be unique within a key.  ``df`` is read twice.
    """
    seq = sequence_by_key(df, keys, [time_col], time_col, lead_cols=(time_col, value))
    none = F.lit(None).cast(df.schema[value].dataType)
    own = F.struct(F.col(time_col), F.col(value), none.alias("previous"), F.lit(True).alias("is_first"))
    following = F.struct(
        F.col(f"next_{time_col}").alias(time_col), F.col(f"next_{value}").alias(value),
        F.col(value).alias("previous"), F.lit(False).alias("is_first"),
    )
    rows = F.array(F.when(F.col("seq") == 1, own), F.when(F.col(f"next_{time_col}").isNotNull(), following))
    return seq.select(*keys, F.inline(F.array_compact(rows)))


def sequence_by_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    lead_cols: tuple[str, ...] = (),
    unit: str = "day",
    seq_name: str = "seq",
) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` and fetch the next row's columns.

    ``order`` must start with ``time_col`` (so buckets respect the order) and
    be unique within a key.  For every name in ``lead_cols`` a column
    ``next_<name>`` holds that column of the key's next row, null for the
    last.  An input that already has a ``__bucket`` column (and is
    partitioned by the keys and that bucket) keeps it, so the window and the
    per-bucket summary need no further shuffle.
    """
    if order[0] != time_col:
        raise ValueError("the order must start with the time column")
    bucket = "__bucket"
    b = df if bucket in df.columns else df.withColumn(bucket, time_bucket(F.col(time_col), unit))
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    b = b.withColumn("__rn", F.row_number().over(inner))
    for c in lead_cols:
        b = b.withColumn(f"__lead_{c}", F.lead(c).over(inner))
    order_struct = F.struct(*[F.col(c) for c in order])
    per_bucket = b.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("__cnt"),
        *[F.min_by(F.col(c), order_struct).alias(f"__first_{c}") for c in lead_cols],
    )
    across = Window.partitionBy(*keys).orderBy(bucket)
    per_bucket = per_bucket.withColumn(
        "__before",
        F.coalesce(F.sum("__cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    for c in lead_cols:
        per_bucket = per_bucket.withColumn(f"__next_first_{c}", F.lead(f"__first_{c}").over(across))
    per_bucket = per_bucket.drop(*[f"__first_{c}" for c in lead_cols])
    out = b.join(per_bucket, [*keys, bucket], "inner")
    out = out.withColumn(seq_name, (F.col("__before") + F.col("__rn")).cast("long"))
    for c in lead_cols:
        out = out.withColumn(
            f"next_{c}",
            F.when(F.col("__rn") == F.col("__cnt"), F.col(f"__next_first_{c}")).otherwise(
                F.col(f"__lead_{c}")
            ),
        )
    drop = [bucket, "__rn", "__cnt", "__before"]
    drop += [f"__lead_{c}" for c in lead_cols] + [f"__next_first_{c}" for c in lead_cols]
    return out.drop(*drop)
