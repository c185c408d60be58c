"""Prepare dump files incrementally as they land in a folder.

New files are read in splits, their lines numbered and parsed as the batch
parser does.  Per micro-batch the job appends the files' readings, quarantines
bad lines, adds the keys never seen before to the dimension (a key's row comes
from the first file that has it and never changes afterwards), and appends
the readings joined with the dimension.  Each output folder is written per
batch id, so a replayed batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow import session
from dimflow.functions.keys import format_epoch_seconds, prefix_key
from dimflow.sources import dump_text

JOINED_COLUMNS = ["join_key", "_id", "ip", "m_label", "m_max", "m_val", "m_time", "d_desc", "optx_hostname", "device"]


def read_files(spark: SparkSession, folder: str, name: Column | None = None) -> DataFrame:
    """Stream the lines of new files in ``folder``; ``name`` makes a file's name of its ``path``, by default the last part."""
    lines = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return dump_text.found_lines(lines, name)


def _previous(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batches before this one wrote; the first batch has none before it."""
    if batch_id == 0:
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def start_ingest(spark: SparkSession, files: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the incremental preparation; outputs below ``out_dir``."""

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = session.materialize(dump_text.parse_lines(dump_text.number_lines(batch, "arrived_lines")), "parsed_lines")
        dump_text.bad_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/bad_lines/batch_id={batch_id}")
        rows = parsed.where(F.col("status") == dump_text.GOOD).withColumn("join_key", prefix_key(F.col("_id")))
        facts = rows.select(
            "_id", "ip", "m_label", "m_max", "m_val",
            format_epoch_seconds(F.col("m_time")).alias("m_time"), "join_key",
        )
        facts.write.mode("overwrite").parquet(f"{out_dir}/facts/batch_id={batch_id}")
        candidates = (
            rows.where(F.col("join_key").isNotNull())
            .groupBy("join_key")
            .agg(F.min(F.struct("file", "d_desc", "optx_hostname", "device")).alias("d"))
            .select("join_key", "d.d_desc", "d.optx_hostname", "d.device")
        )
        known = _previous(spark, f"{out_dir}/dimension", batch_id)
        new_keys = candidates if known is None else candidates.join(known.select("join_key"), "join_key", "left_anti")
        new_keys.write.mode("overwrite").parquet(f"{out_dir}/dimension/batch_id={batch_id}")
        dimension = spark.read.parquet(f"{out_dir}/dimension").where(F.col("batch_id") <= batch_id).drop("batch_id")
        facts.join(dimension, "join_key", "inner").select(*JOINED_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/joined/batch_id={batch_id}"
        )

    return (
        files.writeStream.queryName("ingest_dump_files")
        .foreachBatch(step)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_joined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/joined").select(*JOINED_COLUMNS)
