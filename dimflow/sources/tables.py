"""Read the input tables of a data folder.

A data folder holds one Parquet table per name: the wide metric dump, the raw
dump lines, the two recorded topics in message-queue shape, the schema
registry and the run logs of enrichment jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METRIC_DUMP = "metric_dump"
DUMP_LINES = "dump_lines"
READING_MESSAGES = "reading_messages"
DEVICE_CHANGES = "device_changes"
SCHEMA_VERSIONS = "schema_versions"
JOIN_RUNS = "join_runs"
EMIT_LOG = "emit_log"

#: Session setting: into how many partitions batch inputs are dealt before decoding.
INPUT_PARTITIONS = "spark.dimflow.inputPartitions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch input anew over ``spark.dimflow.inputPartitions`` partitions, if the session sets that.

    Decoding is CPU work per message.  Inputs of many file splits need no
    shuffle before it, so by default there is none; set the number where
    tables are small files with a single row group each.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df if partitions is None or df.isStreaming else df.repartition(int(partitions))


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name``, dealt anew if the session asks for it (see ``spread``)."""
    return spread(read_table(spark, folder, name))
