"""Prepare a wide metric dump: split it into facts and a device dimension,
write both as Avro files, and write their inner join (the canonical result)
sorted by reading id as CSV and JSON lines.  Then publish the prepared tables
as framed records on the two topics, and check the streaming joins against
the canonical result end to end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import session
from dimflow.functions.avro_binary import encode_framed
from dimflow.functions.keys import format_epoch_seconds, prefix_key
from dimflow.plans.enrichment import matched_facts, merge_matched
from dimflow.plans.topics import classify
from dimflow.sources import dump_text, tables
from dimflow.sources.registry import DEVICES_SUBJECT, READINGS_SUBJECT, Registry, load_registry

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"  # Spark's Avro file source, by class name
MAX_DIMENSION_FILES = 16
FACT_COLUMNS = ["_id", "ip", "m_label", "m_max", "m_val", "m_time", "join_key"]
DIM_COLUMNS = ["join_key", "d_desc", "optx_hostname", "device"]
JOINED_COLUMNS = ["join_key", "_id", "ip", "m_label", "m_max", "m_val", "m_time", "d_desc", "optx_hostname", "device"]


@dataclass
class Prepared:
    facts: DataFrame
    dimension: DataFrame

    @property
    def joined(self) -> DataFrame:
        """The canonical result: facts with their key's dimension row."""
        return self.facts.join(self.dimension, "join_key", "inner").select(*JOINED_COLUMNS)


def split_dump(dump: DataFrame) -> Prepared:
    """Facts (every row), the dimension (one row per non-null key) and their join.

    A key whose rows disagree takes the least (d_desc, optx_hostname,
    device) triple, of the first file that has the key if files are known: a
    repeatable choice made by a partial aggregation, so the published
    dimension and the canonical join always agree.
    """
    file = ["file"] if "file" in dump.columns else []
    keyed = dump.withColumn("join_key", prefix_key(F.col("_id")))
    facts = keyed.select(
        "_id", "ip", "m_label", "m_max", "m_val",
        format_epoch_seconds(F.col("m_time")).alias("m_time"), "join_key",
    )
    dimension = (
        keyed.where(F.col("join_key").isNotNull())
        .groupBy("join_key")
        .agg(F.min(F.struct(*file, "d_desc", "optx_hostname", "device")).alias("d"))
        .select("join_key", "d.d_desc", "d.optx_hostname", "d.device")
    )
    return Prepared(facts, dimension)


def write_tables(spark: SparkSession, p: Prepared, out_dir: str) -> Prepared:
    """Write facts and dimension as Avro, and read both back, so that later steps need not prepare them again."""
    p.facts.write.mode("errorifexists").format(AVRO).save(f"{out_dir}/facts")
    (
        p.dimension.repartitionByRange(MAX_DIMENSION_FILES, F.col("device").asc_nulls_first())
        .sortWithinPartitions(F.col("device").asc_nulls_first())
        .write.mode("errorifexists").format(AVRO).save(f"{out_dir}/dimension")
    )
    facts, dimension = (spark.read.format(AVRO).load(f"{out_dir}/{name}") for name in ("facts", "dimension"))
    return Prepared(facts, dimension)


def write_prepared(spark: SparkSession, p: Prepared, out_dir: str) -> DataFrame:
    """Write facts and dimension as Avro, the join as CSV and JSON; never overwrite.

    The join is written once as Parquet, and sorted once for the CSV and JSON
    copies: the sorted rows stay on the executors' disks until both are written.
    Returns the join as written.
    """
    write_tables(spark, p, out_dir).joined.write.mode("errorifexists").parquet(f"{out_dir}/canonical")
    canonical = spark.read.parquet(f"{out_dir}/canonical")
    in_order = canonical.orderBy(F.col("_id").asc_nulls_first()).persist(StorageLevel.DISK_ONLY)
    in_order.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/canonical_csv")
    in_order.write.mode("errorifexists").json(f"{out_dir}/canonical_json")
    in_order.unpersist()
    return canonical.select(*JOINED_COLUMNS)


def prepare_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Split the wide dump, write the outputs, and return the joined rows."""
    session.prepare(spark)
    p = split_dump(tables.read_spread(spark, folder, tables.METRIC_DUMP))
    return write_prepared(spark, p, session.new_run_dir(spark, "prepare_dump"))


def prepare_dump_text(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw dump files, quarantine bad lines, then prepare as for the wide dump."""
    session.prepare(spark)
    parsed = dump_text.parse_lines(tables.read_spread(spark, folder, tables.DUMP_LINES))
    parsed = session.materialize(parsed, "parsed_lines")
    out_dir = session.new_run_dir(spark, "prepare_dump_text")
    dump_text.bad_lines(parsed).write.mode("errorifexists").parquet(f"{out_dir}/bad_lines")
    p = split_dump(dump_text.good_rows(parsed))
    return write_prepared(spark, p, out_dir)


def dump_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw dump file: good, bad and empty lines, and a byte-order mark on the header."""
    session.prepare(spark)
    return dump_text.line_quality(dump_text.parse_lines(tables.read_spread(spark, folder, tables.DUMP_LINES)))


# ------------------------------------------------------------------ publish

def publish_messages(p: Prepared, registry: Registry, dim_version: int = 1, fact_version: int = 1) -> tuple[DataFrame, DataFrame]:
    """Framed messages for the dimension (keyed by join_key) and the facts (no key).

    Dimension rows with a null key are rejected before publishing.
    """
    dim_schema = registry.by_version(DEVICES_SUBJECT, dim_version)
    fact_schema = registry.by_version(READINGS_SUBJECT, fact_version)
    dims = p.dimension.where(F.col("join_key").isNotNull()).select(
        F.lit("devices").alias("topic"),
        F.encode(F.col("join_key"), "UTF-8").alias("key"),
        encode_framed(dim_schema, {c: F.col(c) for c in p.dimension.columns}).alias("value"),
    )
    facts = p.facts.select(
        F.lit("readings").alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_framed(fact_schema, {c: F.col(c) for c in p.facts.columns}).alias("value"),
    )
    return dims, facts


def as_topic(messages: DataFrame, partitions: int, published_at) -> DataFrame:
    """Give messages the topic-table envelope: partition by key hash, unique offsets."""
    part = F.when(
        F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(partitions))
    ).otherwise(F.pmod(F.hash("value"), F.lit(partitions)))
    return messages.select(
        "key", "value", "topic",
        part.cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(published_at).cast("timestamp").alias("timestamp"),
    )


def publish_tables(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Publish the prepared dimension, then the facts, as two topic tables."""
    import datetime as dt

    session.prepare(spark)
    registry = load_registry(tables.read_table(spark, folder, tables.SCHEMA_VERSIONS))
    p = split_dump(tables.read_spread(spark, folder, tables.METRIC_DUMP))
    out_dir = session.new_run_dir(spark, "publish")
    dims, facts = publish_messages(write_tables(spark, p, f"{out_dir}/prepared"), registry)
    as_topic(dims, partitions, dt.datetime.now(dt.timezone.utc)).write.mode("errorifexists").parquet(f"{out_dir}/devices")
    as_topic(facts, partitions, dt.datetime.now(dt.timezone.utc)).write.mode("errorifexists").parquet(f"{out_dir}/readings")
    d = spark.read.parquet(f"{out_dir}/devices")
    r = spark.read.parquet(f"{out_dir}/readings")
    return d.select("topic", "key", "value").unionByName(r.select("topic", "key", "value"))


def reconcile_enriched_to_canonical(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Publish the prepared dump, enrich it both ways, compare with the canonical join."""
    import datetime as dt

    session.prepare(spark)
    registry = load_registry(tables.read_table(spark, folder, tables.SCHEMA_VERSIONS))
    p = split_dump(tables.read_spread(spark, folder, tables.METRIC_DUMP))
    out_dir = session.new_run_dir(spark, "reconcile")
    p = write_tables(spark, p, f"{out_dir}/prepared")
    dims, facts = publish_messages(p, registry)
    start = dt.datetime.now(dt.timezone.utc)
    as_topic(dims, partitions, start).write.mode("errorifexists").parquet(f"{out_dir}/devices")
    as_topic(facts, partitions, start + dt.timedelta(seconds=1)).write.mode("errorifexists").parquet(f"{out_dir}/readings")
    t = classify(
        registry, spark.read.parquet(f"{out_dir}/readings"), spark.read.parquet(f"{out_dir}/devices")
    )
    canonical = session.materialize(p.joined, "canonical")
    matched = session.materialize(matched_facts(t), "matched_facts")
    results = []
    for mode in ("left", "buffered"):
        enriched = merge_matched(t, matched, mode).select(*JOINED_COLUMNS)
        results.append(multiset_difference(canonical, enriched).select(F.lit(mode).alias("mode"), "*"))
    return results[0].unionByName(results[1])


def multiset_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Row counts and multiset differences of two frames with the same columns.

    Rows are grouped with their multiplicities (null equals null), so the
    comparison is one aggregation, not a join of all pairs.
    """
    cols = expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("__e"), F.lit(0).alias("__a")).unionByName(
        actual.select(*cols, F.lit(0).alias("__e"), F.lit(1).alias("__a"))
    )
    g = tagged.groupBy(*cols).agg(F.sum("__e").alias("e"), F.sum("__a").alias("a"))
    return g.agg(
        F.sum("e").cast("long").alias("canonical_rows"),
        F.sum("a").cast("long").alias("enriched_rows"),
        F.sum(F.greatest(F.col("e") - F.col("a"), F.lit(0))).cast("long").alias("missing"),
        F.sum(F.greatest(F.col("a") - F.col("e"), F.lit(0))).cast("long").alias("extra"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# canonical join: the dimension takes each key's least (d_desc,
# optx_hostname, device) triple, nulls first; the tests compare both.

CANONICAL_JOIN_SQL = """
WITH facts AS (
  SELECT substr(_id, 1, 23) AS join_key, _id, ip, m_label, m_max, m_val,
         strftime(make_timestamp(m_time::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') AS m_time
  FROM metric_dump
), dim AS (
  SELECT substr(_id, 1, 23) AS join_key, d_desc, optx_hostname, device
  FROM metric_dump WHERE _id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY substr(_id, 1, 23)
          ORDER BY d_desc ASC NULLS FIRST, optx_hostname ASC NULLS FIRST, device ASC NULLS FIRST) = 1
)
SELECT f.join_key, f._id, f.ip, f.m_label, f.m_max, f.m_val, f.m_time, d.d_desc, d.optx_hostname, d.device
FROM facts f JOIN dim d USING (join_key)
"""


# Reference SQL (DuckDB dialect) for the per-file line report: quoted
# segments are dropped before counting '|'-separated fields, which gives the
# same field count as splitting outside quotes; the tests compare both.

DUMP_LINE_QUALITY_SQL = r"""
WITH cleaned AS (
  SELECT file, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS t
  FROM dump_lines
), split AS (
  SELECT *, string_split(regexp_replace(t, '"[^"]*"', '', 'g'), '|') AS parts FROM cleaned
), classified AS (
  SELECT file, line_no, line,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN t = '' THEN 'empty'
              WHEN len(parts) <> 9 THEN 'bad'
              WHEN NOT ((parts[4] = '' OR regexp_full_match(parts[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                    AND (parts[5] = '' OR regexp_full_match(parts[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                    AND (parts[6] = '' OR regexp_full_match(parts[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))
                   THEN 'bad'
              ELSE 'good' END AS status
  FROM split
)
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE status = 'good') AS good,
       count(*) FILTER (WHERE status = 'bad') AS bad,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       bool_or(line_no = 1 AND starts_with(line, chr(65279))) AS has_bom
FROM classified GROUP BY file
"""

# Reference SQL (DuckDB dialect) for the canonical join of the raw dump
# lines: '|' inside quotes is protected by splitting the line on quotes, then
# lines are classified as above and good rows joined as for the wide dump,
# but that a key's description comes from the first file that has the key.
CANONICAL_JOIN_FROM_LINES_SQL = r"""
WITH cleaned AS (
  SELECT file, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS t
  FROM dump_lines
), protected AS (
  SELECT file, line_no, t,
         array_to_string(list_transform(string_split(t, '"'),
             lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, '|', chr(1)) ELSE x END), '"') AS p
  FROM cleaned
), fields AS (
  SELECT file, line_no, t,
         list_transform(string_split(p, '|'),
             lambda x: replace(regexp_replace(x, '^"(.*)"$', '\1'), chr(1), '|')) AS f
  FROM protected
), good AS (
  SELECT file, nullif(f[1], '') AS _id, nullif(f[2], '') AS ip, nullif(f[3], '') AS m_label,
         CAST(nullif(f[4], '') AS DOUBLE) AS m_max, CAST(nullif(f[5], '') AS DOUBLE) AS m_val,
         CAST(trunc(CAST(nullif(f[6], '') AS DOUBLE)) AS BIGINT) AS m_time,
         nullif(f[7], '') AS d_desc, nullif(f[8], '') AS optx_hostname, nullif(f[9], '') AS device
  FROM fields
  WHERE line_no > 1 AND t <> '' AND len(f) = 9
    AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    AND (f[5] = '' OR regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    AND (f[6] = '' OR regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
), facts AS (
  SELECT substr(_id, 1, 23) AS join_key, _id, ip, m_label, m_max, m_val,
         strftime(make_timestamp(m_time * 1000000), '%Y-%m-%d %H:%M:%S') AS m_time
  FROM good
), dim AS (
  SELECT substr(_id, 1, 23) AS join_key, d_desc, optx_hostname, device
  FROM good WHERE _id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY substr(_id, 1, 23)
          ORDER BY file, d_desc ASC NULLS FIRST, optx_hostname ASC NULLS FIRST, device ASC NULLS FIRST) = 1
)
SELECT f.join_key, f._id, f.ip, f.m_label, f.m_max, f.m_val, f.m_time, d.d_desc, d.optx_hostname, d.device
FROM facts f JOIN dim d USING (join_key)
"""
