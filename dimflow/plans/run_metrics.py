"""Metrics of enrichment runs from their emit logs.

``join_runs`` holds one row per run (mode, start time); ``emit_log`` one row
per record a run emitted.  The reports replace a console throughput meter
with queries: running counts, stalls, per-run summaries and throughput at
every 1,000th record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow import session
from dimflow.operators.ordering import sequence_by_key
from dimflow.sources import tables

MILESTONE = 1000  # the meter reports every 1,000 records


def _ms(c: str) -> Column:
    return F.unix_millis(F.col(c))


def _rate(records: Column, millis: Column) -> Column:
    """Records per second; null when the interval is zero or unknown."""
    return F.when(millis != 0, records.cast("double") / millis.cast("double") * F.lit(1000.0))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return (
        tables.read_table(spark, folder, tables.JOIN_RUNS),
        tables.read_table(spark, folder, tables.EMIT_LOG),
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: records, first and last emit, start-up delay, rates with and without start-up."""
    runs, log = _inputs(spark, folder)
    per_run = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("emitted_at").alias("first_emit"),
        F.max("emitted_at").alias("last_emit"),
    )
    j = runs.join(per_run, "run_id", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return j.select(
        "run_id", "mode",
        records.alias("records"),
        "first_emit", "last_emit",
        (_ms("first_emit") - _ms("started_at")).alias("startup_ms"),
        _rate(records, _ms("last_emit") - _ms("first_emit")).alias("rate"),
        _rate(records, _ms("last_emit") - _ms("started_at")).alias("rate_with_startup"),
    )


def emit_stalls(spark: SparkSession, folder: str, min_gap_ms: int = 1000) -> DataFrame:
    """Pauses longer than ``min_gap_ms`` between consecutive distinct emit times of a run."""
    _, log = _inputs(spark, folder)
    times = log.select("run_id", "emitted_at").distinct()
    seq = sequence_by_key(times, ["run_id"], ["emitted_at"], "emitted_at", lead_cols=("emitted_at",), unit="hour")
    gap = _ms("next_emitted_at") - _ms("emitted_at")
    return seq.where(gap > min_gap_ms).select(
        "run_id",
        F.col("emitted_at").alias("stall_start"),
        F.col("next_emitted_at").alias("stall_end"),
        gap.alias("gap_ms"),
    )


def running_emit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and second with emits: that second's count and the run's total so far."""
    _, log = _inputs(spark, folder)
    per_sec = log.groupBy("run_id", F.date_trunc("second", "emitted_at").alias("second")).agg(
        F.count(F.lit(1)).alias("emitted")
    )
    w = Window.partitionBy("run_id").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return per_sec.withColumn("total", F.sum("emitted").over(w).cast("long"))


def cumulative_per_millisecond(log: DataFrame) -> DataFrame:
    """Per run and emit millisecond: rows in it (``n``) and rows up to its end (``upto``).

    Counted per millisecond first; the running total is taken per second
    inside each (run, second) and offset by the totals of earlier seconds,
    so no window ever spans a whole run's records.
    """
    per_ms = log.groupBy("run_id", F.col("emitted_at").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    per_ms = per_ms.withColumn("sec", F.date_trunc("second", "t"))
    per_sec = per_ms.groupBy("run_id", "sec").agg(F.sum("n").alias("sec_n"))
    before = Window.partitionBy("run_id").orderBy("sec").rowsBetween(Window.unboundedPreceding, -1)
    per_sec = per_sec.withColumn("sec_before", F.coalesce(F.sum("sec_n").over(before), F.lit(0)))
    inside = Window.partitionBy("run_id", "sec").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    j = per_ms.join(per_sec.select("run_id", "sec", "sec_before"), ["run_id", "sec"])
    return j.select(
        "run_id", "t", "n", (F.col("sec_before") + F.sum("n").over(inside)).cast("long").alias("upto")
    )


def milestones(cum: DataFrame, every: int = MILESTONE) -> DataFrame:
    """(run_id, k, t): the time of the run's (k * every)-th record."""
    first_k = F.floor((F.col("upto") - F.col("n")) / every) + 1
    last_k = F.floor(F.col("upto") / every)
    return cum.where(last_k >= first_k).select(
        "run_id", F.explode(F.sequence(first_k, last_k)).alias("k"), "t"
    )


def throughput_from_log(runs: DataFrame, log: DataFrame, every: int = MILESTONE) -> DataFrame:
    """Throughput milestones of each run: recent rate, average, average with start-up."""
    cum = cumulative_per_millisecond(log)
    ms = milestones(cum, every)
    first = log.groupBy("run_id").agg(F.min("emitted_at").alias("t1"))
    prev = ms.select("run_id", (F.col("k") + 1).alias("k"), F.col("t").alias("t_prev"))
    j = (
        ms.join(prev, ["run_id", "k"], "left")
        .join(first, "run_id")
        .join(runs.select("run_id", "started_at"), "run_id")
    )
    t_prev = F.coalesce(F.col("t_prev"), F.col("t1"))
    total = (F.col("k") * every).cast("long")
    return j.select(
        "run_id",
        total.alias("total"),
        _rate(F.lit(every), F.unix_millis("t") - F.unix_millis(t_prev)).alias("current"),
        _rate(total, F.unix_millis("t") - F.unix_millis("t1")).alias("average"),
        _rate(total, F.unix_millis("t") - F.unix_millis("started_at")).alias("with_startup"),
    )


def throughput_report(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput every 1,000 records of each run."""
    runs, log = _inputs(spark, folder)
    return throughput_from_log(runs, log)


# Reference SQL (DuckDB dialect, tables as views under their names) that
# states what the reports above return; the tests compare both.

RUN_SUMMARY_SQL = """
SELECT r.run_id, r.mode, coalesce(e.records, 0) AS records, e.first_emit, e.last_emit,
       epoch_ms(e.first_emit) - epoch_ms(r.started_at) AS startup_ms,
       CASE WHEN epoch_ms(e.last_emit) - epoch_ms(e.first_emit) <> 0
            THEN coalesce(e.records, 0) / (epoch_ms(e.last_emit) - epoch_ms(e.first_emit)) * 1000.0 END AS rate,
       CASE WHEN epoch_ms(e.last_emit) - epoch_ms(r.started_at) <> 0
            THEN coalesce(e.records, 0) / (epoch_ms(e.last_emit) - epoch_ms(r.started_at)) * 1000.0 END AS rate_with_startup
FROM join_runs r
LEFT JOIN (SELECT run_id, count(*) AS records, min(emitted_at) AS first_emit, max(emitted_at) AS last_emit
           FROM emit_log GROUP BY run_id) e USING (run_id)
"""

EMIT_STALLS_SQL = """
SELECT run_id, stall_start, stall_end, epoch_ms(stall_end) - epoch_ms(stall_start) AS gap_ms
FROM (SELECT run_id, emitted_at AS stall_start,
             lead(emitted_at) OVER (PARTITION BY run_id ORDER BY emitted_at) AS stall_end
      FROM (SELECT DISTINCT run_id, emitted_at FROM emit_log))
WHERE epoch_ms(stall_end) - epoch_ms(stall_start) > 1000
"""

RUNNING_EMIT_COUNT_SQL = """
SELECT run_id, second, emitted,
       sum(emitted) OVER (PARTITION BY run_id ORDER BY second)::BIGINT AS total
FROM (SELECT run_id, date_trunc('second', emitted_at) AS second, count(*) AS emitted
      FROM emit_log GROUP BY ALL)
"""

THROUGHPUT_REPORT_SQL = """
WITH numbered AS (
  SELECT run_id, epoch_ms(emitted_at) AS t,
         row_number() OVER (PARTITION BY run_id ORDER BY emitted_at) AS c
  FROM emit_log
), marks AS (
  SELECT n.run_id, n.c, n.t,
         lag(n.t) OVER (PARTITION BY n.run_id ORDER BY n.c) AS t_prev
  FROM numbered n WHERE n.c % 1000 = 0
), firsts AS (
  SELECT run_id, t AS t1 FROM numbered WHERE c = 1
)
SELECT m.run_id, m.c AS total,
       CASE WHEN m.t - coalesce(m.t_prev, f.t1) <> 0 THEN 1000.0 / (m.t - coalesce(m.t_prev, f.t1)) * 1000 END AS current,
       CASE WHEN m.t - f.t1 <> 0 THEN m.c / (m.t - f.t1) * 1000.0 END AS average,
       CASE WHEN m.t - epoch_ms(r.started_at) <> 0 THEN m.c / (m.t - epoch_ms(r.started_at)) * 1000.0 END AS with_startup
FROM marks m JOIN firsts f USING (run_id) JOIN join_runs r USING (run_id)
"""
