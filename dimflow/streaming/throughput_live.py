"""Throughput milestones computed while an emit log streams in.

Per run the job keeps, in a target table, the records counted so far, the time of the last milestone and the first emit
time.  Each micro-batch counts its emits per millisecond, offsets them by
the stored count, and writes every milestone (each 1,000th record) it
completes, once.  The emit log must arrive in emit-time order, so a batch
never holds records earlier than the previous batch's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow.plans.run_metrics import MILESTONE, _rate, cumulative_per_millisecond, milestones
from dimflow.streaming.target_table import TargetTable

STATE_SCHEMA = "run_id bigint, records bigint, t_last timestamp, t1 timestamp"


MILESTONES = "run_id bigint, total bigint, current double, average double, with_startup double"


def start_throughput(
    spark: SparkSession, emits: DataFrame, runs: DataFrame, out_dir: str, trigger: dict | None = None,
    every: int = MILESTONE,
) -> StreamingQuery:
    """Start the milestone job; milestones go to ``out_dir/milestones``."""
    runs_path = f"{out_dir}/runs"
    runs.select("run_id", "started_at").write.mode("overwrite").parquet(runs_path)
    state = TargetTable(spark, f"{out_dir}/state", STATE_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        prev = state.version(batch_id - 1)
        cum = cumulative_per_millisecond(batch).join(
            prev.select("run_id", F.col("records").alias("before")), "run_id", "left"
        ).withColumn("before", F.coalesce("before", F.lit(0)))
        cum = cum.withColumn("upto", F.col("upto") + F.col("before"))
        ms = milestones(cum, every)
        firsts = batch.groupBy("run_id").agg(F.min("emitted_at").alias("batch_t1"))
        known = prev.select("run_id", "t_last", "t1")
        prev_in_batch = ms.select("run_id", (F.col("k") + 1).alias("k"), F.col("t").alias("t_prev"))
        j = (
            ms.join(prev_in_batch, ["run_id", "k"], "left")
            .join(known, "run_id", "left")
            .join(firsts, "run_id", "left")
            .join(spark.read.parquet(runs_path), "run_id")
        )
        t1 = F.coalesce(F.col("t1"), F.col("batch_t1"))
        t_prev = F.coalesce(F.col("t_prev"), F.col("t_last"), t1)
        total = (F.col("k") * every).cast("long")
        out = j.select(
            "run_id", total.alias("total"),
            _rate(F.lit(every), F.unix_millis("t") - F.unix_millis(t_prev)).alias("current"),
            _rate(total, F.unix_millis("t") - F.unix_millis(t1)).alias("average"),
            _rate(total, F.unix_millis("t") - F.unix_millis("started_at")).alias("with_startup"),
        )
        out.write.mode("overwrite").parquet(f"{out_dir}/milestones/batch_id={batch_id}")
        counts = batch.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.min("emitted_at").alias("batch_t1"))
        last_ms = ms.groupBy("run_id").agg(F.max("t").alias("new_t_last"))
        new_state = (
            prev.join(counts, "run_id", "full")
            .join(last_ms, "run_id", "left")
            .select(
                "run_id",
                (F.coalesce("records", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("records"),
                F.coalesce("new_t_last", "t_last").alias("t_last"),
                F.coalesce("t1", "batch_t1").alias("t1"),
            )
        )
        state.update(batch_id, lambda _: new_state)
        batch.unpersist()

    return (
        emits.writeStream.queryName("throughput_milestones")
        .foreachBatch(step)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_milestones(spark: SparkSession, out_dir: str) -> DataFrame:
    """All milestones so far; the first micro-batch makes their folder, whether it completes one or not."""
    return spark.read.schema(MILESTONES).parquet(f"{out_dir}/milestones").drop("batch_id")
