"""What the text operators share: session settings, table reading, column names.

Texts may be very long, so Python workers get them in small record batches:
what a worker holds is a few hundred texts, however large the input is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import session
from dimflow.sources.tables import read_table

RECORDS_PER_BATCH = 512


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and the batch size for texts."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(RECORDS_PER_BATCH))
    return spark


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The result survives lost executors, is computed once however often it is
    read, and tells the planner its true size.
    """
    path = session.new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_name(base: str) -> str:
    """A column name that no caller's column has."""
    return f"{base}_{uuid.uuid4().hex[:12]}"


def arrow_function(returns: str) -> Callable[[Callable], Callable[..., Column]]:
    """Make a function over Arrow arrays one over columns, when it is called.

    ``arrow_udf`` itself needs a running session, which a module that is being
    imported may not have yet.
    """

    def made(function: Callable) -> Callable[..., Column]:
        @wraps(function)
        def over_columns(*columns: Column | str) -> Column:
            return F.arrow_udf(function, returns)(*columns)

        return over_columns

    return made
