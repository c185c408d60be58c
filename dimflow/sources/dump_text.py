"""Parse raw pipe-delimited dump lines under an explicit schema.

Line 1 of each file is the header (a leading byte-order mark is ignored).
A trailing carriage return is removed and lines that are then empty are
skipped.  Fields split on '|'; a field in double quotes may contain '|' and
loses its quotes; an empty field is null.  m_max and m_val are decimal
numbers, m_time decimal epoch seconds whose fraction is dropped; every other
field is text kept exactly (all-digit ids keep their leading zeros).  A line
with other than nine fields, or a number that does not parse, is bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow import session
from dimflow.functions.fence import fence

DUMP_COLUMNS = ["_id", "ip", "m_label", "m_max", "m_val", "m_time", "d_desc", "optx_hostname", "device"]
NUMERIC = {"m_max", "m_val", "m_time"}
BOM = "\ufeff"  # byte-order mark that may open a file
# '|' outside double quotes: an even number of quotes follows it
_SPLIT = r'\|(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

GOOD = "good"
BAD_FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
EMPTY = "empty"
HEADER = "header"


def _clean(line: Column, line_no: Column) -> Column:
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), inner).otherwise(field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line and parse the good ones.

    Adds ``status`` (header, empty, good, field_count or bad_number),
    ``has_bom`` and the nine typed dump columns (null unless good).
    """
    text = _clean(F.col("line"), F.col("line_no"))
    parts = F.split(text, _SPLIT, -1)
    df = lines.withColumn("__text", text).withColumn("__parts", parts)
    fields = {}
    for i, name in enumerate(DUMP_COLUMNS):
        raw = _unquote(F.try_element_at(F.col("__parts"), F.lit(i + 1)))
        fields[name] = F.when(raw != "", raw)
    df = df.select(
        "*",
        *[fields[n].alias(f"__raw_{n}") for n in DUMP_COLUMNS],
    )
    numbers_ok = F.lit(True)
    for n in NUMERIC:
        raw = F.col(f"__raw_{n}")
        numbers_ok = numbers_ok & (raw.isNull() | raw.rlike(_NUMBER))
    # A time that no 64-bit number holds is a bad number too.
    time = F.col("__raw_m_time")
    numbers_ok = numbers_ok & (time.isNull() | time.try_cast("double").try_cast("long").isNotNull())
    status = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("__text") == "", F.lit(EMPTY))
        .when(F.size("__parts") != len(DUMP_COLUMNS), F.lit(BAD_FIELD_COUNT))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .otherwise(F.lit(GOOD))
    )
    df = df.withColumn("status", status)
    good = F.col("status") == GOOD
    typed = []
    for n in DUMP_COLUMNS:
        raw = F.col(f"__raw_{n}")
        if n == "m_time":
            v = raw.try_cast("double").try_cast("long")
        elif n in NUMERIC:
            v = raw.cast("double")
        else:
            v = raw
        typed.append(F.when(good, v).alias(n))
    return fence(df.select(
        "file", "line_no", "line", "status",
        ((F.col("line_no") == 1) & F.col("line").startswith(BOM)).alias("has_bom"),
        *typed,
    ))


def good_rows(parsed: DataFrame) -> DataFrame:
    """Dump rows from good lines: the wide dump's columns and the file."""
    return parsed.where(F.col("status") == GOOD).select("file", *DUMP_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside, with file, line number and reason."""
    return parsed.where(F.col("status").isin(BAD_FIELD_COUNT, BAD_NUMBER)).select(
        "file", "line_no", F.col("status").alias("reason"), "line"
    )


def line_quality(parsed: DataFrame) -> DataFrame:
    """Per file: lines, good, bad, empty and whether the header had a byte-order mark."""
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == GOOD, 1)).alias("good"),
        F.count(F.when(F.col("status").isin(BAD_FIELD_COUNT, BAD_NUMBER), 1)).alias("bad"),
        F.count(F.when(F.col("status") == EMPTY, 1)).alias("empty"),
        F.max("has_bom").alias("has_bom"),
    )


#: Where a line of a text file was found: the file and the split of it.
PLACE = {"path": "_metadata.file_path", "size": "_metadata.file_size", "block": "_metadata.file_block_start"}


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw dump text files as (file, line_no, line) rows; files are read in splits, however large they are."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return number_lines(found_lines(lines), "dump_lines")


def found_lines(lines: DataFrame, name: Column | None = None) -> DataFrame:
    """(file, size, block, line) of a text source, batch or streaming; ``name`` makes the file's name of its ``path``."""
    name = F.regexp_extract("path", "([^/]+)$", 1) if name is None else name
    placed = lines.select(*[F.col(column).alias(alias) for alias, column in PLACE.items()], F.col("value").alias("line"))
    return placed.select(name.alias("file"), "size", "block", "line")


def number_lines(lines: DataFrame, job: str) -> DataFrame:
    """Number the lines of each file from 1.

    A task reads the lines of a split in order, so a line's place in it is
    known at once.  The lines of each split are counted and added up over the
    file, which gives each split its first number.  So are their bytes: Spark
    drops a file's byte-order mark, and where the file is larger by one, the
    first line gets it back.
    """
    placed = session.materialize(lines.withColumn("at", F.monotonically_increasing_id()), job)
    splits = placed.groupBy("file", "size", "block").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("size") - F.sum("bytes").over(Window.partitionBy("file"))  # one less if the last line has no end
    splits = splits.select(
        "file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        missing.isin(len(BOM.encode()), len(BOM.encode()) - 1).alias("marked"),
    )
    numbered = placed.join(splits, ["file", "block"])
    line_no = F.col("before") + F.col("at") - F.col("first") + 1
    line = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BOM), "line")).otherwise(F.col("line"))
    return numbered.select("file", line_no.alias("line_no"), line.alias("line"))
