"""Drop lines that many documents share, keeping each in one document.

Every line is reduced to a key: white space stripped at both ends, A-Z in
lower case.  Long enough keys are hashed to 128 bits and counted once per
document.  A key found in ``min_documents`` documents or more loses all its
lines, except in the document with the largest id that holds it.  The
remaining lines are put together again in their order.

Only hashes are exploded and counted, with a map-side combine, so a line that
a third of all documents share is one counter per task.  Documents meet the
hashes they must drop in one join on their id.

Null or empty text is one empty line, which is never dropped.  Rows that share
an id count as one document, and all of them keep the lines that their id holds.
Rows with a null id stay as they are and count nowhere.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import materialize, own_name

_SPACE = b" \t\n\v\f\r"


def line_hash(line: bytes, min_length: int) -> bytes | None:
    """The hash of the line's key, or null if the key is shorter than ``min_length`` code points."""
    key = line.strip(_SPACE).lower()
    if len(key) < min_length or len(key.decode()) < min_length:
        return None
    return xxhash.xxh3_128_digest(key)


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 40, min_documents: int = 5,
    counts: tuple[str, str] = ("n_lines", "n_dropped"),
) -> DataFrame:
    """``docs`` with the shared lines gone from the text, and how many lines each text had and lost.

    Columns of ``docs`` with the names of these ``counts`` are replaced.
    """

    @F.arrow_udf("array<binary>")
    def hashes(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            lines = (text.as_py() or "").encode().split(b"\n")
            rows.append(list({h for line in lines if (h := line_hash(line, min_length))}))
        return pa.array(rows, pa.list_(pa.binary()))

    @F.arrow_udf("struct<text string, n_lines long, n_dropped long>")
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts, drops, strict=True):
            text, drop = text.as_py(), set(drop.as_py() or ())
            lines = (text or "").encode().split(b"\n")
            kept = [x for x in lines if line_hash(x, min_length) not in drop] if drop else lines
            rows.append((b"\n".join(kept).decode() if drop else text, len(lines), len(lines) - len(kept)))
        kept_text, n_lines, n_dropped = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept_text, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    key, doc, drop, result = (own_name(x) for x in ("key", "doc", "drop", "result"))
    found = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias(doc), F.explode(hashes(text_col)).alias(key)
    )
    found = materialize(found.distinct(), "line_hashes")
    shared = (
        found.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.max(doc).alias("holder"))
        .where(F.col("n") >= min_documents)
    )
    drops = (
        found.join(shared, key)
        .where(F.col(doc) != F.col("holder"))
        .groupBy(doc)
        .agg(F.collect_set(key).alias(drop))
    )
    kept = docs.join(drops, docs[id_col] == drops[doc], "left").withColumn(result, without(text_col, drop))
    names = [c for c in docs.columns if c not in counts]
    columns = [F.col(f"{result}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in names]
    had, lost = counts
    return kept.select(*columns, F.col(f"{result}.n_lines").alias(had), F.col(f"{result}.n_dropped").alias(lost))


ship_by_value(__name__)
