"""Find approximate nearest neighbours by inner product in a neighbour graph.

Building (NN-descent, Dong et al., 2011):

1. A sample of vectors serves as centres, the more the larger the table, so that
   blocks stay small.  Each vector joins the blocks of its nearest centres and
   gets its best neighbours within them: the start.
2. Neighbours of a common neighbour are likely neighbours.  Round by round,
   each vector's neighbours, in both directions, are joined at it and compared
   with one another, and each keeps the best it has met, until few change.

Searching is greedy: from the neighbours of its own node in the graph, and the
longest vectors, a query goes on to the neighbours of the best nodes found so far, for some hops.  What
it returns is scored on the original vectors in double precision.

Vectors are scaled to length one by an extra component, so that the largest
inner product and the nearest point are the same.  Equal vectors are one node;
a result lists their ids in order.  Blocks and neighbourhoods over ``BLOCK``
members are split at random, each in its own way, so no task holds more and
vectors kept apart in one can meet in another; every vector is a node.

Vectors that are null, zero, of another length than most, or with null, NaN or
infinite components take no part.  Rows with a null id are left out; ids are
taken to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import arrow_function, materialize

#: The least number of centres.
CENTRES = 128
BLOCKS_PER_VECTOR = 8
NEIGHBOURS = 40
#: Rounds go on, from the least number to the most, while a greater share of the neighbours than ``SETTLED`` is new.
ROUNDS = (2, 8)
SETTLED = 0.05
BLOCK = 4_000
ROWS_PER_TASK = 8_000
#: Nodes that a query goes on from in each hop.
BEAM = 8
HOPS = 2
#: The longest vectors, which tend to have large inner products with any query; each search also starts from them.
ENTRIES = 16

_NEAR = "array<struct<far: float, id: long>>"


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _point(vector: Column, longest: float) -> Column:
    """The vector over the greatest length, and what it lacks to length one, in half precision."""

    @F.arrow_udf("binary")
    def of(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors, "f8") / longest
        rest = np.sqrt(np.maximum(1 - (rows**2).sum(axis=1), 0))
        return pa.array([row.tobytes() for row in np.column_stack([rows, rest]).astype("f2")], pa.binary())

    return of(vector)


def _nearest_centres(point: Column, centres: np.ndarray) -> Column:
    @F.arrow_udf("array<int>")
    def of(points: pa.Array) -> pa.Array:
        far, count = -(_matrix(points, "f2").astype("f4") @ centres.T), min(BLOCKS_PER_VECTOR, len(centres))
        order = np.argpartition(far, count - 1, axis=1)[:, :count]
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    return of(point)


def _dot(kind: str) -> Column:
    @F.arrow_udf("double")
    def of(one: pa.Array, other: pa.Array) -> pa.Array:
        left, right = _matrix(one, kind).astype("f8"), _matrix(other, kind).astype("f8")
        return pa.array((left * right).sum(axis=1))

    return of


def _best_within(most: int):
    """For each member of each group, its ``most`` nearest other members."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).sort_by([("group", "ascending"), ("part", "ascending")])
        group, part, ids = (rows[c].to_numpy() for c in ("group", "part", "id"))
        points = _matrix(rows["point"], "f2").astype("f4")
        new = np.flatnonzero((group[1:] != group[:-1]) | (part[1:] != part[:-1])) + 1
        for start, end in zip([0, *new.tolist()], [*new.tolist(), len(ids)], strict=True):
            count = min(most, end - start - 1)
            if count < 1:
                continue
            own, members = points[start:end], ids[start:end]
            for at in range(0, len(own), 1000):
                far = -(own[at : at + 1000] @ own.T)
                far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
                near = np.argpartition(far, count - 1, axis=1)[:, :count]
                found = pa.StructArray.from_arrays(
                    [pa.array(np.take_along_axis(far, near, 1).ravel()), pa.array(members[near].ravel())], ["far", "id"]
                )
                ends = pa.array(np.arange(0, near.size + 1, count), pa.int32())
                near_lists = pa.ListArray.from_arrays(ends, found)
                yield pa.record_batch([pa.array(members[at : at + 1000]), near_lists], names=["id", "near"])

    return best


def _compared(members: DataFrame, most: int) -> DataFrame:
    """``members(group, id, point)`` → ``(id, near)`` from within each group; large groups are split at random."""
    parts = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    rows = members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("group", "id"), "parts")).drop("parts")
    tasks = members.count() // ROWS_PER_TASK + 1
    rows = rows.withColumn("task", F.pmod(F.xxhash64("group", "part"), F.lit(tasks)))
    return rows.groupBy("task").applyInArrow(_best_within(most), f"id long, near {_NEAR}")


@arrow_function(_NEAR)
def _best(near: pa.Array) -> pa.Array:
    """The nearest of each list, each once, nearest first."""
    far, ids = (near.flatten().field(at).to_numpy(zero_copy_only=False) for at in (0, 1))
    ends, kept = np.cumsum([0, *near.value_lengths().to_pylist()]), []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        once = np.unique(ids[start:end], return_index=True)[1] + start
        kept.append(once[np.argsort(far[once], kind="stable")[:NEIGHBOURS]])
    at = np.concatenate(kept) if kept else np.zeros(0, np.int64)
    found = pa.StructArray.from_arrays([pa.array(far[at], pa.float32()), pa.array(ids[at], pa.int64())], ["far", "id"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, kept)]), pa.int32()), found)


def _merged(near: DataFrame) -> DataFrame:
    """One row per id with the best of all its neighbours."""
    return near.groupBy("id").agg(F.flatten(F.collect_list("near")).alias("near")).select("id", _best("near").alias("near"))


def _both_ways(graph: DataFrame) -> DataFrame:
    """The graph's links ``(group, id)`` in both directions, each once."""
    links = graph.select(F.col("id").alias("group"), F.explode("near.id").alias("id"))
    return links.unionByName(links.select(F.col("id").alias("group"), F.col("group").alias("id"))).distinct()


def _share_new(before: DataFrame, graph: DataFrame) -> float:
    """The share of neighbours in ``graph`` that were not there before."""
    both = graph.join(before.select("id", F.col("near.id").alias("old")), "id", "left")
    new = F.size(F.array_except("near.id", F.coalesce("old", F.array().cast("array<long>"))))
    return both.agg(F.sum(new) / F.sum(F.size("near"))).first()[0] or 0.0


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``nodes(id, point)`` → ``(id, near)``: each node's nearest others found, nearest first."""
    count = nodes.count()
    # Blocks hold half of what they may on average, as some are larger than others.
    wanted = max(CENTRES, 2 * BLOCKS_PER_VECTOR * count // BLOCK)
    some = nodes.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // wanted))) == 0).collect()
    centres = np.array([np.frombuffer(row["point"], "f2") for row in some], "f4")
    blocks = nodes.withColumn("group", F.explode(_nearest_centres(F.col("point"), centres)))
    graph = materialize(_merged(_compared(materialize(blocks, "blocks"), NEIGHBOURS)), "graph")
    for done in range(1, ROUNDS[1] + 1):
        meeting = materialize(_both_ways(graph), "links").join(nodes, "id")
        before, graph = graph, materialize(_merged(graph.unionByName(_compared(meeting, NEIGHBOURS // 4))), "graph")
        if done >= ROUNDS[0] and _share_new(before, graph) <= SETTLED:
            break
    return graph


def _search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, entries: list[int]) -> DataFrame:
    """``queries(query, id)``, each at its own node → ``(query, id, score)`` of the nodes it met."""
    links = materialize(_both_ways(graph), "links")
    # A query has no part in the extra component, so that only inner products count.
    flat = F.concat(F.substring("point", 1, F.length("point") - 2), F.lit(b"\0\0"))
    own = queries.join(nodes, "id").select("query", flat.alias("own"))

    def scored(pairs: DataFrame, hop: int) -> DataFrame:
        found = pairs.join(nodes, "id").join(own, "query")
        return found.select("query", "id", _dot("f2")("point", "own").alias("score"), F.lit(hop).alias("hop"))

    start = F.array_union("near.id", F.array(*[F.lit(e) for e in entries]).cast("array<long>"))
    start = queries.join(graph, "id", "left").select("query", F.explode(F.coalesce(start, F.array(*map(F.lit, entries)))).alias("id"))
    met = materialize(scored(start.join(queries, ["query", "id"], "left_anti"), 0), "met")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    for hop in range(1, HOPS + 1):
        # Of the best nodes met, go on from those that are new since the last hop.
        best = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEAM * hop)
        best = best.where(F.col("hop") == hop - 1).select("query", F.col("id").alias("group"))
        seen = met.select("query", "id").unionByName(queries)
        new = best.join(links, "group").select("query", "id").distinct().join(seen, ["query", "id"], "left_anti")
        met = materialize(met.unionByName(scored(new, hop)), "met")
    return met


def nearest(
    vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest rows found for each row where ``is_query`` holds, itself excepted.

    Returns ``(query_id, rank, <id_col>, score)``; ties go to the smaller id.
    """
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), numbers.alias("numbers"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    usual = rows.groupBy(F.size("numbers").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows.select(
            F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")
        )
    rows = rows.where(F.size("numbers") == usual["n"])

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([np.asarray(x.as_py(), "f8").tobytes() for x in column], pa.binary())

    rows = materialize(rows.select("id", "asks", packed("numbers").alias("vector")), "vectors")
    # Only the first copies of a vector can be among the results; what a task passes on is bounded.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= count + 1)
    copies = materialize(
        copies.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")), "nodes"
    )
    longer = copies.select("id", F.sqrt(_dot("f8")("vector", "vector")).alias("length")).orderBy(F.desc("length"), "id")
    entries = longer.limit(ENTRIES).collect()
    longest = entries[0]["length"]
    nodes = materialize(copies.select("id", _point(F.col("vector"), longest).alias("point")), "points")
    asking = rows.where("asks").select(F.col("id").alias("query"), "vector")
    asking = materialize(asking.join(copies.select("vector", "id"), "vector"), "queries")
    queries = asking.select("query", "id")
    met = _search(queries, nodes, neighbour_graph(nodes), [row["id"] for row in entries]).select("query", "id", "score")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    met = met.withColumn("rank", best).where(F.col("rank") <= 2 * count).select("query", "id").unionByName(queries)
    found = met.join(copies.withColumnRenamed("vector", "other"), "id").drop("id")
    found = found.join(asking.select("query", "vector"), "query").select(
        "query", F.explode("ids").alias("id"), _dot("f8")("other", "vector").alias("score")
    )
    final = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = found.where("id != query").withColumn("rank", final).where(F.col("rank") <= count)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")


ship_by_value(__name__)
