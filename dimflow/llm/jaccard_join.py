"""Group texts whose shingle sets have a Jaccard similarity of 3/4 or more.

1. Texts with the same set are one from here on.
2. Sets that share a PartEnum signature are candidates; every pair of similar
   sets shares one (see ``part_enum``).  Signatures with the same members are
   one group of candidates.
3. First, a few members of each group are compared with all others.  Large
   groups of near copies become connected by that.  Most groups merely share a
   passage, and no sketches in them allow a similar pair.  They are closed here,
   and their members are not sent again.
4. In open groups that are still apart, each text is compared with the one
   nearest to it by sketch among those it is not linked with.  This connects
   nearly all that belong together, by few pairs, and closes more groups.
5. Then, in each open group that is still apart, the members outside its largest
   linked part are compared with all others, in blocks, so no task holds a large
   group and no pair is left out.

Near copies meet in many groups.  Groups with the same least id are compared
in the same few tasks, which get each member's sketch once.

Pairs are first compared by small sketches, which never rule out a similar
pair, and then exactly, by their whole sets.  Groups are the connected
components of the links found.

Null and empty texts have no shingles and are alone.  Rows with a null id are
left out.  Rows that share an id are one document with several sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm import part_enum
from dimflow.llm.runtime import arrow_function, materialize
from dimflow.operators.components import components

#: Texts that tell which shingles are too common to be of use in signatures; the result is the same with any.
SAMPLE = 8_000
#: A shingle is common if one in so many sampled texts has it.
COMMON = 1_000
BLOCK = 400
PIVOTS = 2
ROWS_PER_TASK = 10_000
#: About how many groups a text is in.  It only decides over how many tasks groups with the same least id are spread.
GROUPS_PER_TEXT = 200
MAP_BITS = 2**23


@arrow_function("struct<n long, digest binary, sketch binary, fine binary>")
def _measured(texts: pa.Array) -> pa.Array:
    sets = part_enum.shingles([text.as_py() or "" for text in texts])
    return pa.StructArray.from_arrays(
        [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([part_enum.sketch(s).tobytes() for s in sets], pa.binary()),
            pa.array([part_enum.sketch(s, finer=2).tobytes() for s in sets], pa.binary()),
        ],
        ["n", "digest", "sketch", "fine"],
    )


@arrow_function("binary")
def _elements(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in part_enum.shingles([text.as_py() or "" for text in texts])], pa.binary())


@arrow_function("array<long>")
def _shingle_array(texts: pa.Array) -> pa.Array:
    sets = part_enum.shingles([text.as_py() or "" for text in texts])
    return pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))


@arrow_function("boolean")
def _alike(one: pa.Array, other: pa.Array) -> pa.Array:
    pairs = zip(one, other, strict=True)
    return pa.array([part_enum.alike(*[np.frombuffer(x.as_py(), np.uint64) for x in pair]) for pair in pairs], pa.bool_())


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Ascending hashes of shingles that many texts of a bounded sample have."""
    some = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    found = texts.join(F.broadcast(some), "id").select(F.explode(_shingle_array("text")).alias("shingle"))
    found = found.groupBy("shingle").count().where(F.col("count") >= max(5, SAMPLE // COMMON)).select("shingle")
    return np.sort(found.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _signatures(text: Column, common: np.ndarray) -> Column:
    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        sets = part_enum.shingles([text.as_py() or "" for text in texts])
        return pa.array([part_enum.signatures(s, common).view(np.int64) for s in sets], pa.list_(pa.int64()))

    return of(text)


def candidate_groups(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """``(group, members, least, id)``: the ids that share a signature and the least of them, each set of ids once."""
    signed = texts.select("id", F.explode(_signatures(F.col("text"), common)).alias("group"))
    # Both uses below need the same rows by group: with equal filters they share one shuffle.
    signed = signed.where("group IS NOT NULL").repartition("group")
    groups = signed.groupBy("group").agg(
        F.count(F.lit(1)).alias("members"), F.min("id").alias("least"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("print")
    )
    once = groups.where("members > 1").groupBy("members", "least", "print").agg(F.min("group").alias("group")).drop("print")
    return signed.join(once, "group").select("group", "members", "least", "id")


def _candidates(pivots: int, nearest: bool):
    """Pairs of members that ask and members that answer, in each cell, whose sizes and sketches allow them to be similar.

    With ``pivots``, only so many members of a cell give pairs; the others tell whether they have any.  With ``nearest``,
    each that asks gives one pair at most.  A cell with pairs that it does not give is open: a row without a pair names its group.
    """

    def pairs(rows: pa.Table, sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("member")
        first, last = (np.searchsorted(sets["member"].to_numpy(), rows["id"].to_numpy(), side) for side in ("left", "right"))
        several = np.repeat(np.arange(len(rows)), last - first)  # rows that share an id have a set each
        place = np.arange(len(several)) - np.repeat(np.cumsum(last - first) - last, last - first)
        rows = rows.take(several).append_column("place", pa.array(place))
        rows = rows.sort_by([(c, "ascending") for c in ("group", "asking", "block", "id")])
        key = np.stack([rows[c].to_numpy() for c in ("group", "asking", "block")])
        ids, label, asks, answers, outside = (rows[c].to_numpy() for c in ("id", "label", "asks", "answers", "outside"))
        known = [np.frombuffer(x.as_py(), np.uint8) for x in sets["sketch"]]
        place = rows["place"].to_numpy()
        n, sketches = sets["n"].to_numpy()[place], [known[at] for at in place.tolist()]
        starts = np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, [len(ids)]])
        found, still_open = [np.zeros((2, 0), np.int64)], set()
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            size, part, own = n[start:end], label[start:end], ids[start:end]
            if (part == part[0]).all() or len(size) == 2 and 100 * size.min() < 75 * size.max():
                continue
            bits = part_enum.fold(sketches[start:end])
            left, others = np.flatnonzero(asks[start:end]), np.flatnonzero(answers[start:end])
            for turn, at in enumerate(left.tolist()):
                right = others
                if not pivots and not nearest:  # two that both ask meet twice
                    right = right[~outside[start:end][right] | (own[right] > own[at])]
                right = right[(part[right] != part[at]) & (100 * np.minimum(size[right], size[at]) >= 75 * np.maximum(size[right], size[at]))]
                apart = np.bitwise_count(bits[right] ^ bits[at]).sum(axis=1, dtype=np.int64)
                allowed = 7 * apart <= size[right] + size[at]
                right = right[allowed]
                if pivots and turn >= pivots:
                    if len(right):
                        still_open.add(int(key[0, start]))
                        break
                    continue
                if nearest and len(right):
                    still_open.add(int(key[0, start]))
                    right = right[[apart[allowed].argmin()]]
                found.append(np.sort(np.stack([np.full(len(right), own[at]), own[right]]), axis=0))
        one, other = np.unique(np.concatenate(found, axis=1), axis=1)
        names = pa.array(sorted(still_open), pa.int64())
        given = pa.table({"a": one, "b": other, "open": pa.nulls(len(one), pa.int64())})
        return pa.concat_tables([given, pa.table({"a": pa.nulls(len(names), pa.int64()), "b": pa.nulls(len(names), pa.int64()), "open": names})])

    return pairs


def cells(members: DataFrame, pivots: int = 0) -> DataFrame:
    """``members`` dealt to cells ``(group, asking, block)`` of about two blocks at most.

    With ``pivots``, the first block of a group asks all.  Else those outside the
    group's largest linked part ask all; within that part there is nothing to find.
    """
    yes, no, first = F.lit(True), F.lit(False), F.lit(0).cast("long")
    blocks = F.ceil(F.col("members") / BLOCK)
    rows = members.withColumn("own", F.pmod(F.xxhash64("id"), blocks))
    every = F.sequence(first, blocks - 1)
    if pivots:
        rows = rows.withColumns({"asking": first, "asks": F.col("own") == 0, "outside": no})
        rows = rows.withColumn("block", F.explode(F.when(F.col("asks"), every).otherwise(F.array("own"))))
        return rows.withColumn("answers", F.col("own") == F.col("block")).drop("own")
    parts = F.ceil(F.col("n_outside") / BLOCK)
    asking = rows.where("outside").withColumns({"asking": F.pmod(F.xxhash64("id"), parts), "asks": yes, "answers": no})
    answering = rows.withColumns({"asking": F.explode(F.sequence(first, parts - 1)), "asks": no, "answers": yes})
    both = asking.withColumn("block", F.explode(every)).unionByName(answering.withColumn("block", F.col("own")))
    return both.drop("own", "n_outside")


def candidate_pairs(members: DataFrame, sets: DataFrame, pivots: int = 0, nearest: bool = False) -> DataFrame:
    """``members(group, members, least, id, label)`` and their ``sets(id, n, sketch)`` → pairs ``(a, b)`` of different labels to be compared.

    Further rows have no pair, but in ``open`` a group that may hold more similar pairs than these.  Without ``pivots``, ``members`` also has ``outside`` and ``n_outside`` as from ``still_apart``.
    """
    rows = cells(members, pivots)
    tasks = rows.count() // ROWS_PER_TASK + 1
    spread = F.ceil(F.col("members") * GROUPS_PER_TEXT / ROWS_PER_TASK)
    share = F.pmod(F.xxhash64("group", "asking", "block"), spread)
    rows = rows.withColumn("task", F.pmod(F.xxhash64("least", share), F.lit(tasks))).drop("members", "least")
    wanted = rows.select(F.col("task").alias("to_task"), F.col("id").alias("member")).distinct()
    sent = wanted.join(sets, F.col("member") == sets["id"]).select("to_task", "member", "n", "sketch")
    compared = rows.groupBy("task").cogroup(sent.groupBy("to_task"))
    return compared.applyInArrow(_candidates(pivots, nearest), "a long, b long, open long").distinct()


def _may_be_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every id in ``ids(id)`` passes and, while they are few, hardly any other.

    It is a bitmap of fixed size, so it may go to every task.  Texts that fail
    the test need no shuffle to find out that they are not wanted.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MAP_BITS)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for at, part in maps.collect():
        bits[(at - 1) * len(part) : at * len(part)] = np.frombuffer(part, np.uint8)

    def passes(places: pa.Array) -> pa.Array:
        number = places.to_numpy() - 1
        return pa.array((bits[number >> 3] >> (number & 7) & 1).astype(bool))

    return lambda id_: F.arrow_udf(passes, "boolean")(F.pmod(F.xxhash64(id_), F.lit(MAP_BITS)) + 1)


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole sets are similar."""
    wanted = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared")
    sets = texts.where(_may_be_in(wanted)(F.col("id"))).join(wanted, "id").select("id", _elements("text").alias("elements"))
    sets = materialize(sets, "shingle_sets")
    one, other = (sets.select(F.col("id").alias(c), F.col("elements").alias(f"set_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").where(_alike("set_a", "set_b")).select("a", "b")


def still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of the groups that ``links`` do not connect, with the least id each is linked with.

    ``outside`` tells who is not in the group's largest linked part, and ``n_outside`` how many are not.
    """
    label = components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    labelled = members.join(label, "id", "left").withColumn("label", F.coalesce("label", "id"))
    parts = labelled.groupBy("group", "label").count()
    apart = parts.groupBy("group").agg(F.max(F.struct("count", "label")).alias("most"), F.sum("count").alias("all"))
    apart = apart.select("group", F.col("most.label").alias("main"), (F.col("all") - F.col("most.count")).alias("n_outside"))
    labelled = labelled.join(apart.where("n_outside > 0"), "group").withColumn("outside", F.col("label") != F.col("main"))
    return labelled.drop("main")


def pairs_in(candidates: DataFrame) -> DataFrame:
    return candidates.where("a IS NOT NULL").select("a", "b")


def in_open_groups(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """``members`` of the groups that ``candidates`` names as open."""
    return members.join(candidates.where("open IS NOT NULL").select(F.col("open").alias("group")).distinct(), "group", "left_semi")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``; ids are whole numbers.

    The component is the least id that links lead to, a document's own included.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sets = materialize(texts.select("id", _measured("text").alias("set")).select("id", "set.*"), "shingle_sketches")
    copied = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copied = materialize(copied.where("copies > 1").drop("copies"), "copied_sets")
    copies = materialize(sets.join(copied, "digest").where("id != first").select("id", "first"), "copies")
    copied = _may_be_in(copies)(F.col("id"))
    single = texts.where(~copied).unionByName(texts.where(copied).join(copies, "id", "left_anti"))
    members = materialize(candidate_groups(single, common_shingles(texts)), "candidate_groups")
    coarse, fine = sets.select("id", "n", "sketch"), sets.select("id", "n", F.col("fine").alias("sketch"))
    first = candidate_pairs(members.withColumn("label", F.col("id")), coarse, PIVOTS)
    first = materialize(first, "first_pairs")
    links = materialize(similar(pairs_in(first), texts), "first_links")
    # A group of several blocks was not seen whole, so it is open in any case.
    large, small = members.where(F.col("members") > BLOCK), members.where(F.col("members") <= BLOCK)
    members = large.unionByName(in_open_groups(small, first))
    apart = materialize(still_apart(members, links), "apart_after_first")
    nearest = materialize(candidate_pairs(apart, coarse, nearest=True), "nearest_pairs")
    links = materialize(links.unionByName(similar(pairs_in(nearest), texts)), "nearest_links")
    members = in_open_groups(apart.select(*members.columns), nearest)
    apart = materialize(still_apart(members, links), "still_apart")
    last = materialize(pairs_in(candidate_pairs(apart, fine)), "last_pairs")
    links = links.unionByName(similar(last, texts))
    links = links.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = components(links).withColumnRenamed("node", "id")
    return sets.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


ship_by_value(__name__)
ship_by_value(part_enum.__name__)
