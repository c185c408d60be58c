"""Mix sources to target weights under a token budget.

Sources are the leaves of a tree, such as domain, language, source.  The budget
is handed down from the root: each node splits what it has got among its
children by their weights.  A child that has too few tokens gets all it has,
and what it leaves is shared among its siblings by their weights; since no node
is given more than its subtree holds, only what all siblings together lack has
gone to the ancestors' other children.

A leaf repeats its documents up to ``max_epochs`` times, each time in another
seeded order, and gives the longest prefix of that sequence which fits its
budget.  Whole epochs need no order; the last one is split into buckets of its
order, and only sums per bucket and windows within one are computed, so a
source with a third of all rows meets in no single task.

Everything is DataFrame operations.  Documents without id or tokens take no
part.  A null level value is a node like any other.  Ties in the order go to
the smaller id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.runtime import materialize

ROWS_PER_BUCKET = 20_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _node(levels: list[str]) -> Column:
    return F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in levels]), {"ignoreNullFields": "false"})


def _weight(level: str, weights: dict[str, float]) -> Column:
    known = F.lit(1.0)
    for value, weight in weights.items():
        known = F.when(F.col(level).cast("string") == value, F.lit(float(weight))).otherwise(known)
    return known


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: int | None, budget_share: float
) -> DataFrame:
    """``leaves(levels..., room)`` with ``budget``: the tokens each leaf gives.

    ``budget`` is in tokens; if it is null, it is ``budget_share`` of all room.
    """
    weights = {level: weights.get(level, {}) for level in levels}
    for level in levels:
        leaves = leaves.where(_weight(level, weights[level]) > 0)
    whole = F.sum("room").over(Window.partitionBy(F.lit(0)))
    given = leaves.withColumn("given", F.least(whole, F.lit(budget)) if budget is not None else whole * budget_share)
    parent = [F.lit(0)]
    for depth, level in enumerate(levels, 1):
        node = [F.col(c) for c in levels[:depth]]
        children = given.groupBy(*levels[:depth]).agg(F.sum("room").alias("room"), F.first("given").alias("given"))
        children = children.withColumn("weight", _weight(level, weights[level]))
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), level)
        filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        # What a unit of weight gets if exactly the children before this one are filled; the greatest is the true one.
        children = children.withColumn("per_weight", (F.col("given") - filled) / sharing)
        per_weight = F.max("per_weight").over(Window.partitionBy(*parent))
        children = children.withColumn("given", F.least("room", F.col("weight") * per_weight))
        key = _node(levels[:depth])
        given = (
            given.drop("given")
            .withColumn("node", key)
            .join(children.select(key.alias("node"), "given"), "node")
            .drop("node")
        )
        parent = node
    return given.withColumnRenamed("given", "budget")


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    tokens: Column,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """The copies of documents that the mixture takes: id, levels, ``n_tokens`` and ``epoch`` (from 0).

    ``weights`` has for each level the weights of its values; a value that it
    lacks has weight 1, and one with weight 0 is left out.
    """
    names = levels
    levels = [f"level{at}" for at in range(len(names))]
    weights = {level: weights.get(name, {}) for level, name in zip(levels, names, strict=True)}
    rows = docs.select(
        F.col(id_col).alias("id"), *[F.col(n).alias(c) for n, c in zip(names, levels, strict=True)], tokens.alias("n_tokens")
    )
    rows = materialize(rows.where("id IS NOT NULL AND n_tokens > 0").withColumn("leaf", _node(levels)), "mixing")
    leaves = rows.groupBy("leaf", *levels).agg(F.sum("n_tokens").alias("have"), F.count(F.lit(1)).alias("n"))
    leaves = leaf_budgets(leaves.withColumn("room", F.col("have") * max_epochs), levels, weights, budget, budget_share)
    leaves = leaves.select(
        "leaf",
        F.floor((F.col("budget") + 1e-6) / F.col("have")).alias("epochs"),
        (F.col("budget") + 1e-6 - F.col("have") * F.floor((F.col("budget") + 1e-6) / F.col("have"))).alias("rest"),
        (F.col("n") / ROWS_PER_BUCKET + 1).cast("long").alias("buckets"),
    )
    leaves = materialize(leaves, "mixing_budgets")
    placed = (
        rows.join(leaves, "leaf")
        .withColumn("place", F.xxhash64(F.lit(seed), "epochs", "id"))
        .withColumn("bucket", F.pmod("place", "buckets"))
    )
    sums = placed.groupBy("leaf", "bucket").agg(F.sum("n_tokens").alias("before"))
    earlier = Window.partitionBy("leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("before").over(earlier), F.lit(0)))
    within = Window.partitionBy("leaf", "bucket").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    last = placed.withColumn("upto", F.sum("n_tokens").over(within)).join(sums, ["leaf", "bucket"])
    last = last.where(F.col("upto") + F.col("before") <= F.col("rest")).withColumn("epoch", F.col("epochs"))
    whole = rows.join(leaves.where("epochs > 0"), "leaf").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs") - 1))
    )
    given = [F.col(c).alias(n) for n, c in zip(names, levels, strict=True)]
    columns = [F.col("id").alias(id_col), *given, "n_tokens", F.col("epoch").cast("int").alias("epoch")]
    return whole.select(*columns).unionByName(last.select(*columns))
