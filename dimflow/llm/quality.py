"""Score texts for quality with a sparse ensemble of rules over text statistics.

1. A text is reduced to statistics that do not depend on its language: shares
   of kinds of characters, lengths and repetition of words and lines.
2. A random forest is grown on a bounded sample of labelled texts, and each
   path from a root is a rule: a conjunction of comparisons with thresholds.
3. A logistic regression with a lasso penalty weighs the rules; most get no
   weight and go.
4. The rest become one Spark column expression over the statistics.

Null and empty texts have the statistics of a text of no characters, all 0.
Statistics cover the whole text, however long it is.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value

STATISTICS = [
    "log_chars", "upper", "digits", "blanks", "points", "symbols", "beyond_ascii", "word_length", "longest_word",
    "words_with_symbol_end", "words_like_the_last", "different_words", "repeated_lines", "line_length",
]

#: A comparison: statistic, whether it is above, threshold.  A rule holds if all of its comparisons do.
Rule = tuple[tuple[int, bool, float], ...]


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    for kind, characters in enumerate(["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r", ".,;:'\"?!-()"], 1):
        kinds[[ord(c) for c in characters]] = kind
    symbols = [b for b in range(33, 127) if not chr(b).isalnum() and kinds[b] == 0]
    kinds[symbols], kinds[128:] = 5, 6
    return kinds


def text_statistics(text: str, kinds: np.ndarray) -> list[float]:
    """The values of STATISTICS for one text."""
    data = text.encode()
    if not data:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(kinds[np.frombuffer(data, np.uint8)], minlength=7)[1:] / len(data)
    words, lines = text.split() or [""], text.split("\n")
    return [
        float(np.log1p(len(text))),
        *shares.tolist(),
        (len(text) - len(words) + 1) / len(words),
        float(np.log1p(len(max(words, key=len)))),
        sum(1 for word in words if word[-1:] in "%*$#&|!~@^_=+<>") / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(words)) / len(words),
        1 - len(set(lines)) / len(lines),
        float(np.log1p(len(text) / len(lines))),
    ]


def statistics(text: Column) -> Column:
    """An array of the values of STATISTICS."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        kinds = _kinds()
        return pa.array([text_statistics(text.as_py() or "", kinds) for text in texts], pa.list_(pa.float64()))

    return of(text)


def rule_column(rule: Rule, stats: Column) -> Column:
    return reduce(and_, [stats[at] > limit if above else stats[at] <= limit for at, above, limit in rule])


def tree_rules(node, path: Rule = ()) -> list[Rule]:
    """The rules of a tree of the forest: the comparisons on the way to each node but the root."""
    rules = [path] if path else []
    if node.subtreeDepth() > 0:
        at, limit = node.split().featureIndex(), float(node.split().threshold())
        rules += tree_rules(node.leftChild(), (*path, (at, False, limit)))
        rules += tree_rules(node.rightChild(), (*path, (at, True, limit)))
    return rules


def learn_rules(
    texts: DataFrame, trees: int = 24, depth: int = 3, lasso: float = 0.002, seed: int = 7
) -> tuple[float, list[tuple[Rule, float]]]:
    """The constant and the weighted rules learned from ``texts(text, label)``, a sample of bounded size.

    With texts of one label only, or none, there are no rules and the constant says that label.
    """
    measured = texts.select("label", statistics(F.col("text")).alias("stats"))
    measured = measured.repartition(1).sortWithinPartitions("label", "stats").cache()  # trees draw rows by their place
    labels = {row["label"] for row in measured.select("label").distinct().collect()}
    if len(labels) < 2:
        return (3.0 if labels == {1} else -3.0 if labels else 0.0), []
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7
    ).fit(measured.select("label", array_to_vector("stats").alias("features")))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())))
    held = F.array(*[rule_column(rule, F.col("stats")).cast("double") for rule in rules])
    weighed = LogisticRegression(
        featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60
    ).fit(measured.select("label", array_to_vector(held).alias("features")))
    measured.unpersist()
    kept = [(rule, w) for rule, w in zip(rules, weighed.coefficients.toArray().tolist(), strict=True) if w]
    return float(weighed.intercept), kept


def quality(stats: Column, model: tuple[float, list[tuple[Rule, float]]]) -> Column:
    """How likely a text with these statistics is good, from 0 to 1."""
    constant, rules = model
    total = reduce(add, [F.when(rule_column(rule, stats), w).otherwise(0.0) for rule, w in rules], F.lit(constant))
    return 1 / (1 + F.exp(-total))


ship_by_value(__name__)
