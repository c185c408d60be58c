"""Find toxic texts with a string-kernel support vector machine.

Two words are alike as far as they share subsequences of three characters;
each gap between the characters makes a shared one count less (Lodhi et al.,
2002, with gaps of up to three characters).  So an insult with characters put
in or dots between its letters is still near the plain one.  A sentence is as
toxic as its most toxic word, and a text as its most toxic sentence.

Learning, from a bounded sample of labelled texts:

1. Words that are significantly more frequent in toxic texts stand for what
   makes their sentences toxic; words of clean texts stand for clean ones.
2. Some words of both kinds are landmarks.  The kernel between a word and the
   landmarks gives the word's coordinates (Nyström's method), and a linear
   support vector machine with squared hinge loss is fitted on them; once
   more with the clean words it is most wrong about.
3. A logistic curve turns a text's greatest word score into a probability.

The machine is linear in the kernel and the kernel is linear in the counts of
subsequences.  So landmarks and weights fold into one weight per subsequence,
and scoring a word is a few table lookups, with the same result.

Null and empty texts have no words and get the lowest probability of all.
Words over ``LONGEST`` characters are read in overlapping parts, so no part of
a text is left out.  Letters spelled one by one with blanks between are read
as one word too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import arrow_function

LONGEST = 30
GAPS = [(a, b, 0.7 ** (a + b - 2)) for a in range(1, 5) for b in range(1, 5)]
#: Characters that subsequences are made of: at most so many, the most frequent in toxic words.
ALPHABET = 40
LANDMARKS = 240
#: The least log-likelihood ratio at which a word counts as typical of toxic texts.
SIGNIFICANT = 18.0

_SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
_EDGES = ".,;:!?\"'()[]{}<>|*#$%&~_-=+/\\"


def words_of(text: str) -> set[str]:
    """The distinct words of a text, in lower case, without punctuation at their ends."""
    text = text.lower()
    words = {word.strip(_EDGES) for word in set(text.split())}
    words.update("".join(run.split()) for run in _SPELLED.findall(text))
    long = [word for word in words if len(word) > LONGEST]
    words.difference_update(long)
    step = LONGEST // 2
    words.update(word[at : at + LONGEST] for word in long for at in range(0, len(word) - step, step))
    return words


def letters(words: list[str], alphabet: str) -> np.ndarray:
    """A row for each word: its characters' places in ``alphabet`` from 2, 1 at both ends, 0 for others and beyond."""
    width = LONGEST + 2
    points = np.array([f"\x01{word}\x01" for word in words], dtype=f"<U{width}").view(np.uint32).reshape(-1, width)
    place = np.zeros(65536, np.int32)
    place[1] = 1
    place[[ord(c) for c in alphabet]] = np.arange(2, len(alphabet) + 2)
    return place[np.minimum(points, 65535)]


def subsequences(rows: np.ndarray, base: int) -> Iterable[tuple[float, np.ndarray]]:
    """For each pair of gaps, its weight and each word's subsequences as numbers below ``base`` cubed.

    A subsequence with a character outside the alphabet gets a number whose weight is always 0.
    """
    width = rows.shape[1]
    for first, second, weight in GAPS:
        a, b, c = rows[:, : width - first - second], rows[:, first : width - second], rows[:, first + second :]
        yield weight, np.where((a > 0) & (b > 0) & (c > 0), (a * base + b) * base + c, 0)


def lengths_norm() -> np.ndarray:
    """What a word's sums are divided by, for each length: the norm of as many different subsequences."""
    sizes = np.arange(LONGEST + 1)[:, None] + 2
    total = sum(np.maximum(sizes - a - b, 0) * weight**2 for a, b, weight in GAPS)
    return np.sqrt(np.maximum(total, 1e-9))[:, 0]


def word_scores(words: list[str], alphabet: str, weights: np.ndarray) -> np.ndarray:
    """The score of each word, or for a matrix of weights one for each of its columns."""
    rows, base = letters(words, alphabet), len(alphabet) + 2
    norm = lengths_norm()[[len(word) for word in words]]
    total = sum(gap * weights[numbers].sum(axis=1) for gap, numbers in subsequences(rows, base))
    return (total.T / norm).T


def fit_svm(points: np.ndarray, signs: np.ndarray, share: np.ndarray, penalty: float = 2e-5) -> np.ndarray:
    """The weights of a linear machine with squared hinge loss; the last is the constant's.

    ``share`` is each point's part in the loss.  Newton's steps settle after a few rounds.
    """
    points = np.hstack([points, np.ones((len(points), 1))])
    ridge = np.eye(points.shape[1]) * penalty
    ridge[-1, -1] = 1e-9
    weights, inside = np.zeros(points.shape[1]), None
    for _ in range(50):
        now = signs * (points @ weights) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        used = points[inside] * share[inside, None]
        weights = np.linalg.solve(ridge + used.T @ points[inside], used.T @ signs[inside])
    return weights


def fit_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and constant of the logistic curve from scores to labels, with a little ridge."""
    points, at = np.stack([scores, np.ones(len(scores))], axis=1), np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(points @ at, -30, 30)))
        slope = points.T @ (labels - chance) - 1e-2 * at
        step = np.linalg.solve(points.T @ (points * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2), slope)
        at += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def gapped(words: list[str]) -> list[str]:
    """Each word as people disguise it: with a character put in, and with dots between the letters."""
    return [way for w in words for way in (w[: len(w) // 2] + "x" + w[len(w) // 2 :], ".".join(w)[:LONGEST])]


@arrow_function("array<string>")
def _words(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(words_of(text.as_py() or "")) for text in texts], pa.list_(pa.string()))


def typical_words(texts: DataFrame) -> tuple[dict[str, int], list[str]]:
    """The words typical of toxic texts, most significant first, with how many have them; and words of clean texts."""
    n = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return {}, []
    counts = texts.select("label", F.explode(_words("text")).alias("word")).where("length(word) > 2")
    counts = counts.groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    both, log = F.col("a") + F.col("b"), lambda x, y: F.when(x > 0, x * F.log(x / y)).otherwise(0.0)
    share = toxic / (toxic + clean)
    ratio = 2 * (log(F.col("a"), both * share) + log(F.col("b"), both * (1 - share)))
    counts = counts.withColumn("ratio", ratio).cache()
    bad = counts.where((F.col("ratio") >= SIGNIFICANT) & (F.col("a") > both * share))
    bad = {row["word"]: row["a"] for row in bad.orderBy(F.desc("ratio"), "word").limit(2000).collect()}
    good = counts.where("b > 0").orderBy(F.xxhash64("word")).limit(40_000).select("word").collect()
    frequent = counts.where("b > 0").orderBy(F.desc("b"), "word").limit(5_000).select("word").collect()
    counts.unpersist()
    return bad, sorted({row["word"] for row in good + frequent} - bad.keys())


def toxicity_model(texts: DataFrame) -> dict:
    """Learn from ``texts(text, label)``, a sample of bounded size; label 1 is toxic.

    Without texts of both labels, or without typical words, every text gets
    the share of toxic ones.
    """
    texts = texts.cache()
    typical, good = typical_words(texts)
    bad = list(typical)
    if not bad or not good:
        share = texts.agg(F.avg("label")).first()[0] or 0.0
        texts.unpersist()
        return {"alphabet": "", "weights": np.zeros(8), "curve": (0.0, float(np.log((share + 1e-4) / (1 - share + 1e-4))))}
    seen = "".join(bad)
    alphabet = "".join(sorted(sorted({c for c in seen if 1 < ord(c) < 65535}, key=lambda c: (-seen.count(c), c))[:ALPHABET]))
    base = len(alphabet) + 2
    landmarks = bad[: LANDMARKS // 2] + good[:: len(good) // (LANDMARKS // 2) + 1]
    table = np.zeros((base**3, len(landmarks)), np.float32)
    norm = lengths_norm()
    for gap, numbers in subsequences(letters(landmarks, alphabet), base):
        for at, found in enumerate(numbers):
            np.add.at(table[:, at], found, gap / norm[len(landmarks[at])])
    table[0] = 0
    values, vectors = np.linalg.eigh(word_scores(landmarks, alphabet, table).astype(float))
    kept = values > 1e-4
    root = vectors[:, kept] / np.sqrt(values[kept])
    coordinates = lambda words: np.vstack([word_scores(words[i : i + 500], alphabet, table) for i in range(0, len(words), 500)]) @ root
    positive = coordinates(bad + gapped(bad[:100]))
    # A word counts as often as texts have it; a disguised one a fifth of that, on average.
    often = np.array([*typical.values(), *[typical[w] / 5 for w in bad[:100] for _ in range(2)]], float)
    negative = good[:: len(good) // 3000 + 1]
    for _ in range(2):
        points = np.vstack([positive, coordinates(negative)])
        signs = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        share = np.concatenate([often / often.sum(), np.full(len(negative), 1 / len(negative))])
        machine = fit_svm(points, signs, share)
        weights = np.append((table @ (root @ machine[:-1])), machine[-1])
        hardest = np.argsort(-word_scores(good, alphabet, weights[:-1]))[:2000]
        negative = sorted({*negative, *(good[i] for i in hardest)})
    model = {"alphabet": alphabet, "weights": weights.astype(np.float32), "curve": (1.0, 0.0)}
    found = texts.select("label", word_score(F.col("text"), model).alias("score")).toPandas()
    model["curve"] = fit_curve(found["score"].to_numpy(), found["label"].to_numpy(float))
    texts.unpersist()
    return model


def word_score(text: Column, model: dict) -> Column:
    """The greatest score of a text's words; without words, -3."""
    alphabet, weights, constant = model["alphabet"], model["weights"][:-1], float(model["weights"][-1])

    @F.arrow_udf("double")
    def greatest(texts: pa.Array) -> pa.Array:
        found = [words_of(text.as_py() or "") for text in texts]
        words = sorted(set().union(*found))
        score = {}
        for at in range(0, len(words), 4096):
            part = words[at : at + 4096]
            score.update(zip(part, (word_scores(part, alphabet, weights) + constant).tolist(), strict=True))
        return pa.array([max(map(score.__getitem__, own), default=-3.0) for own in found], pa.float64())

    return greatest(text)


def toxicity(text: Column, model: dict) -> Column:
    """How likely ``text`` is toxic, from 0 to 1."""
    slope, constant = model["curve"]
    return 1 / (1 + F.exp(-(word_score(text, model) * slope + constant)))


ship_by_value(__name__)
