"""Find passages that repeat themselves word by word, and collapse them.

A run is a stretch of consecutive words in which words ``period`` apart are the
same, which no neighbouring word continues, at least ``MIN_PERIODS`` periods and
``MIN_WORDS`` words long: "no no no ...", or a paragraph pasted again and again.

The method: a suffix automaton of the words, whose suffix links form a tree.
Each prefix of the text is a path in it, from its own state to the root.  A
link-cut tree keeps, for the states of every path, where their words ended last.
Reading a word recolours the path of the new prefix; each differently coloured
segment of it that is met says how many words before the place it ended at last
equal those before the new word.  Where these overlap, the two make squares,
and where the next word no longer agrees, the whole run is known.

Only the stretches of a text whose ``GRAM`` words in a row all occur twice are
read this way: every run lies in one of them, and most texts have none.

Words are what stands between ASCII white space.  Null and empty texts have no
words and no runs.  Rows are treated one by one, so repeated rows get the same
result, and texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import arrow_function

MIN_WORDS = 24
MIN_PERIODS = 3
#: Each sequence of so many words within a run occurs at least twice in it, given the two lengths above.
GRAM = 9

_ODD = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:long,length:long,period:long>>"


def repeated_stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """Where sequences of GRAM words that occur more than once follow each other: (first word, end)."""
    if len(ids) < MIN_WORDS:
        return []
    grams = np.zeros(len(ids) - GRAM + 1, np.uint64)
    for at in range(GRAM):
        grams = (grams ^ (grams >> np.uint64(29))) * _ODD + ids[at : at + len(grams)]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    twice = np.zeros(len(grams) + 2, np.int8)
    twice[order[1:][same] + 1] = 1
    twice[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(twice))
    pairs = zip(edges[::2].tolist(), (edges[1::2] + GRAM - 1).tolist(), strict=True)
    return [(start, end) for start, end in pairs if end - start >= MIN_WORDS]


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix link and the longest length of each state, and the state of each prefix.

    State 1 is the root; 0 stands for none.
    """
    steps, link, longest, prefixes, last = [{}, {}], [0, 0], [0, 0], [], 1
    for word in words:
        new = len(link)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        at = last
        while at and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at:
            there = steps[at][word]
            if longest[there] == longest[at] + 1:
                link[new] = there
            else:
                copy = len(link)
                steps.append(steps[there].copy())
                longest.append(longest[at] + 1)
                link.append(link[there])
                link[there] = link[new] = copy
                while at and steps[at].get(word) == there:
                    steps[at][word] = copy
                    at = link[at]
        prefixes.append(new)
        last = new
    return link, longest, prefixes


def _splay(node: int, parent: list[int], left: list[int], right: list[int], ended: list[int]) -> None:
    """Make ``node`` the root of its segment's tree; the root holds where the segment ended last."""
    above = parent[node]
    while above and (left[above] == node or right[above] == node):
        top = parent[above]
        inner = top and (left[top] == above or right[top] == above)
        if inner:
            turned = above if (left[top] == above) == (left[above] == node) else node
            _rotate(turned, parent, left, right, ended)
        _rotate(node, parent, left, right, ended)
        above = parent[node]


def _rotate(node: int, parent: list[int], left: list[int], right: list[int], ended: list[int]) -> None:
    above = parent[node]
    top = parent[above]
    if left[above] == node:
        moved = left[above] = right[node]
        right[node] = above
    else:
        moved = right[above] = left[node]
        left[node] = above
    if moved:
        parent[moved] = above
    parent[above], parent[node] = node, top
    if top and left[top] == above:
        left[top] = node
    elif top and right[top] == above:
        right[top] = node
    else:
        ended[node] = ended[above]


def runs_within(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of a stretch of words: (start, length, period)."""
    parent, longest, prefixes = suffix_automaton(words)
    states = len(parent)
    left, right, ended = [0] * states, [0] * states, [-1] * states
    found, end = [], len(words) - 1
    for place, node in enumerate(prefixes):
        below, at = 0, node
        while at:
            _splay(at, parent, left, right, ended)
            before = ended[at]
            if before >= 0:
                period, equal = place - before, longest[at]
                if (
                    equal >= (MIN_PERIODS - 1) * period
                    and equal + period >= MIN_WORDS
                    and (place == end or words[place + 1] != words[before + 1])
                ):
                    found.append((before - equal + 1, equal + period, period))
            deeper = right[at]
            if deeper:
                ended[deeper] = before
            right[at] = below
            below, at = at, parent[at]
        ended[below] = place
    return found


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text's words, by start and period."""
    number: dict[bytes, int] = {}
    ids = [number.setdefault(word, len(number)) for word in words]
    found = [
        (start + first, length, period)
        for first, end in repeated_stretches(np.array(ids, np.uint64))
        for start, length, period in runs_within(ids[first:end])
    ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by blanks: of each run its first period stays."""
    if not runs:
        return b" ".join(words)
    kept, done = [], 0
    repeats = sorted((start + period, start + length) for start, length, period in runs)
    for start, end in repeats:
        kept += words[done:start]
        done = max(done, end)
    return b" ".join(kept + words[done:])


@arrow_function(f"struct<runs:{RUNS},collapsed:string>")
def _find_runs(texts: pa.Array) -> pa.Array:
    runs, rest = [], []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        found = word_runs(words)
        runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
        rest.append(collapsed(words, found).decode())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(rest, pa.string())], ["runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """A struct: ``runs``, all runs of ``text`` by start and period, and ``collapsed``, the text without repeats."""
    return _find_runs(text)


def most_repeated(runs: Column) -> Column:
    """The run that holds its period most often; of equals the first, then the shortest. Null if there is none."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


ship_by_value(__name__)
