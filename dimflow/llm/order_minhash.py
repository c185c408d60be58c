"""Fingerprints of texts that are sensitive to edit distance: Order MinHash.

A text's k-mers are numbered by occurrence, so that all of them differ.  For
each of ``SKETCHES`` hash orders, the least ``TUPLE`` k-mers are taken, put
back into their order in the text and hashed together.  The share of equal
hashes tells how alike two texts are: it falls when k-mers are lost, and also
when they change their order (Marçais et al., 2019).

The orders are derived from one hash.  Each k-mer belongs to one order and
comes first there; the others follow by a hash of that order's own.  So a long
text is hashed and filtered once, and only texts with few k-mers per order
need the rest of it; the result is the same.

A text shorter than a k-mer is filled up to one.  Null is the empty text.  Equal texts
have equal fingerprints.  Texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import arrow_function

#: Characters in a k-mer, and hashes in a fingerprint: powers of two.
KMER = 8
SKETCHES = 64
TUPLE = 2

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MORE = np.uint64(0xBF58476D1CE4E5B9)
_LAST = np.uint64(2**64 - 1)
_SEEDS = np.arange(SKETCHES, dtype=np.uint64) * _ODD


def _mix(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * _MORE
    return numbers ^ (numbers >> np.uint64(29))


def _sorted_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in ascending order without their last bits, and the place of each."""
    bits = np.uint64(len(hashes).bit_length())
    both = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    return both >> bits, (both & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)


def kmer_hashes(text: str) -> np.ndarray:
    """A hash for each k-mer of the text and its occurrence number, by place."""
    hashes = np.frombuffer(text.encode("utf-32-le").ljust(4 * KMER, b"\0"), np.uint32).astype(np.uint64)
    for size in (2**step for step in range(KMER.bit_length() - 1)):  # two halves make a k-mer
        hashes = _mix(hashes[:-size]) + hashes[size:]
    hashes = _mix(hashes)
    same, places = _sorted_places(hashes)
    again = np.flatnonzero(same[1:] == same[:-1]) + 1
    if len(again):
        # Within a run of equal k-mers, each is one further from the last place that starts a run.
        start = np.ones(len(again), bool)
        start[1:] = again[1:] != again[:-1] + 1
        number = np.arange(len(again))
        number -= np.maximum.accumulate(np.where(start, number, 0)) - 1
        hashes[places[again]] += number.astype(np.uint64) * _ODD
    return _mix(hashes)


def sketches(text: str) -> np.ndarray:
    """The text's SKETCHES hashes of 16 bits."""
    hashes = kmer_hashes(text)
    least, places = _sorted_places(hashes)
    bits = np.uint64(64 - len(hashes).bit_length() - (SKETCHES - 1).bit_length())
    first = np.searchsorted(least, np.arange(SKETCHES + 1, dtype=np.uint64) << bits)
    members, taken = np.diff(first), min(TUPLE, len(hashes))
    chosen = places[np.minimum(first[:-1, None] + np.arange(taken), len(hashes) - 1)]
    for at in np.flatnonzero(members < taken):  # only if the text has few k-mers
        others = _mix(hashes + _SEEDS[at])
        others[places[first[at] : first[at + 1]]] = _LAST
        chosen[at, members[at] :] = np.argsort(others, kind="stable")[: taken - members[at]]
    tuples = np.zeros(SKETCHES, np.uint64)
    for column in np.sort(chosen, axis=1).T:
        tuples = _mix(tuples * _ODD + hashes[column])
    return (tuples >> np.uint64(48)).astype(">u2")


@arrow_function("string")
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([sketches(text.as_py() or "").tobytes().hex() for text in texts], pa.string())


@arrow_function("double")
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    whole = [(bytes.fromhex(a), bytes.fromhex(b)) if a and b else None for a, b in pairs]
    return pa.array([pair and float((np.frombuffer(pair[0], "u2") == np.frombuffer(pair[1], "u2")).mean()) for pair in whole])


def fingerprint(text: Column) -> Column:
    """The sketches of ``text`` in hexadecimal, four digits each."""
    return _fingerprint(text)


def likeness(left: Column, right: Column) -> Column:
    """The share of sketches that two fingerprints have in common, from 0 to 1; null if one is null."""
    return _likeness(left, right)


ship_by_value(__name__)
