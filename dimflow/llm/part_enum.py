"""Word shingles of texts, and the PartEnum signatures that similar sets share.

Sets are compared by Jaccard similarity of at least 3/4.  Then the sizes a <= b
of two sets satisfy a >= 3b/4, and they differ in at most (a + b) / 7 elements.

A size band holds sizes up to twice its least one.  Within a band the domain of
all shingles is cut, by hash, into more parts than two sets can have
differences, so at least one part holds the same elements of both (Arasu,
Ganti, Kaushik, 2006).  A signature is a part's number and the hash of what the
set has there.  A set also takes part in the next band if a similar set may lie
there.  Three rules keep signatures few and telling without losing a pair:

* Of a set that may differ from a partner in k elements, only the first k + 1
  parts that are not empty count.  The partner who stops first has k + 1, and
  at most k of them differ.
* Very common shingles are left out of all sets alike.  This never adds
  differences.
* A set with k parts or fewer left (its text is mostly common passages, or it
  is one of very many near copies) gives all of them, and again those of the
  whole set, marked as such, empty ones included if need be.  Two such sets
  meet there, and any other partner is met in the first way.
"""

from __future__ import annotations

import numpy as np

#: Shingles have so many words; a text with fewer is one shingle.
WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MORE = np.uint64(0xBF58476D1CE4E5B9)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True


def mix(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * _MORE
    numbers = (numbers ^ (numbers >> np.uint64(29))) * _ODD
    return numbers ^ (numbers >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, in order, and how many words each text has.

    A word is what stands between white space, with A-Z in lower case.
    """
    data = [text.encode() + b" " for text in texts]
    length, data = np.array([len(x) for x in data]), np.frombuffer(b"".join(data), np.uint8)
    gap = _GAP[data]
    ends = np.flatnonzero(gap)
    starts = np.concatenate([[0], ends[:-1] + 1])
    full = ends > starts
    starts, ends = starts[full], ends[full]
    counts = np.diff(np.searchsorted(starts, np.cumsum(length)), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    # A character counts by itself and its distance from the word's start, so equal words have equal sums.
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    values = _LOWER[data[starts[0] :]].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8))
    values = mix(values)
    values[gap[starts[0] :]] = 0
    return mix(np.add.reduceat(values, starts - starts[0]) + (ends - starts).astype(np.uint64)), counts


def shingles(texts: list[str]) -> list[np.ndarray]:
    """Each text's set of shingles as ascending hashes; empty without words."""
    words, counts = word_hashes(texts)
    runs = np.full(max(len(words) - WORDS + 1, 0), WORDS, np.uint64)
    for at in range(WORDS):
        runs = mix(runs) + words[at : at + len(runs)]
    runs, found, start = mix(runs), [], 0
    for count in counts.tolist():
        if count >= WORDS:
            own = np.sort(runs[start : start + count - WORDS + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = np.full(min(count, 1), count, np.uint64)
            for word in words[start : start + count]:
                own = mix(own) + word
            own = mix(own)
        found.append(own)
        start += count
    return found


def sketch(elements: np.ndarray, finer: int = 0) -> np.ndarray:
    """Bits that each tell whether an odd number of elements falls on them; two to four bits for each element.

    Two sets differ in at least as many elements as their sketches do in bits.
    Each step of ``finer`` doubles the bits, and brings the two numbers closer.
    """
    bits = max(len(elements).bit_length() + 1 + finer, 6)
    counts = np.bincount((elements & np.uint64(2**bits - 1)).astype(np.int64), minlength=2**bits)
    return np.packbits((counts & 1).astype(np.uint8))


def fold(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches of different lengths as rows of the shortest one's length."""
    width = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in sketches]).view(np.uint64)


def alike(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether the intersection of two sets is at least 75 percent of their union."""
    if min(len(one), len(other)) * 100 < 75 * max(len(one), len(other)):
        return False
    both = np.sort(np.concatenate([one, other]))
    common = int((both[1:] == both[:-1]).sum())
    return common > 0 and 100 * common >= 75 * (len(both) - common)


def _band_signatures(elements: np.ndarray, most: int, band: int, mark: int) -> tuple[np.ndarray, bool]:
    """The first ``most`` + 1 signatures of one band; and whether there were as many."""
    parts = int(0.42 * 2 ** (band + 1)) + 8
    part = (mix(elements + np.uint64(band)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    part = part[order]
    new = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    enough = len(new) > most
    sums = np.add.reduceat(mix(elements[order]), new) if len(new) else np.zeros(0, np.uint64)
    found = part[new] if len(new) else np.zeros(0, np.uint64)
    if not enough and mark:
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), found)
        found, sums = np.concatenate([found, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
    signatures = mix(mix(found + np.uint64((band * 2 + mark) << 40)) + sums)
    return (signatures[: most + 1] if enough else signatures), enough


def signatures(elements: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The signatures of a set of ascending hashes; ``common`` are the ascending hashes to leave out."""
    size = len(elements)
    if not size:
        return elements
    rare = elements
    if len(common):
        rare = elements[common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] != elements]
    band, largest = size.bit_length() - 1, 4 * size // 3
    found = []
    for at in {band, largest.bit_length() - 1}:
        most = (size + min(largest, 2 ** (at + 1) - 1)) // 7
        some, enough = _band_signatures(rare, most, at, 0)
        found.append(some)
        if not enough:
            found.append(_band_signatures(elements, most, at, 1)[0])
    return np.concatenate(found)
