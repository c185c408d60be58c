"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the split pattern.  Tier one: a minimal
perfect hash over the vocabulary answers whether a whole pre-token is a token,
with one probe and one comparison.  Tier two, for the rest: the pre-token's
bytes form a linked list, and a heap always yields the adjacent pair whose
merge has the lowest rank (the leftmost of equals) until no pair merges.

The vocabulary (tens of thousands of entries, a fixed size) is broadcast once.
Each Python worker keeps the ids of pieces it has met, up to a fixed number of
entries, so frequent words are looked up once per worker.

Null text encodes as the empty text: no ids.  Null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import gc
import re
from array import array
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value

#: White space as Unicode defines it, which is what the split pattern means by \s.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)
#: Pieces remembered per worker, twice over (those in use and those before them): about 200 MB.
REMEMBERED = 500_000

_MASK = (1 << 64) - 1
_MIX = 0x9E3779B97F4A7C15


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: base64 token, blank, rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def perfect_hash(keys: list[bytes]) -> list[tuple[int, int, list[int]]]:
    """A minimal perfect hash: levels of (salt, size, slots), each slot a position in ``keys`` or -1.

    At each level the keys that get a slot of their own stay there and the
    others go on to the next, so a key is found at the first level whose slot
    for it is taken.
    """
    digests = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
    left, levels = np.arange(len(keys)), []
    while len(left):
        salt, size = len(levels) * _MIX & _MASK, len(left) * 3 // 2 + 1
        slot = ((digests[left] ^ np.uint64(salt)) * np.uint64(_MIX) >> np.uint64(24)) % np.uint64(size)
        alone = np.bincount(slot.astype(np.int64), minlength=size)[slot.astype(np.int64)] == 1
        slots = np.full(size, -1)
        slots[slot[alone].astype(np.int64)] = left[alone]
        levels.append((salt, size, slots.tolist()))
        left = left[~alone]
    return levels


def build_tables(ranks: dict[bytes, int]) -> dict:
    """What encoding and decoding look up, from a vocabulary that holds every single byte."""
    tokens = list(ranks)
    by_id = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left, right] = rank
    return {
        "levels": perfect_hash(tokens),
        "tokens": tokens,
        "ids": list(ranks.values()),
        "bytes": [ranks[bytes([b])] for b in range(256)],
        "pairs": pairs,
        "text": np.frombuffer(b"".join(by_id), np.uint8),
        "ends": np.cumsum([0, *map(len, by_id)]),
        "seen": {},
        "older": {},
    }


def whole_token(tables: dict, piece: bytes) -> int | None:
    """Tier one: the id of ``piece`` if it is a token."""
    digest = xxhash.xxh3_64_intdigest(piece)
    for salt, size, slots in tables["levels"]:
        at = slots[(((digest ^ salt) * _MIX & _MASK) >> 24) % size]
        if at >= 0:
            return tables["ids"][at] if tables["tokens"][at] == piece else None
    return None


def merge_bytes(tables: dict, piece: bytes) -> list[int]:
    """Tier two: merge the bytes of ``piece``, lowest rank first.

    ``offer[at]`` is the heap entry of the pair that starts at ``at`` now: its
    rank and place in one number.  Entries of pairs that have changed since
    they were pushed no longer equal it and are passed over.
    """
    rank_of, ids = tables["pairs"].get, list(map(tables["bytes"].__getitem__, piece))
    end = len(ids)
    ids.append(-1)
    offer = [
        -1 if rank is None else rank << 32 | at
        for at, rank in enumerate(map(rank_of, zip(ids, ids[1:], strict=False)))
    ]
    heap = sorted(entry for entry in offer if entry >= 0)
    after, before = list(range(1, end + 2)), list(range(-1, end))
    while heap:
        entry = heappop(heap)
        at = entry & 0xFFFFFFFF
        if offer[at] != entry:
            continue
        other, rank = after[at], entry >> 32
        after[at] = beyond = after[other]
        before[beyond] = at
        ids[at], ids[other] = rank, -1
        offer[other] = offer[at] = -1
        if (new := rank_of((rank, ids[beyond]))) is not None:
            offer[at] = new << 32 | at
            heappush(heap, offer[at])
        first = before[at]
        if first >= 0:
            if (new := rank_of((ids[first], rank))) is None:
                offer[first] = -1
            else:
                offer[first] = new << 32 | first
                heappush(heap, offer[first])
    return [i for i in ids if i >= 0]


def encode_piece(tables: dict, split, text: str) -> bytes:
    """The ids of ``text`` as packed 32-bit integers.

    Pre-tokens that start with a blank are remembered without it.  White space
    is remembered as it is: without its blank it would pass for a line break.
    """
    seen, out = tables["seen"], []
    for found in split(text):
        word = "" if found[0] != " " else found if found.isspace() else found[1:]
        ids = seen.get(word) if word else None
        if ids is None:
            piece = found.encode()
            whole = whole_token(tables, piece)
            ids = array("i", merge_bytes(tables, piece) if whole is None else [whole]).tobytes()
            if word:
                seen[word] = ids
        out.append(ids)
    return b"".join(out)


#: A run of white space that the split pattern would see differently if the text were cut at blanks.
_LONG_RUN = re.compile(r"\s\s(?:\s|\Z)")


def encode_text(tables: dict, split, text: str) -> bytes:
    """Encode ``text``, word by word where cutting before white space cannot change a pre-token.

    A pre-token takes at most one blank, at its start, and a single line break
    is one of its own.  So a text may be cut before each of them unless three
    or more white-space characters meet, or two at its end.
    """
    seen = tables["seen"]
    if len(seen) > REMEMBERED:
        tables["older"], tables["seen"] = seen, (seen := {})
    if _LONG_RUN.search(text):
        return encode_piece(tables, split, text)
    first, *words = text.replace("\n", " \n").split(" ")
    found = list(map(seen.get, words))
    if None in found:
        older = tables["older"]
        for at, ids in enumerate(found):
            if ids is None:
                word = words[at]
                ids = seen.get(word) or older.get(word)
                if ids is None:
                    ids = encode_piece(tables, split, word if word[:1] == "\n" else " " + word)
                found[at] = seen[word] = ids
    return encode_piece(tables, split, first) + b"".join(found)


def decode_lists(tables: dict, ids: pa.ListArray) -> pa.Array:
    """The bytes of each list of ids, copied for the whole batch at once."""
    numbers = ids.flatten().to_numpy().view(np.uint32)  # a negative id is then beyond the vocabulary too
    start = tables["ends"][numbers]
    ends = np.concatenate([[0], np.cumsum(tables["ends"][numbers + np.uint32(1)] - start)])
    places = np.arange(ends[-1]) + np.repeat(start - ends[:-1], np.diff(ends))
    rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
    offsets = pa.py_buffer(ends[rows].astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, pa.py_buffer(tables["text"][places])])


def byte_bpe(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """Two column functions for a vocabulary: ``encode(text)`` → array<int>, ``decode(ids)`` → binary."""
    shared = spark.sparkContext.broadcast(build_tables(ranks))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tables, split = shared.value, regex.compile(pattern).findall
        gc.freeze()  # the tables stay, so the collector need not walk them again and again
        packed = [encode_text(tables, split, text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
        )

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_lists(shared.value, ids)

    return encode, decode


def ids_text(ids: Column) -> Column:
    """The ids in decimal, joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")


ship_by_value(__name__)
