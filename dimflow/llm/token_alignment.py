"""Align the tokens that two tokenizers make of the same texts, and say how usual their pairings are.

Both tokenizers cut the bytes of a text.  A token of one is linked with each
token of the other that it shares a byte with; where both cut at the same byte,
a group of tokens ends.  A link is the more usual the more documents of the
corpus hold its pair of ids; it is the best of its first id if no pair of that
id is in more.

Each distinct text is cut and aligned once, however many documents have it: the
texts are shuffled whole, and what they add to the counts is weighted by their
copies.  Texts are handled in blocks of bounded size.  A block adds each of its
pairs to the counts once, and gets the totals of just these pairs back, so
neither a frequent pair nor a much copied text gathers in one task.

A text that is null or empty, or that one of the tokenizers does not keep byte
for byte, has no tokens: all its numbers are 0 and its groups the empty text.
Each row is a document, so repeated rows count as often as they occur.  Texts
are read whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.byte_bpe import SPLIT_PATTERN
from dimflow.llm.runtime import materialize, own_name

#: Links in a block of texts, but for a longer last text.
BLOCK_LINKS = 2_000_000

#: Bits of a token id within a pair, and the place of the text in its batch above them.
ID_BITS = 24
_ID, _PAIR = (1 << ID_BITS) - 1, (1 << 2 * ID_BITS) - 1

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = (
    "block long, digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "places array<int>, times array<int>, pairs array<long>, documents array<long>"
)


def byte_of_letter() -> dict[str, int]:
    """The alphabet of byte-level vocabularies: printable bytes stand for themselves, the others for letters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


class ByteLevel:
    """A byte-level BPE tokenizer, from the text of its JSON file.  Texts get a blank in front.

    Its merges must be numbered in the order in which they apply, as usual:
    then ids are all that a faster library needs to make the same tokens.  Only
    very long white space is beyond that library.
    """

    BLANKS = re.compile(r"\s{1000}")

    def __init__(self, definition: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.patient = Tokenizer.from_str(definition)
        self.patient.encode_special_tokens = True
        model, letters = json.loads(definition)["model"], byte_of_letter()
        vocabulary = {token: number for token, number in model["vocab"].items() if set(token) <= letters.keys()}
        merged = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges of the byte-level vocabulary are not numbered in order")
        made = set(merged)
        ranks = {
            bytes(map(letters.__getitem__, token)): number
            for token, number in vocabulary.items()
            if number in made or len(token) == 1
        }
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token
        self.tokenizer = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.patient.encode(" " + text, add_special_tokens=False).ids
            if self.BLANKS.search(text)
            else self.tokenizer.encode_ordinary(" " + text)
            for text in texts
        ]


class Pieces:
    """A SentencePiece tokenizer, from the bytes of its model file.  It puts the blank in front itself."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=model)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(at) else piece.replace("▁", " ").encode()
            for at, piece in enumerate(map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size())))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class Aligner:
    """Aligns batches of texts between two tokenizers."""

    def __init__(self, first, second) -> None:
        self.sides = first, second
        self.sizes = [np.array(list(map(len, side.tokens)), np.int64) for side in self.sides]
        # Each id as text with what follows it: within a group's side, and at its end.
        self.texts = [f"{at}{end}" for at in range(len(first.tokens)) for end in ",|"]
        self.second = len(self.texts)
        self.texts += [f"{at}{end}" for at in range(len(second.tokens)) for end in ",;"]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides, none for texts that one of them changes."""
        both = [side.encode(texts) for side in self.sides]
        for at, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(
                b"".join(map(side.tokens.__getitem__, ids[at])) != whole for side, ids in zip(self.sides, both, strict=True)
            ):
                both[0][at] = both[1][at] = []
        return both[0], both[1]

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Numbers and groups of each text, then all links as (place of the text, pair) in one number, and how often."""
        sides = self.encode(texts)
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in sides]
        starts = [np.cumsum([0, *map(len, side)]) for side in sides]
        ends = [np.cumsum(sizes[numbers]) for sizes, numbers in zip(self.sizes, ids, strict=True)]
        total = int(ends[0][-1]) if len(ends[0]) else 0
        cut = np.zeros((2, total + 1), bool)
        for side in (0, 1):
            cut[side, ends[side]] = True
        # Bytes between two neighbouring cuts belong to one token of each side: they are one link.
        links = np.flatnonzero(cut[0] | cut[1]) if total else np.zeros(0, np.int64)
        is_end = cut[:, links]
        token = np.cumsum(is_end, axis=1) - is_end
        both = is_end[0] & is_end[1]
        group = np.cumsum(both) - both
        text = np.searchsorted(starts[0], token[0], "right") - 1
        count = len(texts)
        numbers = {
            "n_a": np.diff(starts[0]),
            "n_b": np.diff(starts[1]),
            "n_groups": np.bincount(text[both], minlength=count),
            "n_links": np.bincount(text, minlength=count),
        }
        groups = self.groups_text(ids, starts, [group[side] for side in is_end], [both[side] for side in is_end])
        pairs = text << 2 * ID_BITS | ids[0][token[0]] << ID_BITS | ids[1][token[1]]
        return numbers, groups, *np.unique(pairs, return_counts=True)

    def groups_text(self, ids: list, starts: list, group: list, last: list) -> list[str]:
        """Per text, the ids of each group: ``a1,a2|b1;a3|b2,b3``."""
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        order[np.arange(len(ids[0])) + np.searchsorted(group[1], group[0], "left")] = ids[0] * 2 + last[0]
        order[np.arange(len(ids[1])) + np.searchsorted(group[0], group[1], "right")] = self.second + ids[1] * 2 + last[1]
        words = list(map(self.texts.__getitem__, order.tolist()))
        ends = (starts[0] + starts[1]).tolist()
        return ["".join(words[start:end])[:-1] for start, end in zip(ends, ends[1:], strict=False)]


def _blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner, first_block: int) -> Iterator[pa.RecordBatch]:
    """A row for each text and one for each block, which holds the pairs that its texts refer to by place."""
    kind = pa.schema([
        ("block", pa.int64()), ("digest", pa.binary()), ("copies", pa.int64()),
        *[(name, pa.int64()) for name in MEASURES], ("groups", pa.string()),
        ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
        ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64())),
    ])

    def lists(values: np.ndarray, ends: np.ndarray, of: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, of))

    def finished(held: list, block: int) -> Iterator[pa.RecordBatch]:
        pairs, places = np.unique(np.concatenate([links & _PAIR for *_, links, _ in held]), return_inverse=True)
        documents, done = np.zeros(len(pairs), np.int64), 0
        for batch, numbers, groups, links, times in held:
            at, copies = places[done : done + len(links)], batch["copies"].to_numpy()
            text, done = links >> 2 * ID_BITS, done + len(links)
            np.add.at(documents, at, copies[text])
            rows = len(copies)
            ends = np.searchsorted(text, np.arange(rows + 1))
            columns = [
                pa.array(np.full(rows, block)), batch["digest"], batch["copies"], *[pa.array(numbers[name]) for name in MEASURES],
                pa.array(groups, pa.string()), lists(at, ends, pa.int32()), lists(times, ends, pa.int32()),
                pa.nulls(rows, kind.field("pairs").type), pa.nulls(rows, kind.field("documents").type),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=kind)
        whole = {"block": block, "pairs": pairs, "documents": documents}
        yield pa.RecordBatch.from_arrays([pa.array([whole.get(name)], of) for name, of in zip(kind.names, kind.types, strict=True)], schema=kind)

    held, links, block = [], 0, first_block
    for batch in batches:
        aligned = aligner.align(batch["text"].to_pylist())
        held.append((batch.select(["digest", "copies"]), *aligned))
        links += int(aligned[0]["n_links"].sum())
        if links >= BLOCK_LINKS:
            yield from finished(held, block)
            held, links, block = [], 0, block + 1
    if held:
        yield from finished(held, block)


def _align_distinct(texts: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((byte_level, pieces))  # two files of fixed size

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = Aligner(ByteLevel(shared.value[0]), Pieces(shared.value[1]))
        yield from _blocks(batches, aligner, TaskContext.get().partitionId() << 32)

    return texts.mapInArrow(align, _ALIGNED)


def _usual(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Add up the totals of each text's links; both tables belong to one block."""
    places = totals["place"].to_numpy()
    documents, best = np.zeros(places.max(initial=-1) + 1, np.int64), np.zeros(places.max(initial=-1) + 1, np.int64)
    documents[places], best[places] = totals["documents"].to_numpy(), totals["best"].to_numpy().astype(np.int64)
    texts = texts.combine_chunks()
    ends = np.concatenate([[0], np.cumsum(np.asarray(texts["places"].combine_chunks().value_lengths().fill_null(0)))])
    at, times = (np.asarray(texts[name].combine_chunks().flatten()) for name in ("places", "times"))

    def sums(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[ends[1:]] - running[ends[:-1]]

    kept = texts.select(["digest", *MEASURES, "groups"])
    return kept.append_column("n_best", pa.array(sums(times * best[at]))).append_column(
        "count_sum", pa.array(sums(times * documents[at]))
    )


def align_documents(
    docs: DataFrame,
    byte_level: str,
    pieces: bytes,
    groups: Callable[[Column], Column] = lambda text: text,
    into: str = "alignment",
) -> DataFrame:
    """``docs`` with a struct ``into`` (a column of that name is replaced) about the alignment of ``text``.

    ``byte_level`` is the JSON definition of the first tokenizer, ``pieces``
    the model of the second.  The struct holds n_a and n_b (tokens), n_groups,
    n_links, n_best (links that are the best of their first id), count_sum (in
    how many documents each link's pair is, added up) and groups, the ids by
    group, or what the function ``groups`` keeps of that text.
    """
    digest = F.unhex(F.sha2("text", 256))
    texts = docs.where(F.col("text") != "").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = _align_distinct(texts.select("text", digest.alias("digest"), "copies"), byte_level, pieces)
    aligned = materialize(aligned.withColumn("groups", groups(F.col("groups"))), "aligned_texts")

    pairs = aligned.where(F.col("pairs").isNotNull())
    pairs = pairs.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "pair"))
    pairs = pairs.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.documents").alias("documents"))
    totals = pairs.groupBy("pair").agg(F.sum("documents").alias("documents"))
    same_first = Window.partitionBy(F.shiftright("pair", ID_BITS))  # at most as many as the second vocabulary has
    totals = totals.withColumn("best", F.col("documents") == F.max("documents").over(same_first))
    totals = pairs.select(F.col("block").alias("of"), "place", "pair").join(totals.hint("merge"), "pair").drop("pair")

    texts = aligned.where(F.col("pairs").isNull()).drop("copies", "pairs", "documents")
    schema = f"digest binary, {', '.join(f'{name} long' for name in MEASURES)}, groups string, n_best long, count_sum long"
    measured = texts.groupBy("block").cogroup(totals.groupBy("of")).applyInArrow(_usual, schema)

    key, found = own_name("digest"), own_name("found")
    numbers = [*MEASURES, "n_best", "count_sum"]
    measured = measured.select(F.col("digest").alias(key), F.struct(*numbers, "groups").alias(found))
    nothing = F.struct(*[F.lit(0).cast("long").alias(name) for name in numbers], F.lit("").alias("groups"))
    joined = docs.withColumn(key, digest).join(measured.hint("merge"), key, "left")
    return joined.withColumn(into, F.coalesce(found, nothing)).drop(key, found)


ship_by_value(__name__)
