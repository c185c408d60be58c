"""Find e-mail addresses, IP addresses, card numbers and phone numbers, written as they should be or not.

Strict patterns find what is plainly one of them.  A skip-chain conditional
random field adds what they miss: its tokens are all mentions that look a little
like personal data ("0984 555 5227", "jo (at) example (dot) com"), in the order
of the text.  Neighbouring mentions share a potential, and so do distant ones
that name the same thing (the same digits, the same address) or a similar one
(the same last digits, the same name).  Loopy belief propagation carries what is
known of one mention to the others, so that a document's mentions of one entity
get one label.  Each mention is linked with the one before it that names the
same, so links grow with the mentions, however often one is repeated.

The field is trained on a bounded sample of texts without labels of their own:
what the strict patterns find in them is right, and so is the same thing written
again, carelessly, elsewhere in the text; a careless mention of something that
the text doesn't name properly is taken for an ordinary number or phrase.

Null and empty texts have no spans.  Rows are treated one by one, texts are
read whole, and equal texts get equal spans.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.shipping import ship_by_value
from dimflow.llm.runtime import arrow_function

KINDS = ["email", "ip", "card", "phone"]
#: Spans count code points from 0; the end is the first that no longer belongs to it.
SPANS = "array<struct<kind:string,start:long,end:long>>"

#: Texts that the field is trained on at most, and the length up to which texts may be chosen.
TRAINING_TEXTS, TRAINING_LENGTH = 3000, 20_000
#: Mentions further apart than so many characters are no neighbours.
NEAR = 80

NAME_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Mentions that may be personal data in some other form.
NUMBER = re.compile(
    r"(?<![0-9A-Za-z])(?:\+?\(?[0-9]{1,4}\)?(?:[ ./-]\(?[0-9]{2,4}\)?){1,6}|[0-9]{7,19})(?![0-9A-Za-z])"
)
SPELLED_AT = re.compile(r" ?[(\[]at[)\]] ?| ?@ ?| at (?=[\w-]{1,63} dot )")
SPELLED_DOMAIN = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]{1,63}){1,5}")
SPELLED_DOT = re.compile(r" ?[(\[]dot[)\]] ?| dot ")


class Mention(NamedTuple):
    start: int
    end: int
    label: int  #: what the strict patterns say: place in KINDS from 1 on, 0 if nothing
    traits: tuple[int, ...]  #: one of TRAITS numbers for each aspect of how it is written and what comes before it
    same: str  #: equal for mentions of the same thing
    similar: str


ASPECTS, TRAITS = 7, 32
LABELS = len(KINDS) + 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    numbers = list(map(int, reversed(digits)))
    return (sum(numbers[::2]) + sum(2 * number - 9 * (number > 4) for number in numbers[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in NAME_LETTERS:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """What is plainly personal data: (place in KINDS, start, end), by kind and start."""
    spans = [(0, *span) for span in emails(text)]
    for found in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in found.groups()]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append((1, *found.span()))
    for found in CARD.finditer(text):
        digits = digits_of(found[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *found.span()))
    return spans + [(3, *found.span()) for found in PHONE.finditer(text) if 9 <= len(digits_of(found[0])) <= 15]


def loose_spans(text: str) -> Iterator[tuple[int, int]]:
    """Where the text may name personal data in some form or other."""
    for found in NUMBER.finditer(text):
        if 7 <= len(digits_of(found[0])) <= 19:
            yield found.span()
    for found in SPELLED_AT.finditer(text):
        start = found.start()
        while start > max(0, found.start() - 64) and text[start - 1] in NAME_LETTERS:
            start -= 1
        if start < found.start() and (domain := SPELLED_DOMAIN.match(text, found.end())):
            yield start, domain.end()


def _described(text: str, start: int, end: int, label: int) -> Mention:
    said = text[start:end]
    before = re.findall(r"\w+", text[max(0, start - 40) : start].lower())[-2:]
    cues = [1 + sum(map(ord, word)) % (TRAITS - 1) for word in before]
    digits = digits_of(said)
    name = SPELLED_AT.search(said)
    if name:
        host = SPELLED_DOT.sub(".", said[name.end() :])
        same = f"{said[: name.start()]}@{host}".lower()
        similar, form = same.split("@")[0] + "@", [1, host.count(".") + 1, said.count(" ") + 1, "@" in said, 0]
    else:
        parts, same, similar = re.split("[^0-9]+", said.strip("+()")), digits[-10:] if len(digits) <= 15 else digits, digits[-7:]
        address = len(parts) == 4 and all(part and int(part) <= 255 for part in parts)
        form = [
            2 + len(digits), min(len(parts), TRAITS - 1), 2 + 2 * ("+" in said) + ("(" in said),
            2 + (len(digits) >= 13 and passes_luhn(digits)), 2 + address + 2 * ("." in said),
        ]
    values = [*map(int, form), *[0] * (2 - len(cues)), *cues]
    return Mention(start, end, label, tuple(at * TRAITS + min(value, TRAITS - 1) for at, value in enumerate(values)), same, similar)


def mentions(text: str, strict: list[tuple[int, int, int]]) -> list[Mention]:
    """The strict spans and what else may be personal data, without overlaps, in the order of the text."""
    free = [(start, end, 0) for start, end in loose_spans(text)]
    if not free:
        return []
    known = sorted((start, end, kind + 1) for kind, start, end in strict)
    taken, done = [], 0
    for start, end, label in known:
        if start >= done:
            taken.append((start, end, label))
            done = end
    ends = np.array([end for _, end, _ in known] or [0])
    starts = np.array([start for start, _, _ in known] or [0])
    reach = np.maximum.accumulate(ends)
    done = 0
    for start, end, label in sorted(free):
        before = int(np.searchsorted(starts, end)) - 1
        if start >= done and (not known or before < 0 or reach[before] <= start):
            taken.append((start, end, label))
            done = end
    return [_described(text, *span) for span in sorted(taken)]


class Graph(NamedTuple):
    """Mentions of many texts, and which of them are linked: neighbours, the same things, similar things."""

    traits: np.ndarray
    labels: np.ndarray
    links: np.ndarray  #: from, to, kind of link


def linked(texts: list[list[Mention]]) -> Graph:
    links, first = [], 0
    for found in texts:
        seen: dict[str, int] = {}
        for at, mention in enumerate(found, first):
            if at > first and mention.start - found[at - first - 1].end <= NEAR:
                links.append((at - 1, at, 0))
            same, similar = seen.get("=" + mention.same), seen.get("~" + mention.similar)
            if same is not None:
                links.append((same, at, 1))
            if similar is not None and similar != same:
                links.append((similar, at, 2))
            seen["=" + mention.same] = seen["~" + mention.similar] = at
        first += len(found)
    every = [mention for found in texts for mention in found]
    return Graph(
        np.array([mention.traits for mention in every], np.int64).reshape(-1, ASPECTS),
        np.array([mention.label for mention in every], np.int64),
        np.array(links, np.int64).reshape(-1, 3),
    )


class Field(NamedTuple):
    """The weights: of each trait for each label, and of two labels for each kind of link."""

    traits: np.ndarray
    links: np.ndarray


def _normal(scores: np.ndarray, axis: tuple[int, ...]) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return scores / scores.sum(axis=axis, keepdims=True)


def beliefs(field: Field, graph: Graph, known: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """How likely each label of each mention is, and each pair of labels of each link, by loopy belief propagation.

    The labels of ``known`` mentions are given.
    """
    own = field.traits[graph.traits].sum(axis=1)
    own[known] = np.where(np.arange(LABELS) == graph.labels[known, None], 0.0, -50.0)
    start, end, kind = graph.links.T
    pair = field.links[kind]
    forth, back = np.zeros((2, len(kind), LABELS))
    for _ in range(rounds):
        total = own.copy()
        np.add.at(total, end, forth)
        np.add.at(total, start, back)
        sent = np.log(_normal(total[start] - back, (1,)) + 1e-30)[:, :, None] + pair
        returned = np.log(_normal(total[end] - forth, (1,)) + 1e-30)[:, None, :] + pair
        forth = 0.5 * forth + 0.5 * np.log(_normal(np.logaddexp.reduce(sent, axis=1), (1,)) + 1e-30)
        back = 0.5 * back + 0.5 * np.log(_normal(np.logaddexp.reduce(returned, axis=2), (1,)) + 1e-30)
    total = own
    np.add.at(total, end, forth)
    np.add.at(total, start, back)
    pairs = (total[start] - back)[:, :, None] + (total[end] - forth)[:, None, :] + pair
    return _normal(total, (1,)), _normal(pairs, (1, 2))


def fit(graph: Graph, steps: int = 150, decay: float = 0.5) -> Field:
    """Weights under which the labels of the graph are likely: gradient steps on the difference to what is expected."""
    field = Field(np.zeros((ASPECTS * TRAITS, LABELS)), np.zeros((3, LABELS, LABELS)))
    if not len(graph.labels):
        return field
    nobody = np.zeros(len(graph.labels), bool)
    start, end, kind = graph.links.T
    squares = [np.full_like(weights, 1e-6) for weights in field]
    for _ in range(steps):
        single, pairs = beliefs(field, graph, nobody)
        single[np.arange(len(single)), graph.labels] -= 1
        pairs[np.arange(len(pairs)), graph.labels[start], graph.labels[end]] -= 1
        gradients = [decay * weights for weights in field]
        for aspect in graph.traits.T:
            np.add.at(gradients[0], aspect, single)
        np.add.at(gradients[1], kind, pairs)
        for weights, gradient, square in zip(field, gradients, squares, strict=True):
            square += gradient**2
            weights -= 0.5 * gradient / np.sqrt(square)
    return field


def _carelessly(kind: int, said: str, draw: random.Random) -> str:
    """The same address or number in a form that the strict patterns don't know."""
    if kind == 0:
        at, dot = draw.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), (" @ ", ".")])
        return said.replace("@", at).replace(".", dot) if " " in dot else said.replace("@", at)
    digits = digits_of(said)
    if kind == 1:
        return said.replace(".", draw.choice(" -"))
    if kind == 2:
        return draw.choice("./").join(digits[at : at + 4] for at in range(0, len(digits), 4))
    digits, gap = digits[-draw.choice([7, 10]) :], draw.choice(" .-")
    return gap.join(filter(None, [digits[:-7], digits[-7:-4], digits[-4:]]))


def taught_mentions(text: str) -> list[list[Mention]]:
    """The mentions of a text, and those of the text with one thing named again and one like it made up."""
    strict = strict_spans(text)
    found = [mentions(text, strict)]
    if not strict:
        return found
    draw = random.Random(len(text))
    kind, start, end = draw.choice(strict)
    other = "".join(draw.choice("0123456789") if letter.isdecimal() else letter for letter in text[start:end])
    if kind == 0:
        other = f"{draw.choice('abcdefgh')}{draw.choice('aeiou')}{other}"
    elif kind == 1:
        other = ".".join(str(draw.randrange(256)) for _ in range(4))
    again, made_up = _carelessly(kind, text[start:end], draw), _carelessly(kind, other, draw)
    blanks = [0, len(text), *(found.start() for found in re.finditer(" ", text) if not start < found.start() < end)]
    place, elsewhere = draw.choice(blanks), draw.choice(blanks)
    if place < elsewhere:
        text = f"{text[:place]} {again} {text[place:elsewhere]} {made_up} {text[elsewhere:]}"
    else:
        text = f"{text[:elsewhere]} {made_up} {text[elsewhere:place]} {again} {text[place:]}"
        place += len(made_up) + 2
    place = place + 1, place + 1 + len(again)
    both = mentions(text, strict_spans(text))
    found.append([mention._replace(label=kind + 1) if place[0] <= mention.start < place[1] else mention for mention in both])
    return found


def learn_mentions(texts: DataFrame) -> Field:
    """Train the field on a sample of ``texts(text)``, TRAINING_TEXTS different ones at most, chosen by hash."""
    usable = texts.where(F.col("text").rlike("[0-9@]") & (F.char_length("text") <= TRAINING_LENGTH))
    usable = usable.select("text", F.xxhash64("text").alias("hash"))
    chosen = usable.select("hash").distinct().orderBy("hash").limit(TRAINING_TEXTS)
    sample = usable.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("text").alias("text"))
    fields = "start long, end long, label long, traits array<long>, same string, similar string"
    names = [field.split()[0] for field in fields.split(", ")]

    @F.arrow_udf(f"array<array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>>")
    def taught(column: pa.Array) -> pa.Array:
        kind = pa.struct(list(zip(names, [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.string(), pa.string()], strict=True)))
        rows = [[[m._asdict() for m in found] for found in taught_mentions(text.as_py())] for text in column]
        return pa.array(rows, pa.list_(pa.list_(kind)))

    rows = sample.select("hash", taught("text").alias("found")).orderBy("hash").collect()
    return fit(linked([[Mention(*mention) for mention in found] for row in rows for found in row.found]))


def added_spans(field: Field, texts: list[list[Mention]]) -> list[list[tuple[int, int, int]]]:
    """Of each text, the mentions that are personal data more likely than not but that no strict pattern found."""
    graph = linked(texts)
    if not len(graph.labels):
        return [[] for _ in texts]
    likely, _ = beliefs(field, graph, graph.labels > 0)
    best, at, result = likely.argmax(axis=1), 0, []
    for found in texts:
        kinds = zip(found, best[at : at + len(found)].tolist(), strict=True)
        result.append([(kind - 1, mention.start, mention.end) for mention, kind in kinds if kind and not mention.label])
        at += len(found)
    return result


def personal_data(text: Column, field: Field) -> Column:
    """A struct: ``strict``, the spans that patterns find, and ``added``, those that the field adds; by kind and start."""
    weights = Field(*field)

    @arrow_function(f"struct<strict:{SPANS},added:{SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        whole = [text.as_py() or "" for text in texts]
        strict = [strict_spans(text) for text in whole]
        added = added_spans(weights, [mentions(text, spans) for text, spans in zip(whole, strict, strict=True)])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        columns = [
            pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in sorted(spans)] for spans in side], kind)
            for side in (strict, added)
        ]
        return pa.StructArray.from_arrays(columns, ["strict", "added"])

    return find(text)


ship_by_value(__name__)
