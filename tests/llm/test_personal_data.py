"""Personal data in texts made up for the test: no address or number belongs to anybody."""

import random
import re

import pytest

from dimflow.llm.personal_data import (
    KINDS, added_spans, digits_of, learn_mentions, loose_spans, mentions, passes_luhn, personal_data, strict_spans,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def usable(kind, found):
    digits = digits_of(found)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in found.split(".")),
        "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def number(draw, digits):
    return "".join(draw.choice("0123456789") for _ in range(digits))


def card(draw):
    start = number(draw, 15)
    return next(start + last for last in "0123456789" if passes_luhn(start + last))


def contact(draw, kind):
    """One entity, as it should be written and carelessly."""
    if kind == "email":
        name, host = (number(draw, 4).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(2))
        return f"{name}@{host}.example.com", f"{name} (at) {host} (dot) example (dot) com"
    if kind == "ip":
        parts = [str(draw.randrange(10, 250)) for _ in range(4)]
        return ".".join(parts), "-".join(parts)
    if kind == "card":
        digits = card(draw)
        return digits, ".".join(digits[at : at + 4] for at in range(0, 16, 4))
    area, line = number(draw, 3), number(draw, 4)
    return f"+1 ({area}) 555-{line}", f"{area} 555 {line}"


def filler(draw, count):
    return " ".join(draw.choice("we think that green rivers run by old towns and few know why".split()) for _ in range(count))


def test_strict_spans_equal_those_of_the_patterns():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choice(["@", ".", "-", "+", "_", " ", "(", ")", "a", "b.c", "1", "25", "4111 1111 1111 1111"]) for _ in range(14))
        plain = [
            (at, *found.span()) for at, kind in enumerate(KINDS) for found in re.finditer(PATTERNS[kind], text) if usable(kind, found[0])
        ]
        assert strict_spans(text) == plain
    assert strict_spans("1" * 200_000) == [] and strict_spans("a" * 200_000 + "@") == []


@pytest.fixture(scope="module")
def field(spark):
    draw = random.Random(1)
    texts = [(f"{filler(draw, 30)} {contact(draw, KINDS[at % 4])[0]} {filler(draw, 30)} {number(draw, 16)} {filler(draw, 5)}",) for at in range(600)]
    return learn_mentions(spark.createDataFrame(texts + [(None,), ("",)] + texts[:5], "text string"))


def test_careless_repeats_are_found_and_other_numbers_left_alone(field):
    draw, found, false = random.Random(2), 0, 0
    for at in range(200):
        kind = KINDS[at % 4]
        (proper, careless), (_, stranger) = contact(draw, kind), contact(draw, kind)
        named = f"{filler(draw, 40)} {proper} {filler(draw, 40)} {careless} {filler(draw, 9)}"
        other = f"{filler(draw, 40)} {proper} {filler(draw, 40)} {stranger} {filler(draw, 9)}"
        for text in (named, other):
            (spans,) = added_spans(field, [mentions(text, strict_spans(text))])
            hit = [text[start:end] for place, start, end in spans if KINDS[place] == kind]
            found += text is named and hit == [careless]
            false += text is other and kind != "card" and bool(hit)
    assert found >= 180 and false <= 10


def test_columns_hold_spans_of_whole_texts(spark, field):
    far = "Write to jo@mail.example.com. " + "word " * 50_000 + "That is jo (at) mail (dot) example (dot) com."
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "nothing"), (4, far), (4, far)], "doc_id long, text string")
    rows = docs.select("doc_id", personal_data(docs["text"], field).alias("found")).select("doc_id", "found.*").collect()
    assert [len(row.strict) + len(row.added) for row in sorted(rows)] == [0, 0, 0, 2, 2]
    (added,) = sorted(rows)[-1].added
    assert far[added.start : added.end] == "jo (at) mail (dot) example (dot) com" and added.kind == "email"
    assert docs.limit(0).select(personal_data(docs["text"], field)).count() == 0
    assert list(loose_spans("no numbers here, look at that dot")) == []
    assert not learn_mentions(docs.limit(0)).traits.any()
