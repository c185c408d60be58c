"""Token alignment against a walk over both token lists, byte by byte."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from dimflow.llm import token_alignment
from dimflow.llm.token_alignment import Aligner, ByteLevel, Pieces, align_documents

TEXTS = [
    None, "", " ", "a", "Hello world, hello tokens!", "Hello world, hello tokens!", "  two  blanks\n\nand lines\t",
    "naïve café 東京 🙂", "<|endoftext|> and </s> are plain text", " odd spaces", "ﬁne ligatures", "x" * 5000,
    "a" + " " * 200_000 + "b",
]


def test_byte_level_ids_equal_those_of_the_definition(files):
    draw, plain = random.Random(4), Tokenizer.from_str(files[0])
    plain.encode_special_tokens = True
    letters = "abcXYZ 019 \t\n\r.,'s't're é\u3000東🙂\x1c\x85\u200b"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(20_000)]
    expected = [found.ids for found in plain.encode_batch([" " + text for text in texts], add_special_tokens=False)]
    assert ByteLevel(files[0]).encode(texts) == expected


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as definition:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
            return definition.read(), model.read()


def plain_alignment(files, texts):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum and the groups."""
    aligner, found, count = Aligner(ByteLevel(files[0]), Pieces(files[1])), [], Counter()
    for text in texts:
        (first,), (second,) = aligner.encode([text or ""])
        owner = [[at for at, i in enumerate(ids) for _ in side.tokens[i]] for ids, side in zip((first, second), aligner.sides)]
        links = sorted(set(zip(*owner)))
        pairs, groups, a, b = [(first[x], second[y]) for x, y in links], [], [], []
        for at, (x, y) in enumerate(zip(*owner)):
            a, b = a + [x] * (x not in a), b + [y] * (y not in b)
            if at + 1 == len(owner[0]) or (owner[0][at + 1] != x and owner[1][at + 1] != y):
                groups.append(",".join(str(first[i]) for i in a) + "|" + ",".join(str(second[i]) for i in b))
                a, b = [], []
        count.update(set(pairs))
        found.append((len(first), len(second), pairs, groups))
    most = {}
    for (x, _), documents in count.items():
        most[x] = max(most.get(x, 0), documents)
    return [
        (n_a, n_b, len(groups), len(pairs), sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs), ";".join(groups))
        for n_a, n_b, pairs, groups in found
    ]


@pytest.mark.parametrize("links_in_a_block", [1, 2_000_000])
def test_alignment_equals_a_plain_walk(spark, files, monkeypatch, links_in_a_block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", links_in_a_block)
    docs = spark.createDataFrame([(at, text, "x") for at, text in enumerate(TEXTS)], "doc_id long, text string, block string")
    rows = align_documents(docs, *files).select("doc_id", "block", "alignment.*").collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(row[name] for name in names) for row in sorted(rows)] == plain_alignment(files, TEXTS)
    assert align_documents(docs.limit(0), *files).count() == 0
