"""Repeated passages against a search of every start and period."""

import random

from dimflow.llm.word_runs import MIN_PERIODS, MIN_WORDS, find_runs, most_repeated, word_runs


def plain_runs(words):
    """Every maximal stretch with a period, kept if no smaller period holds for all of it."""
    found = []
    for period in range(1, len(words) // MIN_PERIODS + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                length = at - start
                smaller = any(a <= start and a + long >= at for a, long, _ in found)
                if length >= max(MIN_WORDS, MIN_PERIODS * period) and not smaller:
                    found.append((start, length, period))
                start = at - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(draw):
    words, letters = [], draw.choice([1, 2, 3])
    while len(words) < draw.randrange(1, 160):
        part = [b"%d" % draw.randrange(letters) for _ in range(draw.randrange(1, 14))]
        words += part * draw.choice([1, 1, draw.randrange(1, 8)])
    return words


def test_runs_equal_those_of_a_plain_search():
    draw, total = random.Random(5), 0
    for _ in range(1500):
        words = repetitive_words(draw)
        found = word_runs(words)
        assert found == plain_runs(words)
        total += len(found)
    assert total > 500


def test_columns_collapse_repeats_and_name_the_worst_run(spark):
    line = "all work and no play "
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "one  two\tthree", 0), (5, "so " + line * 8 + "end", 0), (6, "a " * 30 + "b " * 40, 0)]
    docs = spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, runs int")
    found = docs.select("doc_id", find_runs(docs["text"]).alias("found"))
    found = found.select("doc_id", "found.*", most_repeated(found["found.runs"]).alias("most")).collect()
    assert len(found) == 7
    result = {row.doc_id: row for row in found}
    assert [result[at].collapsed for at in range(1, 7)] == ["", "", "", "one two three", f"so {line}end", "a b"]
    assert [tuple(run) for run in result[5].runs] == [(1, 40, 5)]
    assert tuple(result[6].most) == (30, 40, 1) and result[4].most is None
    assert docs.limit(0).select(find_runs(docs["text"])).count() == 0
