"""Runs of repeated words against a search of every start and period."""

import random

import numpy as np
import pytest

from strata.llm.repetitions import find_runs, repeated_runs, run_digests


def every_run(words, repeats, least):
    """All maximal runs as (start, length, smallest period)."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(least, repeats * period) and i > start:
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("repeats, least", [(4, 6), (2, 2), (3, 4)])
def test_all_runs_of_random_words_are_found(repeats, least):
    chance = random.Random(repeats)
    for _ in range(1500):
        words = [chance.randrange(chance.choice([1, 2, 3])) for _ in range(chance.randrange(45))]
        if len(words) > 6:
            start, period = chance.randrange(len(words)), chance.randrange(1, 6)
            words[start:] = [words[min(start + i % period, len(words) - 1)] for i in range(len(words) - start)]
        found = [tuple(r) for r in find_runs(np.array(words, dtype=np.uint64), repeats, least).tolist()]
        assert found == every_run(words, repeats, least), words


def test_texts_keep_one_period_of_each_run(spark):
    rows = [
        (1, "so it goes on " + "and on " * 4 + "until it stops", "x"),
        (2, "No no NO no no no no no no", "x"),  # case counts
        (None, None, "x"),
        (3, "  \t\n ", "x"),
        (3, "a b c a b c a b c", "x"),  # three periods are too few
        (3, "a b c a b c a b c", "x"),
        (4, "ha " * 30_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, repeated_runs(docs).collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert [(r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in found] == [
        (1, 15, [(3, 9, 2)], "so it goes on and until it stops"),
        (2, 9, [(3, 6, 1)], "No no NO no"),
        (3, 0, [], ""),
        (3, 9, [], "a b c a b c a b c"),
        (3, 9, [], "a b c a b c a b c"),
        (4, 30_000, [(0, 30_000, 1)], "ha"),
        (None, 0, [], ""),
    ]
    top = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(top[1])[:6] == (1, 1, 3, 9, 2, 4500)
    assert tuple(top[None])[:6] == (None, 0, None, None, None, None)
    assert None not in (top[None].runs_sha256, top[None].collapsed_sha256)
    assert repeated_runs(docs.limit(0)).count() == 0
