"""Stretches of words that repeat with a period, such as a phrase that a text says over and over.

A run is a stretch of words in which words ``period`` apart are identical and that no
neighbouring word extends.  Runs are found from the suffixes of each text:

1. Suffixes are sorted by doubling: suffixes that agree in 1, 2, 4, ... words get equal ranks.
   The ranks also give the number of words that neighbours in the sorted order share.
2. Links between neighbours are taken by falling number of shared words, as Kruskal's algorithm
   takes edges.  Each link unites two classes of suffixes, kept as ordered sets of positions.
3. Two positions from both classes that become neighbours start equal words.  If they lie close
   enough for these words to overlap, they are one period of a run apart.

All texts of a few hundred kilobytes are sorted at once; words of different texts never count as
equal.  A text stays in one task, and texts are independent of each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import hashed_words, mix

MIN_REPEATS = 4
MIN_WORDS = 6

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _ranks(letters: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... letters, until no two are equal."""
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    key, rank, levels = letters[order], np.zeros(n, dtype=np.int64), []
    base = np.zeros(n, dtype=np.int64)
    while True:
        # ``order`` holds the suffixes that still had an equal; ``key`` parts them further.
        new = np.concatenate(([True], key[1:] != key[:-1]))
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(key)))
        # A class starts where its part of the former class lies.
        old = np.concatenate(([True], base[1:] != base[:-1]))
        within = np.arange(len(key)) - np.maximum.accumulate(np.where(old, np.arange(len(key)), 0))
        rank[order] = np.repeat(base[first] + within[first], size)
        levels.append(rank.copy())
        order = order[np.repeat(size > 1, size)]
        if not len(order):
            return levels
        after = order + (1 << (len(levels) - 1))
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[order] * (n + 1) + following
        again = np.argsort(key, kind="stable")
        order, key = order[again], key[again]
        base = rank[order]


def _links(levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted order that share at least so many letters, by falling number."""
    n = len(levels[-1])
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[levels[-1]] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = levels[min(least.bit_length(), len(levels)) - 1]
    alike = near[a] == near[b]
    a, b = a[alike], b[alike]
    shared = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(levels))):
        i, j = a + shared, b + shared
        inside = np.maximum(i, j) < n
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        shared += np.where(inside & (levels[k][i] == levels[k][j]), 1 << k, 0)
    order = np.argsort(-shared, kind="stable")
    order = order[shared[order] >= least]
    return a[order], b[order], shared[order]


def _close_pairs(a: np.ndarray, b: np.ndarray, shared: np.ndarray, repeats: int) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours in a class, at most a ``repeats - 1``-th of the letters
    they share apart."""
    classes: dict[int, list[int]] = {}
    for i, j, length in zip(a.tolist(), b.tolist(), shared.tolist()):
        few, many = classes.get(i) or [i], classes.get(j) or [j]
        if len(few) > len(many):
            few, many = many, few
        reach = length // (repeats - 1)
        places = [bisect_left(many, x) for x in few]
        for x, k in zip(few, places):
            if k and x - many[k - 1] <= reach:
                yield many[k - 1], x, length
            if k < len(many) and many[k] - x <= reach:
                yield x, many[k], length
        if len(many) == 1:
            classes[many[0]] = many
        for moved, (x, k) in enumerate(zip(few, places)):
            many.insert(k + moved, x)
            classes[x] = many


def find_runs(letters: np.ndarray, repeats: int = MIN_REPEATS, least: int = MIN_WORDS) -> np.ndarray:
    """``(start, length, period)`` of all runs of at least ``least`` letters and ``repeats`` periods
    (two or more), by start, then period."""
    if len(letters) < least:
        return np.empty((0, 3), dtype=np.int64)
    links = _links(_ranks(letters), max(1, -(-least * (repeats - 1) // repeats)))
    found = np.array(list(_close_pairs(*links, repeats)), dtype=np.int64).reshape(-1, 3)
    i, j, shared = found.T
    # Equal letters before both positions mean that the run starts earlier and is found there.
    found = found[(i == 0) | (letters[i - 1] != letters[j - 1])]
    i, j, shared = found.T
    runs = np.stack([i, j + shared - i, j - i], axis=1)
    runs = runs[runs[:, 1] >= least]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Twice the period is a period of the same stretch; the smallest one counts.
    same = np.concatenate(([False], (runs[1:, :2] == runs[:-1, :2]).all(axis=1)))[: len(runs)]
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat a run's first period."""
    if not len(runs):
        return b" ".join(words)
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(inside) == 0))


def _finder(repeats: int, least: int, id_col: str):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for first, words, at in hashed_words(texts, cased=True):
                rows = len(at) - 1
                own = np.repeat(mix(np.arange(1, rows + 1, dtype=np.uint64)), np.diff(at))
                runs = find_runs(mix(words ^ own), repeats, least)
                bounds = np.searchsorted(runs[:, 0], at)
                spans, collapsed = [], []
                for row in range(rows):
                    mine = runs[bounds[row] : bounds[row + 1]] - (at[row], 0, 0)
                    spans.append([dict(zip(("start", "length", "period"), x)) for x in mine.tolist()])
                    collapsed.append(_collapsed((texts[first + row].as_py() or "").encode().split(), mine))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows),
                        pa.array(np.diff(at)),
                        pa.array(spans, _RUNS),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    names=[id_col, "n_words", "runs", "collapsed"],
                )

    return found


def repeated_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_repeats: int = MIN_REPEATS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The runs of every text and the text without their repeats.

    Returns ``(<id_col>, n_words, runs, collapsed)``, one row per row of ``docs``.  ``runs`` lists
    ``start`` (a word's number, from 0), ``length`` and ``period`` (the smallest), in words, by
    start, then period.  ``collapsed`` holds the text's words joined by one space, where each run
    keeps its first period unless another run drops it.  Words are told apart by white space and
    compared exactly.

    Runs have at least ``min_words`` words and ``min_repeats`` periods (two or more).  A null text
    or one without words has no runs and collapses to an empty text.  Ids may be null or repeat and
    are returned as they are; other columns are ignored.  An empty table gives an empty one.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return source.mapInArrow(
        _finder(min_repeats, min_words, id_col), f"`{id_col}` {kind}, n_words bigint, runs {runs}, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with most periods, and checksums of all runs and of
    the collapsed text, by which two versions of a corpus are compared without their texts."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    order = lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run")
    )
    top = F.array_max(F.transform("runs", order))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return repeated_runs(docs).withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
