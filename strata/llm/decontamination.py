"""Benchmark leaks in training text, by BM25 over an inverted index of the test items.

Every document is cut into overlapping passages, each a query.  An item's score is divided by
the score that its own text would get, so one threshold holds for short and long items.  Most
passages share only common words and one or two rare ones with any item: summing the rare
words' weights for all passages of a run at once, plus all that common words could add, shows
that no item can reach the threshold.  The others search the index by block-max WAND, and what
they retrieve is verified by the overlap of word sequences with the item's question and answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import hashed_words, mix

K1, B = 1.2, 0.75
#: Part of an item's own BM25 score that a passage must reach.
LEAST_SCORE = 0.5
#: Part of the question's word sequences, and of the answer's, that must be found in the passage.
LEAST_OVERLAP = 0.5
SEQUENCE_WORDS = 5
#: Where answers have no column, the last quarter of an item's words counts as its answer.
ANSWER_PART = 0.25
BLOCK = 32
#: Items of one index.  More items make more indexes, searched one after the other.
INDEX_ITEMS = 50_000
#: Passages start this many words apart, or as many as the longest item has, and are twice as long.
STEP = 64


def _sequences(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1 if width else 0, dtype=np.uint64)
    for j in range(width):
        out += words[j : j + len(out)] * (np.uint64(2 * j + 3) ** np.uint64(7))
    return mix(out)


def _overlap(part: np.ndarray, text: np.ndarray) -> float:
    """How much of a part's runs of five words the text has.  Short parts have shorter runs, so that
    one word joined with what stands beside it doesn't spoil them all."""
    width = min(SEQUENCE_WORDS, (len(part) + 1) // 2)
    return float(np.isin(_sequences(part, width), _sequences(text, width)).mean()) if width else 1.0


class ItemIndex:
    """An inverted index of items with impacts relative to each item's own score."""

    def __init__(self, items: list[tuple[object, np.ndarray, np.ndarray]]):
        """``items`` are ids with the words of question and answer; those without a word are left out."""
        items = [x for x in items if len(x[1]) + len(x[2])]
        self.ids = [i for i, _, _ in items]
        self.parts = [(question, answer) for _, question, answer in items]
        texts = [np.concatenate(x) for x in self.parts]
        self.step = max([STEP, *map(len, texts)])
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in texts])
        every = np.concatenate(texts) if texts else np.empty(0, np.uint64)
        self.terms, term = np.unique(every, return_inverse=True)
        pairs, times = np.unique(np.stack([term, owner], axis=1), axis=0, return_counts=True)
        term, owner = pairs[:, 0], pairs[:, 1]
        found_in = np.bincount(term, minlength=len(self.terms))
        length = np.bincount(owner, weights=times, minlength=len(texts))
        rarity = np.log(1 + (len(texts) - found_in + 0.5) / (found_in + 0.5))
        mean = length.mean() if len(texts) else 1
        impact = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[owner] / mean))
        impact /= np.bincount(owner, weights=impact, minlength=len(texts))[owner]
        self.items, self.impacts = owner, impact
        self.bounds = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.highest = np.maximum.reduceat(impact, self.bounds[:-1]) if len(impact) else impact
        starts = self.bounds[:-1]
        self.blocks = [
            np.maximum.reduceat(impact[a:b], np.arange(0, b - a, BLOCK)).tolist()
            for a, b in zip(starts, self.bounds[1:])
        ]
        self.lists = owner.tolist(), self.bounds.tolist(), impact.tolist(), self.highest.tolist()
        # Frequent words are not summed for all passages, as long as no item could reach the
        # threshold by them alone; what they can add is known for each item.
        self.rare = np.ones(len(self.terms), dtype=bool)
        self.common = np.zeros(len(texts))
        for t in np.argsort(-found_in, kind="stable"):
            if found_in[t] <= max(2, len(texts) / 100):
                break
            own = slice(self.bounds[t], self.bounds[t + 1])
            added = self.common[owner[own]] + impact[own]
            if (added < 0.8 * LEAST_SCORE).all():
                self.common[owner[own]] = added
                self.rare[t] = False
        self.rare_marks = np.zeros(1 << 22, dtype=bool)
        self.rare_marks[self.terms[self.rare] >> np.uint64(42)] = True

    def places(self, words: np.ndarray) -> np.ndarray:
        """The words' places among the terms, -1 for words that no item has."""
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        return np.where(self.terms[at] == words, at, -1)

    def promising(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """The passages in which rare words bring some item near enough to the threshold, from
        distinct pairs of passage and rare word."""
        count = self.bounds[term + 1] - self.bounds[term]
        at = np.repeat(self.bounds[term] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        cell, index = np.unique(
            np.repeat(passage, count) * len(self.ids) + self.items[at], return_inverse=True
        )
        score = np.bincount(index, weights=self.impacts[at], minlength=len(cell))
        near = score + self.common[cell % max(1, len(self.ids))] >= LEAST_SCORE
        return np.unique(cell[near] // max(1, len(self.ids)))

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that reach the threshold for a passage's distinct terms, by block-max WAND:
        lists stay ordered by their next item, and items are passed over as long as the best
        weights of the lists, then of the current blocks, can't reach the threshold."""
        items, bounds, impacts, highest = self.lists
        lists = [[items[bounds[t]], bounds[t], t] for t in terms.tolist()]
        found = []

        def advance(entry: list, item: int) -> None:
            end = bounds[entry[2] + 1]
            entry[1] = bisect_left(items, item, entry[1], end)
            entry[0] = items[entry[1]] if entry[1] < end else len(self.ids)

        while True:
            lists = sorted(x for x in lists if x[0] < len(self.ids))
            bound, pivot = 0.0, None
            for place, (item, _, term) in enumerate(lists):
                bound += highest[term]
                if bound >= LEAST_SCORE:
                    pivot = item
                    break
            if pivot is None:
                return found
            while place + 1 < len(lists) and lists[place + 1][0] == pivot:
                place += 1
            here = lists[: place + 1]
            if here[0][0] < pivot:
                for entry in here:
                    if entry[0] < pivot:
                        advance(entry, pivot)
                continue
            best = sum(self.blocks[t][(at - bounds[t]) // BLOCK] for _, at, t in here)
            if best >= LEAST_SCORE:
                score = float(sum(impacts[at] for _, at, _ in here))
                if score >= LEAST_SCORE:
                    found.append((pivot, score))
            for entry in here:
                advance(entry, pivot + 1)

    def leaks(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """``(row, item, first word, score, question overlap, answer overlap)`` for the texts
        whose words lie between ``starts``; an item counts once a text, at its best passage."""
        if not len(self.ids):
            return
        hit = np.flatnonzero(self.rare_marks[words >> np.uint64(42)])
        at = self.places(words[hit])
        hit, at = hit[at >= 0], at[at >= 0]
        hit, at = hit[self.rare[at]], at[self.rare[at]]
        row = np.searchsorted(starts, hit, side="right") - 1
        steps = np.diff(starts) // self.step + 1
        first_step = np.concatenate(([0], np.cumsum(steps + 1)))  # a free number between texts
        step = first_step[row] + (hit - starts[row]) // self.step + 1
        both = np.unique(np.concatenate([step, step - 1]) * len(self.terms) + np.concatenate([at, at]))
        best: dict = {}
        for number in self.promising(both // len(self.terms), both % len(self.terms)):
            row = int(np.searchsorted(first_step, number, side="right")) - 1
            low = max(0, int(number - first_step[row] - 1) * self.step)
            high = int(number - first_step[row] + 1) * self.step
            text = words[starts[row] + low : min(starts[row] + high, starts[row + 1])]
            terms = np.unique(self.places(text))
            for item, score in self.search(terms[terms >= 0]):
                question, answer = (_overlap(part, text) for part in self.parts[item])
                if min(question, answer) >= LEAST_OVERLAP:
                    if (row, item) not in best or best[row, item][1] < score:
                        best[row, item] = (low, score, question, answer)
        for (row, item), found in sorted(best.items()):
            yield (row, item, *found)


def _words(texts: pa.ChunkedArray) -> list[np.ndarray]:
    return [w[a:b] for _, w, at in hashed_words(texts.combine_chunks()) for a, b in zip(at, at[1:])]


def _index(items: pa.Table) -> ItemIndex:
    """The index of ``(item, text)``, or of ``(item, text, answer)``."""
    questions = _words(items.column(1))
    if items.num_columns > 2:
        answers = _words(items.column(2))
    else:
        cuts = [len(x) - min(len(x), max(2, round(len(x) * ANSWER_PART))) for x in questions]
        answers = [x[cut:] for x, cut in zip(questions, cuts)]
        questions = [x[:cut] for x, cut in zip(questions, cuts)]
    return ItemIndex(list(zip(items.column(0).to_pylist(), questions, answers)))


def _finder(items: pa.Table):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(items)
        for batch in batches:
            rows = []
            for first, words, at in hashed_words(batch.column(1)):
                for row, item, *rest in index.leaks(words, at):
                    rows.append((batch.column(0)[first + row].as_py(), index.ids[item], *rest))
            if rows:
                columns = zip(*rows)
                names = ["id", "item_id", "first_word", "score", "question_overlap", "answer_overlap"]
                kinds = [batch.schema.field(0).type, items.schema.field(0).type, pa.int64(), *[pa.float64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return found


def _remover(items: pa.Table):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(items)
        for batch in batches:
            keep = np.ones(batch.num_rows, dtype=bool)
            for first, words, at in hashed_words(batch.column(1)):
                keep[[first + row for row, *_ in index.leaks(words, at)]] = False
            yield batch.filter(pa.array(keep))

    return clean


def _item_parts(benchmark: DataFrame, item_col: str, text_col: str, answer_col: str | None) -> Iterator[pa.Table]:
    """The items of one index after another, in lower case."""
    texts = {"text": text_col} | ({"answer": answer_col} if answer_col else {})
    items = benchmark.select(
        F.col(item_col).alias("item"), *[F.lower(F.col(c).cast("string")).alias(name) for name, c in texts.items()]
    )
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()


def without_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """The rows of ``docs`` in which ``benchmark_leaks`` finds no item, with all their columns.

    Rows are dropped where they are read, so nothing is shuffled.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.lower(F.col(text_col).cast("string")).alias("text"))
    for items in _item_parts(benchmark, item_col, item_text_col, answer_col):
        rows = rows.mapInArrow(_remover(items), rows.schema)
    return rows.select("doc.*")


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """The test items that documents contain: at least half of the question and half of the answer.

    Answers are in ``answer_col``; without it, an item's last quarter is its answer.  An item whose
    answer is null or empty needs its question only.

    Returns ``(<id_col>, item_id, first_word, score, question_overlap, answer_overlap)``, a row
    per document and item; ``first_word`` is where the best passage starts.  Documents without
    a leak have no row.

    An empty table on either side gives an empty one.  Case and the amount of white space don't matter.  Null texts and texts without words match
    nothing.  Repeated items or documents are reported each; null ids are carried on.
    """
    source = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    found = None
    for items in _item_parts(benchmark, item_col, item_text_col, answer_col):
        kinds = source.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
        schema = f"id {kinds[0]}, item_id {kinds[1]}, first_word long, score double, question_overlap double, answer_overlap double"
        leaks = source.mapInArrow(_finder(items), schema)
        found = leaks if found is None else found.union(leaks)
    return found.withColumnRenamed("id", id_col)
