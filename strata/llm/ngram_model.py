"""A bigram language model in a log-frequency Bloom filter.

The filter holds no n-grams, only bits: an n-gram seen c times is entered once for each level
up to the logarithm of c.  Its count is read back by asking for level 1, 2, ... until one is
missing.  Counts come from all training texts.  Tasks count the n-grams of a few megabytes of
text at a time and send them on as packed arrays, dealt by the n-gram's last word into slices.
Each slice yields its words' exact counts and its part of the filter.

The filter is broadcast.  If it outgrows ``FILTER_BYTES``, its slices are broadcast one group
after another and the texts are read once for each group: every term of a text's score needs
the slice of one word only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import hashed_words, mix
from strata.session import written_copy

LEVEL_BASE = 1.5
PROBES = 4
ENTRY_BITS = 8
FILTER_BYTES = 128 << 20
SLICE_WORDS = 1_000_000
#: A bigram's count is mixed with so many draws from the word frequencies.
PRIOR = 40.0
#: Words with at least this share of all tokens are broadcast with their counts; there can't be
#: more of them than its inverse.
FREQUENT = 2e-6

_END = np.uint64(0xA0761D6478BD642F)
_PAIR = np.uint64(0xE7037ED1A0B428DB)


def _tokens(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of texts with an end token after each text, and each token's text."""
    tokens = np.insert(words, at[1:], _END)
    return tokens, np.repeat(np.arange(len(at) - 1), np.diff(at) + 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it; a text's first token follows an end."""
    before = np.concatenate(([_END], tokens[:-1]))
    return mix(before * _PAIR + tokens)


def _slice_of(words: np.ndarray, slices: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts[:0]


def _array(values: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=kind)


def _counter(slices: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, at in hashed_words(batch.column(0)):
                tokens, _ = _tokens(words, at)
                pairs, first, times = np.unique(_pairs(tokens), return_index=True, return_counts=True)
                slice_of_pair = _slice_of(tokens[first], slices)
                tokens, counts = np.unique(tokens, return_counts=True)
                bounds = np.searchsorted(_slice_of(tokens, slices), np.arange(slices + 1))
                order = np.argsort(slice_of_pair, kind="stable")
                pairs, times = pairs[order], times[order]
                pair_bounds = np.searchsorted(slice_of_pair[order], np.arange(slices + 1))
                rows = [
                    (s, *(x[a:b].astype(k).tobytes() for x, (a, b), k in columns))
                    for s in range(slices)
                    for word, pair in [((bounds[s], bounds[s + 1]), (pair_bounds[s], pair_bounds[s + 1]))]
                    for columns in [((tokens, word, "u8"), (counts, word, "u4"), (pairs, pair, "u8"), (times, pair, "u4"))]
                    if word[1] > word[0] or pair[1] > pair[0]
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 4])],
                        names=["slice", "words", "counts", "pairs", "times"],
                    )

    return counted


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    salt = np.array([2 * probe + 1], np.uint64) * _PAIR + np.array([level], np.uint64) * _END
    spread = mix(keys + salt)
    return (spread >> np.uint64(32)) * np.asarray(bits).astype(np.uint64) >> np.uint64(32)


def _fill(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one slice; their number follows the entries."""
    level = _levels(counts)
    bits = max(64, -(-int(level.sum()) * ENTRY_BITS // 8) * 8)
    filled = np.zeros(bits, dtype=bool)
    now = 1
    while len(keys):
        for probe in range(PROBES):
            filled[_places(keys, now, probe, bits)] = True
        now += 1
        keys, level = keys[level >= now], level[level >= now]
    return np.packbits(filled, bitorder="little")


def _build_slice(rows: pa.Table) -> pa.Table:
    get = lambda name, kind: _array(rows.column(name).to_pylist(), kind)
    words, counts = _merged(get("words", "u8"), get("counts", "u4").astype(np.int64))
    pairs, times = _merged(get("pairs", "u8"), get("times", "u4").astype(np.int64))
    bits = _fill(np.concatenate([words, pairs]), np.concatenate([counts, times]))
    return pa.table(
        {
            "slice": [rows.column("slice")[0].as_py()],
            "words": [words.tobytes()],
            "counts": [counts.tobytes()],
            "tokens": [int(counts.sum())],
            "distinct": [len(words)],
            "bits": [bits.tobytes()],
        }
    )


class LogFrequencyFilter:
    """Counts read back from the bits of some slices."""

    def __init__(self, slices: int, bits: dict[int, bytes]):
        self.slices = slices
        self.data = np.frombuffer(b"".join(bits.values()), dtype=np.uint8)
        self.size = np.zeros(slices, dtype=np.int64)
        self.start = np.zeros(slices, dtype=np.int64)
        at = 0
        for number, part in bits.items():
            self.size[number], self.start[number] = 8 * len(part), 8 * at
            at += len(part)

    def counts(self, keys: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Estimated counts of n-grams, given the slice of each one's last word."""
        level = np.zeros(len(keys), dtype=np.int64)
        # One slice after another, so that its bits stay in the processor's cache.
        left = np.argsort(number.astype(np.uint16), kind="stable")
        left = left[self.size[number[left]] > 0]
        keys, start, size = keys[left], self.start[number[left]], self.size[number[left]]
        now = 1
        while len(left):
            for probe in range(PROBES):
                place = start + _places(keys, now, probe, size).astype(np.int64)
                found = np.flatnonzero((self.data[place >> 3] >> (place & 7).astype(np.uint8)) & 1)
                if len(found) < len(left):
                    left, keys, start, size = left[found], keys[found], start[found], size[found]
            level[left] = now
            now += 1
        low = np.ceil(LEVEL_BASE ** np.maximum(level - 1, 0) - 1e-6)
        high = np.maximum(low, np.ceil(LEVEL_BASE ** level.astype(float) - 1e-6) - 1)
        return np.where(level > 0, (low + high) / 2, 0.0)


def _once(keys: np.ndarray, count) -> np.ndarray:
    """``count`` of keys, asked once for each distinct key."""
    keys, first, back = np.unique(keys, return_index=True, return_inverse=True)
    return count(keys, first)[back]


def _scorer(filter_: LogFrequencyFilter, total: int, distinct: int, frequent: tuple | None):
    """Rows with each text's part of the model score.  With ``frequent`` (sorted hashes and their
    counts), also its part of the base score, and packed questions for all other words."""
    all_mass = total + 0.5 * (distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for first_row, words, at in hashed_words(batch.column(1)):
                tokens, text = _tokens(words, at)
                row = numbers[first_row : first_row + len(at) - 1]
                of = _slice_of(tokens, filter_.slices)
                own = filter_.size[of] > 0
                single = _once(tokens, lambda k, i: filter_.counts(k, of[i]))
                double = _once(_pairs(tokens), lambda k, i: filter_.counts(k, of[i]))
                term = np.log10(double + PRIOR * (single + 0.5) / all_mass) - np.log10(single + PRIOR)
                # Each text's contexts are its tokens with the end first instead of last: the same sum.
                score = np.bincount(text, weights=np.where(own, term, 0.0), minlength=len(row))
                # Sums need no slice's counts, so they are dealt evenly.
                anywhere = int(_slice_of(mix(row[:1].astype(np.uint64)), filter_.slices)[0])
                if frequent is None:
                    yield _packed([(anywhere, row, score)], ["slice", "rows", "scores"])
                    continue
                keys, counts = frequent
                place = np.minimum(np.searchsorted(keys, tokens), max(0, len(keys) - 1))
                found = keys[place] == tokens if len(keys) else np.zeros(len(tokens), dtype=bool)
                log = np.log10(counts[place[found]] + 0.5)
                base = np.bincount(text[found], weights=log, minlength=len(row))
                known = np.bincount(text[found], minlength=len(row))
                size = np.diff(at) + 1
                yield _packed(
                    [(anywhere, row, score, base, known, size)],
                    ["slice", "rows", "scores", "bases", "known", "sizes"],
                )
                ask, whose, of = tokens[~found], row[text[~found]], of[~found]
                order = np.argsort(of, kind="stable")
                bounds = np.searchsorted(of[order], np.arange(filter_.slices + 1))
                asked = [
                    (s, whose[order[a:b]], ask[order[a:b]])
                    for s, (a, b) in enumerate(zip(bounds, bounds[1:]))
                    if b > a
                ]
                if asked:
                    yield _packed(asked, ["slice", "rows", "asked"])

    return scored


_SUMS = (("scores", "f8"), ("bases", "f8"), ("known", "i8"), ("sizes", "i8"))
_PACKED = ("rows", "scores", "bases", "known", "sizes", "asked")


def _packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = dict(zip(names, zip(*rows)))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(columns["slice"], pa.int64()),
            *[pa.array([x.tobytes() for x in columns[n]] if n in columns else [None] * len(rows), pa.binary()) for n in _PACKED],
        ],
        names=["slice", *_PACKED],
    )


def _answer(rows: pa.Table) -> pa.Table:
    """Parts of texts' sums: one for each word asked about, from exact counts, and those already summed.

    Parts of one text aren't added up here.  That would give a row for each text and slice, and
    both grow with the corpus.
    """
    words = counts = np.empty(0, np.uint64)
    text, parts = [], []
    for row in rows.select(["words", "counts"]).to_pylist():
        if row["words"] is not None:
            words, counts = np.frombuffer(row["words"], "u8"), np.frombuffer(row["counts"], "i8")
    for i in range(rows.num_rows):
        if (packed := rows.column("rows")[i].as_py()) is None:
            continue
        number = np.frombuffer(packed, "i8")
        if (asked := rows.column("asked")[i].as_py()) is not None:
            asked = np.frombuffer(asked, "u8")
            place = np.minimum(np.searchsorted(words, asked), max(0, len(words) - 1))
            known = words[place] == asked if len(words) else np.zeros(len(asked), dtype=bool)
            count = np.where(known, counts[place] if len(words) else 0, 0)
            none = np.zeros(len(number))
            parts.append((none, np.log10(count + 0.5), known, none))
        else:
            # Only the first reading of the texts has more than scores.
            sums = [(rows.column(name)[i].as_py(), kind) for name, kind in _SUMS]
            parts.append([np.zeros(len(number), kind) if x is None else np.frombuffer(x, kind) for x, kind in sums])
        text.append(number)
    if not text:
        return pa.table({k: pa.array([], t) for k, t in _ANSWER})
    columns = [np.concatenate(text), *(np.concatenate(p) for p in zip(*parts))]
    return pa.table({name: pa.array(c).cast(kind) for (name, kind), c in zip(_ANSWER, columns)})


_ANSWER = (("row", pa.int64()), ("score", pa.float64()), ("base", pa.float64()), ("n_known", pa.int64()), ("n_tokens", pa.int64()))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts of ``docs`` by a model of the texts of ``training``.

    Returns ``<id_col>``, ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies, from exact
    counts) and ``score`` (by the bigram model).

    A null text is an empty one, whose end alone is scored.  Ids may be null or repeat.  With no
    training text, every token is unknown.
    """
    spark = docs.sparkSession
    # Written once: a second plan over ``docs`` might number its rows in another order.
    source = written_copy(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(text_col).cast("string").alias("text"),
        )
    )
    size = training.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    slices = max(1, round(size / 6 / SLICE_WORDS))
    built = written_copy(
        training.select(F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_counter(slices), "slice long, words binary, counts binary, pairs binary, times binary")
        .groupBy("slice")
        .applyInArrow(
            _build_slice, "slice long, words binary, counts binary, tokens long, distinct long, bits binary"
        )
    )
    total, distinct = (x or 0 for x in built.agg(F.sum("tokens"), F.sum("distinct")).first())

    def frequent_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, counts = np.frombuffer(words, "i8"), np.frombuffer(counts, "i8")
                often = counts >= FREQUENT * total
                yield pa.RecordBatch.from_arrays([pa.array(words[often]), pa.array(counts[often])], names=["w", "c"])

    often = built.select("words", "counts").mapInArrow(frequent_of, "w long, c long").toArrow()
    keys = often.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    frequent = keys[order], often.column(1).to_numpy()[order]

    groups, room = [[]], FILTER_BYTES
    for number, length in built.select("slice", F.octet_length("bits")).orderBy("slice").collect():
        if groups[-1] and length > room:
            groups.append([])
            room = FILTER_BYTES
        groups[-1].append(number)
        room -= length
    schema = "slice long, " + ", ".join(f"{name} binary" for name in _PACKED)
    answers = None
    for i, group in enumerate(groups):
        some = built.where(F.col("slice").isin(group)).select("slice", "bits").toArrow()
        bits = dict(zip(some.column(0).to_pylist(), some.column(1).to_pylist()))
        shared = spark.sparkContext.broadcast((LogFrequencyFilter(slices, bits), frequent if i == 0 else None))

        def scored(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            filter_, own = shared.value
            return _scorer(filter_, total, distinct, own)(batches)

        part = source.select("row", "text").mapInArrow(scored, schema)
        answers = part if answers is None else answers.union(part)
    sums = (
        answers.unionByName(built.select("slice", "words", "counts"), allowMissingColumns=True)
        .groupBy("slice")
        .applyInArrow(_answer, "row long, score double, base double, n_known long, n_tokens long")
        .groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in ("score", "base", "n_known", "n_tokens")])
    )
    mass = math.log10(total + 0.5 * (distinct + 1))
    return source.select("row", "id").join(sums, "row").select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(mass)).alias("base_score"),
        "score",
    )
