"""Phrases whose words occur together far more often than apart, per language.

Phrases are counted on a weighted de Bruijn graph.  Its nodes are pairs of words in a row, and an
edge for three words in a row leads from the first pair to the overlapping second one.

1. Tasks read a few megabytes of text at a time and count only the edges.  A piece of text (up to a
   punctuation mark or line break) ends with an edge to nowhere.
2. A pair occurs as often as edges leave its node, ends of pieces included, and a word as often as
   edges leave the nodes that it starts.  These sums are taken over the sorted edges of each
   task, so a frequent pair or word is one row per task, whatever follows it.
3. Counts are dealt by a hash of the phrase, packed and compressed, and added up in slices.  Only
   phrases that are frequent enough leave their slice.
4. Where one edge takes at least half of a node's flow, the pair belongs to that longer phrase and
   the two are compacted into one.  Unary paths, which have no other way, are the clearest case.

Phrases travel as text, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import written_copy

MIN_COUNT = 10
#: A shorter phrase is dropped if a longer one holds this part of its occurrences, in per cent.
ABSORBED = 50
TOP = 2000

#: Text that a task counts at once, in bytes, and text whose phrases make a slice.
COUNTED_BYTES = 2 << 20
SLICE_BYTES = 6 << 20

#: Marks that end a piece of text, as line feeds; a tab is a space, and A to Z are a to z.
_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")


def _words(texts: list[str]) -> list[bytes]:
    """All words in order, with an empty one after each piece."""
    out: list[bytes] = []
    for text in texts:
        for piece in text.encode().translate(_MARKS).split(b"\n"):
            if words := piece.split():
                out += words
                out.append(b"")
    return out


def _sums(same: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each stretch of equal rows (``same`` as the one before) and its total."""
    first = np.flatnonzero(~same)
    return first, np.add.reduceat(counts, first)


def count_phrases(texts: list[str]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of three, two and one words with their counts, each phrase once."""
    coded = pa.array(_words(texts), pa.binary()).dictionary_encode()
    if not len(coded):
        return
    # Numbered in alphabetical order, so that sorted phrases compress well; the end of a piece is 0.
    order = pc.sort_indices(coded.dictionary).to_numpy()
    words = coded.dictionary.take(order)
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))
    first = number[coded.indices.to_numpy()]
    second, third = np.append(first[1:], 0), np.append(first[2:], (0, 0))
    third = np.where(second == 0, 0, third)
    width = len(words)
    inside = first > 0
    pair, third = first[inside] * width + second[inside], third[inside]
    if width < 1 << 21:
        edges, counts = np.unique(pair * width + third, return_counts=True)
        pair, third = edges // width, edges % width
    else:
        by = np.lexsort((third, pair))
        pair, third = pair[by], third[by]
        at, counts = _sums(np.append(False, (pair[1:] == pair[:-1]) & (third[1:] == third[:-1])), np.ones(len(by), int))
        pair, third = pair[at], third[at]
    a, b = pair // width, pair % width
    whole = third > 0
    yield _joined(words, a[whole], b[whole], third[whole]), counts[whole]
    at, flow = _sums(np.append(False, pair[1:] == pair[:-1]), counts)
    whole = b[at] > 0
    yield _joined(words, a[at][whole], b[at][whole]), flow[whole]
    at, flow = _sums(np.append(False, a[1:] == a[:-1]), counts)
    yield words.take(pa.array(a[at])), flow


def _joined(words: pa.Array, *places: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(*[words.take(pa.array(x)) for x in places], b" ")


def _hashes(phrases: pa.Array) -> np.ndarray:
    """A hash of each phrase, from its bytes."""
    bounds = np.frombuffer(phrases.buffers()[1], dtype=np.int32)[phrases.offset : phrases.offset + len(phrases) + 1]
    data = np.frombuffer(phrases.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(bounds[:-1] - bounds[0], np.diff(bounds)).astype(np.uint64)
    data = (data + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    return np.add.reduceat(data ^ (data >> np.uint64(29)), bounds[:-1] - bounds[0]) * np.uint64(0xBF58476D1CE4E5B9)


def _pack(language: str, phrases: pa.Array, counts: np.ndarray, slices: int) -> pa.RecordBatch:
    """The phrases of each slice in one compressed row."""
    of = ((_hashes(phrases) >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(slices + 1)).astype(np.int32)
    dealt = phrases.take(pa.array(order))
    blobs = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), dealt), b"\n").to_pylist()
    compress = zstandard.ZstdCompressor(level=1).compress
    counts = counts[order].astype("<u4")
    rows = [
        (language, s, compress(blobs[s]), compress(counts[a:b].tobytes()))
        for s, (a, b) in enumerate(zip(bounds, bounds[1:]))
        if b > a
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "slice", "phrases", "counts"])


def _counter(slices: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        size: dict[str, int] = {}

        def flush(language: str) -> Iterator[pa.RecordBatch]:
            size.pop(language)
            for phrases, counts in count_phrases(waiting.pop(language)):
                if len(phrases):
                    yield _pack(language, phrases, counts, slices)

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                waiting.setdefault(language, []).append(text)
                size[language] = size.get(language, 0) + len(text)
                if sum(size.values()) >= COUNTED_BYTES:
                    yield from flush(max(size, key=size.get))
        for language in list(waiting):
            yield from flush(language)

    return counted


def _adder(least: int):
    def added(rows: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        # All parts are joined at once: adding them one by one takes time quadratic in their number.
        phrases = b"\n".join([expand(x.as_py()) for x in rows.column("phrases")])
        counts = b"".join([expand(x.as_py()) for x in rows.column("counts")])
        every = pa.table(
            {
                "phrase": pc.split_pattern(pa.array([phrases], pa.large_binary()), b"\n").flatten(),
                "count": np.frombuffer(counts, "<u4").astype(np.int64),
            }
        )
        total = every.group_by("phrase").aggregate([("count", "sum")])
        phrase, count = total.column("phrase"), total.column("count_sum")
        single = pc.invert(pc.match_substring(phrase, b" "))
        often = pc.greater_equal(count, least)
        phrase, found = phrase.filter(often).cast(pa.string()), count.filter(often)
        language = rows.column("lang")[0].as_py()
        # A null phrase carries the number of all words.
        return pa.table(
            {
                "lang": pa.array([language] * (len(found) + 1), pa.string()),
                "phrase": pa.chunked_array([*phrase.chunks, pa.array([None], pa.string())], pa.string()),
                "count": pa.chunked_array([*found.chunks, pa.array([pc.sum(count.filter(single)).as_py() or 0])], pa.int64()),
            }
        )

    return added


def phrase_counts(docs: DataFrame, lang_col: str, text_col: str, least: int) -> DataFrame:
    """``(lang, phrase, count)`` of phrases of up to three words found ``least`` times or more; per
    language, rows with a null phrase add up to the number of all words."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return (
        docs.where(F.col(text_col).isNotNull())
        .select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string"))
        .mapInArrow(_counter(-(-size // SLICE_BYTES)), "lang string, slice long, phrases binary, counts binary")
        .groupBy("lang", "slice")
        .applyInArrow(_adder(least), "lang string, phrase string, count long")
    )


def _whole(number: Column | str) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(15, 0)")


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    least: int = MIN_COUNT,
    absorbed: int = ABSORBED,
    top: int = TOP,
) -> DataFrame:
    """Each language's phrases of two or three words that hold together best.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``: the phrase's count, those of its two parts
    and of all words, and 1,000,000 * a * a / (l * r), rounded down.  A phrase is cut where the score is
    lowest, or after the first word if both cuts tie.  Ranks go by score, count and phrase.

    Phrases lie within pieces of text and count ``least`` times or more.  One with ``absorbed`` per cent
    of its occurrences inside a longer phrase is left out.  A null language is ``und``, a null text
    holds no words, repeated rows count again, and other columns are ignored.  An empty table, or
    one without such phrases, gives an empty one.
    """
    counts = written_copy(phrase_counts(docs, lang_col, text_col, least))
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = counts.where("phrase IS NOT NULL").withColumn("w", F.split("phrase", " "))
    edges = phrases.where(F.size("w") == 3)
    inner = [F.array_join(F.slice("w", at, 2), " ") for at in (1, 2)]
    longer = (
        edges.select("lang", F.explode(F.array(*inner)).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("most"))
    )
    free = phrases.where(F.size("w") == 2).join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("most") < absorbed * F.col("count"), F.lit(True))
    )
    kept = free.drop("most").unionByName(edges)
    cut = lambda at: F.struct(
        F.lit(at).alias("k"),
        F.array_join(F.slice("w", 1, at), " ").alias("left"),
        F.array_join(F.slice("w", at + 1, 2), " ").alias("right"),
    )
    cuts = kept.select(
        "lang", "phrase", F.col("count").alias("a"), F.inline(F.when(F.size("w") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2))))
    )
    part = phrases.select("lang", "phrase", "count")
    scored = cuts.join(
        part.withColumnsRenamed({"phrase": "left", "count": "l"}), ["lang", "left"]
    ).join(part.withColumnsRenamed({"phrase": "right", "count": "r"}), ["lang", "right"])
    scored = scored.withColumn("top", _whole("a") * _whole("a") * F.lit(1_000_000)).withColumn(
        "score", F.expr("top div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
