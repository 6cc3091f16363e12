"""Near-duplicate documents by SimHash fingerprints and fuzzy keys of a Golay code.

A text's fingerprint has 64 bits; bit i is set if it is set in more than half of the hashes of the
text's shingles.  Fingerprints that differ in three bits or fewer are linked.  They are found by
joins on equal keys, never by comparing all fingerprints:

1. A fingerprint is cut into segments of 22, 21 and 21 bits.  The binary Golay code has one
   codeword within three bits of each 23-bit word.  A segment's *own* key is the number of its
   codeword; its *near* keys are those of all words one bit away at most, one or six in number.
   Segments that differ in one bit at most share such a key: the own key of one is near the other.
2. Three differing bits leave either a segment that is equal, beside another one with one difference
   at most, or a single difference in each segment.  So six tables join on an equal segment and
   the key of another one, and a seventh on the keys of all three.
3. The join compares the fingerprints themselves.  Which table may report a link follows from its
   differing bits, so each link is found once.

Equal fingerprints go on as one.  The keys have 33 bits and more, so chance meetings stay few with
a billion fingerprints.  Copies with small edits share most bits; their fingerprints differ in bits
that were nearly even, which bounds the number of links by the code, not by the copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.hot_keys import join_groups
from strata.session import written_copy

SHINGLE_WORDS = 3
SEED = 42
NEAR_BITS = 3
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16

#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Tables 0 to 5: an equal segment and one with a single difference at most.  Table 6: all three.
PAIRS = ((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1))
ALL_DIFFER = len(PAIRS)

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
_GENERATOR = 0b101011100011
_WIDTH, _CHECKS = 23, 11


def fingerprint(text: str) -> int:
    """The 64-bit fingerprint of a text; 0 without words."""
    words = text.encode().lower().split()
    if len(words) <= SHINGLE_WORDS:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(SHINGLE_WORDS)]))
    count = len(words) - SHINGLE_WORDS + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, COUNTED):
        part = hashes[at : at + COUNTED].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; 0 for codewords."""
    words = words.copy()
    for bit in range(_WIDTH - 1, _CHECKS - 1, -1):
        words ^= (words >> bit & 1) * (_GENERATOR << (bit - _CHECKS))
    return words


def _corrections() -> np.ndarray:
    """For each remainder, the bits to flip, at most three, to reach a codeword."""
    flips = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(_WIDTH), n)]
    table = np.zeros(1 << _CHECKS, dtype=np.int64)
    table[_remainders(np.array(flips))] = flips
    return table


_CORRECTION = _corrections()


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword next to each 23-bit word."""
    return (words ^ _CORRECTION[_remainders(words)]) >> _CHECKS


def _near_keys(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` for each different key of words one bit away at most."""
    flips = np.concatenate(([0], 1 << np.arange(_WIDTH)))
    keys = np.sort(codeword_numbers((segment[:, None] ^ flips).ravel()).reshape(-1, len(flips)), axis=1)
    different = np.concatenate((np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]), axis=1)
    return np.nonzero(different)[0], keys[different]


def _table_keys(prints: np.ndarray, seeking: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, key)`` in each table.  A link's smaller print seeks, and the larger one is listed."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    own = [codeword_numbers(part) for part in parts]
    every = np.arange(len(prints))
    for table, (equal, other) in enumerate(PAIRS):
        row, key = (every, own[other]) if seeking else _near_keys(parts[other])
        yield row, table << 40 | parts[equal][row] << 12 | key
    if seeking:
        row, key = _near_keys(parts[0])
        yield row, ALL_DIFFER << 40 | key << 24 | own[1][row] << 12 | own[2][row]
    else:
        row, key = _near_keys(parts[1])
        again, last = _near_keys(parts[2][row])
        yield row[again], ALL_DIFFER << 40 | own[0][row[again]] << 24 | key[again] << 12 | last


def _keys(seeking: bool):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for row, key in _table_keys(prints.view(np.uint64), seeking):
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], names=["key", "print"])

    return keyed


def _table_of(differing: Column) -> Column:
    """The one table that reports a link with these differing bits."""
    ones = [
        F.bit_count(F.shiftrightunsigned(differing, at).bitwiseAND(F.lit((1 << width) - 1))) for at, width in SEGMENTS
    ]
    table = None
    for number, (equal, other) in enumerate(PAIRS):
        fits = (ones[equal] == 0) & (ones[other] <= 1)
        table = F.when(fits, number) if table is None else table.when(fits, number)
    return table.otherwise(ALL_DIFFER)


def near_prints(prints: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs of different fingerprints that differ in three bits at most, once each.

    ``prints`` has one column of distinct, non-null 64-bit integers.
    """
    seeking = prints.mapInArrow(_keys(True), "key long, print long").select("key", F.col("print").alias("a"))
    listed = prints.mapInArrow(_keys(False), "key long, print long").select("key", F.col("print").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    return (
        seeking.hint("merge")
        .join(listed, "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= NEAR_BITS))
        .where(F.shiftright("key", 40) == _table_of(differing))
        .select("a", "b")
    )


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py() or "") for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])


def fingerprint_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and its class of near duplicates.

    Returns ``(<id_col>, fingerprint, component_id)``, one row per row of ``docs``: 16 lower-case
    hexadecimal digits, and the smallest id that can be reached over links, its own included.
    Shingles are three words in a row, repeats included, with A to Z as a to z; a text with fewer words
    is one shingle.

    A null text or one without words has the fingerprint zero, which is linked like any other.  Ids
    may repeat.  Null ids take part, but never name a class: it is null if all its ids are.  An
    empty table gives an empty one, and other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = written_copy(source.mapInArrow(_fingerprints, "id long, print long"))
    groups = written_copy(rows.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")))
    linked = components(near_prints(groups.select("print")), "a", "b")
    classes = groups.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written_copy(classes.join(least, "component").select("print", "size", "component_id"))
    return join_groups(rows, named, "print", "size").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )
