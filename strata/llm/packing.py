"""Packing of tokenized documents into training sequences of a controlled mixture.

Documents are tokenized once and written as token ids.  They are then dealt by a hash of
their id into runs of about ``RUN_TOKENS`` tokens.  A run packs its documents by deficit
round-robin: every source has a queue and a credit; each round adds to the credits in
proportion to the target mixture, and a source with enough credit sends the next part of
its oldest document to the open sequence.  Credits go on from sequence to sequence.  From
run to run they go on through the sums of earlier runs, which Spark computes, so all runs
are packed at the same time.
"""

from __future__ import annotations

import struct
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.session import written_copy

SEQUENCE = 4096
RUN_TOKENS = 4_000_000
#: A source sends at least so many tokens at once, unless its document or the sequence ends.
PART = 512
#: Encoded words that a worker keeps.
CACHE_WORDS = 300_000
_MARK = "\x01"
#: Byte-level tokenizers write a byte that is no visible Latin-1 character as one above 255.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {byte: 256 + place for place, byte in enumerate(_HIDDEN)}


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes.

    If the tokenizer never joins characters over white space, the ids of a text are those
    of its words in a row, so each distinct word is encoded once.  If it also parts full
    stops and commas from letters and ignores their case, ``The``, ``the,`` and ``the.``
    take the ids of ``the``.  Both are tried out on a few words first.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words: dict[str, bytes] = {}
        mark = self._ids(_MARK)
        self._mark = mark[0] if len(mark) == 1 else None
        probe = ["Ab", "12", "don't", ",", "x-y"]
        self._by_word = self._ids(" \n".join(probe)) == [i for w in probe for i in self._ids(w)]
        self._by_stem = self._by_word and all(
            self._ids((w.title() if w.isascii() else w) + end)
            == [*np.frombuffer(self._model_ids(w), "<u4").tolist(), *self._ids(end)]
            for w in ("the", "unlikeliest", "qzx", "œuvreàñ", "жизнь")
            for end in (",", ".", ".,")
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, stem: str) -> bytes:
        """Ids of lower-case letters, straight from the model, which reads bytes as characters."""
        if not stem.isascii():
            stem = stem.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        ids = [x.id for x in self._tokenizer.model.tokenize(stem)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, new: set[str]) -> None:
        known, ends, other = self._words, {"": b""}, []
        if not self._by_stem:
            return self._learn_joined(list(new))
        for word in new:
            stem = word.rstrip(".,")
            low = stem.lower() if stem.isascii() else stem
            ids = known.get(low)
            if ids is None:
                if not (low.isalpha() and low.islower() and is_normalized("NFC", low)):
                    other.append(word)
                    continue
                ids = known[low] = self._model_ids(low)
            if word != low:
                end = word[len(stem) :]
                if end not in ends:
                    ends[end] = np.array(self._ids(end), dtype="<u4").tobytes()
                known[word] = ids + ends[end]
        self._learn_joined(other)

    def _learn_joined(self, words: list[str]) -> None:
        """Encode words many at a time, parted by a mark that is one token."""
        for at in range(0, len(words), 64):
            some = words[at : at + 64]
            ids = np.array(self._ids(f" {_MARK} ".join(some)), dtype="<u4")
            ends = np.flatnonzero(ids == self._mark) if self._mark is not None else ids[:0]
            if len(ends) == len(some) - 1:
                data, a = ids.tobytes(), 0
                for word, end in zip(some, [*(4 * ends).tolist(), len(data)]):
                    self._words[word] = data[a:end]
                    a = end + 4
            else:  # a word holds the mark itself
                for word in some:
                    self._words[word] = np.array(self._ids(word), dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, dtype="<u4").tobytes() for x in found]
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._words) > CACHE_WORDS:
            self._words.clear()
        self._learn(set().union(*parts) - self._words.keys())
        return [b"".join(map(self._words.__getitem__, words)) for words in parts]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> WordEncoder:
    """The worker's encoder, which keeps its words from task to task."""
    return WordEncoder(Tokenizer.from_buffer(tokenizer_json))


def _tokens(tokenizer_json: bytes, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [x + end for x in encoder.encode([t or "" for t in part.column(2).to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([_narrow(x) for x in ids], pa.binary()),
                    ],
                    names=["id", "source", "n", "ids"],
                )

    return encoded


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id where all of a text's ids fit, with a leading byte that tells."""
    wide = np.frombuffer(ids, dtype="<u4")
    if wide.max(initial=0) < 1 << 16:
        return b"2" + wide.astype("<u2").tobytes()
    return b"4" + ids


def _widened(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype=f"<u{stored[:1].decode()}", offset=1).astype("<u4")


def deal(lengths: dict, credit: dict, share: dict) -> Iterator[tuple]:
    """Deficit round-robin over queues of documents: ``(source, place, start, length, sequence,
    offset)`` for each part sent, where ``place`` counts the source's documents.

    ``lengths`` has each source's document lengths, ``credit`` the tokens it is owed at the
    start and ``share`` its part of the mixture.  Every token is sent exactly once.
    """
    queues = {s: deque(enumerate(x)) for s, x in lengths.items() if len(x)}
    start = dict.fromkeys(queues, 0)
    credit = {s: float(credit.get(s, 0)) for s in queues}
    sequence, offset = 0, 0
    while queues:
        total = sum(share[s] for s in queues)
        rate = {s: max(SEQUENCE, PART * len(queues)) * share[s] / total for s in queues}
        emptied = False
        while not emptied:
            for s in list(queues):
                queue = queues[s]
                credit[s] += rate[s]
                while queue:
                    place, length = queue[0]
                    left = length - start[s]
                    if credit[s] < min(left, PART):
                        break
                    size = min(left, int(credit[s]), SEQUENCE - offset)
                    yield s, place, start[s], size, sequence, offset
                    credit[s] -= size
                    start[s] += size
                    offset += size
                    if offset == SEQUENCE:
                        sequence, offset = sequence + 1, 0
                    if start[s] == length:
                        queue.popleft()
                        start[s] = 0
                if not queue:
                    del queues[s]
                    emptied = True


def _split_tail(parts: list[tuple]) -> list[tuple]:
    """Cut the last, unfilled sequence into sequences of 2048, 1024, ... tokens: a power of
    two needs no padding."""
    if not parts or parts[-1][5] + parts[-1][3] == SEQUENCE:
        return parts
    last = parts[-1][4]
    filled = parts[-1][5] + parts[-1][3]
    bounds = [0]
    for bit in range(SEQUENCE.bit_length(), -1, -1):
        if filled >> bit & 1:
            bounds.append(bounds[-1] + (1 << bit))
    out = [p for p in parts if p[4] != last]
    for source, place, start, size, _, offset in (p for p in parts if p[4] == last):
        end = offset + size
        while offset < end:
            k = int(np.searchsorted(bounds, offset, side="right")) - 1
            take = min(end, bounds[k + 1]) - offset
            out.append((source, place, start, take, last + k, offset - bounds[k]))
            start, offset = start + take, offset + take
    return out


def _pack_run(run: pa.Table) -> pa.Table:
    queues: dict = {}
    credit, share = {}, {}
    columns = (run.column(c).to_pylist() for c in ("run", "source", "n", "id", "credit", "share"))
    stored = run.column("ids")
    number = None
    for row, (number, source, n, doc, owed, part) in enumerate(zip(*columns)):
        if part is not None:
            credit[source], share[source] = owed, part
        else:
            queues.setdefault(source, []).append((doc is None, doc or 0, row, n))
    for docs in queues.values():
        docs.sort()
    parts = _split_tail(list(deal({s: [d[3] for d in docs] for s, docs in queues.items()}, credit, share)))
    out = []
    row_now, ids = None, None
    for source, place, start, size, sequence, offset in parts:
        missing, doc, row, n = queues[source][place]
        if row != row_now:
            row_now, ids = row, _widened(stored[row].as_py())
        crc = zlib.crc32(ids[start : start + size].tobytes())
        out.append((None if missing else doc, source, start, size, crc, n, (number << 32) + sequence, offset))
    names = ["id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.string(), *[pa.int64()] * 6]
    return pa.table({k: pa.array(v, t) for k, v, t in zip(names, zip(*out), kinds)})


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    mixture: dict[str, float] | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, cutting them where needed.

    Returns a row per piece: ``<id_col>``, ``source``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Each document ends with ``end_id``.  ``mixture`` gives the target share of
    sources; by default each source's share of all tokens, so that all end together.  Sources
    that it leaves out count as the smallest one named.

    A null text is an empty one, a null source is a source, and rows without an id or with a
    repeated one are packed like all others.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        tokenizer_json = file.read()
    tokens = written_copy(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.col(text_col).cast("string").alias("text"),
        ).mapInArrow(_tokens(tokenizer_json, end_id), "id long, source string, n long, ids binary")
    )
    total = tokens.agg(F.sum("n")).first()[0] or 0
    runs = max(1, round(total / RUN_TOKENS))
    dealt = tokens.withColumn("run", F.pmod(F.xxhash64("id", "n"), F.lit(runs)))

    sums = dealt.groupBy("run", "source").agg(F.sum("n").alias("n"))
    shares = sums.groupBy("source").agg((F.sum("n") / F.lit(float(max(total, 1)))).alias("share"))
    if mixture:
        named = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        shares = shares.withColumn(
            "share", F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(float(min(mixture.values()))))
        )
    earlier = (Window.unboundedPreceding, -1)
    by_run = sums.groupBy("run").agg(F.sum("n").alias("all_n")).select(
        "run", F.coalesce(F.sum("all_n").over(Window.orderBy("run").rowsBetween(*earlier)), F.lit(0)).alias("all_before")
    )
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("run").rowsBetween(*earlier)), F.lit(0))
    balances = (
        sums.withColumn("before", before)
        .join(by_run, "run")
        .join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("run", "source", (F.col("share") * F.col("all_before") - F.col("before")).alias("credit"), "share")
    )
    packed = (
        dealt.unionByName(balances, allowMissingColumns=True)
        .groupBy("run")
        .applyInArrow(
            _pack_run,
            "id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
        )
    )
    return packed.withColumnRenamed("id", id_col)
