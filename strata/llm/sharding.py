"""Sharding by best-fit-decreasing bin packing of indivisible groups of equal texts.

Groups of one size are alike, so the packing needs only how many groups there are of each
size: Spark counts them, and whole runs of equal groups enter a bin at once.  All distinct
sizes together are at most the square root of twice the bytes of the corpus, so this
histogram stays small: 14 million rows at the very most for 100 TB.
"""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.numbering import sequence_numbers
from strata.session import written_copy

ROW_BYTES = 8


class Capacities:
    """A balanced search tree (a treap) of the bins' remaining capacities."""

    def __init__(self) -> None:
        self._root: list | None = None  # [key, priority, left, right]
        self._random = Random(0)

    def _split(self, node: list | None, key: tuple) -> tuple:
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [*node[:3], low], high
        low, high = self._split(node[2], key)
        return low, [*node[:2], high, node[3]]

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return [*low[:3], self._merge(low[3], high)]
        return [*high[:2], self._merge(low, high[2]), high[3]]

    def add(self, capacity: int, number: int) -> None:
        low, high = self._split(self._root, (capacity, number))
        self._root = self._merge(self._merge(low, [(capacity, number), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least ``(capacity, bin)`` that has room for ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self._root = self._merge(low, rest)
        return node[0]


def best_fit_decreasing(sizes: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Runs ``(size, groups, bin)`` in the order of ``sizes``, which holds ``(size, groups)`` with
    the largest first.  Each group enters the fullest bin that has room for it, or a new one."""
    tree, runs, bins = Capacities(), [], 0
    for size, groups in sizes:
        while groups:
            found = tree.take_tightest(size)
            if found is None:
                found, bins = (max(capacity, size), bins), bins + 1
            room, number = found
            fit = min(groups, room // size)
            runs.append((size, fit, number))
            tree.add(room - fit * size, number)
            groups -= fit
    return runs


def balanced_runs(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Best-fit-decreasing runs over exactly ``shards`` bins, with the least capacity for which
    they suffice.  A group above the mean size of the shards left gets one of its own."""
    sizes, runs, first = [list(x) for x in sizes], [], 0
    total = sum(size * groups for size, groups in sizes)
    while sizes and first < shards - 1 and sizes[0][0] * (shards - first) >= total:
        runs.append((sizes[0][0], 1, first))
        first, total = first + 1, total - sizes[0][0]
        sizes[0][1] -= 1
        if not sizes[0][1]:
            del sizes[0]
    if not sizes:
        return runs
    left = shards - first
    low, step, best = -(-total // left), 1, None
    while best is None:  # the least capacity that is enough lies between the last two tried
        tried = best_fit_decreasing(sizes, low + step)
        if max(x[2] for x in tried) < left:
            best = tried
        else:
            step *= 2
    low, high = low + step // 2, low + step
    while high - low > max(1, low // 100_000):
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(x[2] for x in tried) < left:
            best, high = tried, middle
        else:
            low = middle
    return runs + [(size, groups, first + number) for size, groups, number in best]


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents out to ``shards`` shards of nearly equal bytes, equal texts together.

    Returns ``<id_col>``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``law``
    (``bytes``), ``shard`` from 0, ``slot`` (the row's place in its shard, from 0 without gaps)
    and ``grown_shard`` (null: another number of shards deals all rows anew).

    A null text counts as an empty one.  Repeated ids and null ids are rows like all others.
    An empty table gives an empty one.  If one text's copies outweigh a shard's share, they get
    a shard of their own and the rest is balanced over the others.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = written_copy(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    same_text = ["size", "text_crc32", "text_hash"]
    groups = sequence_numbers(
        rows.groupBy(*same_text).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes")),
        [F.desc("bytes"), *same_text],
        "place",
        start=0,
    )
    histogram = groups.groupBy("bytes").agg(F.count(F.lit(1)).alias("groups")).orderBy(F.desc("bytes")).toArrow()
    runs, place = [], 0
    for size, count, shard in balanced_runs(
        list(zip(histogram.column(0).to_pylist(), histogram.column(1).to_pylist())), shards
    ):
        runs.append((size, place, place + count, shard))
        place += count
    runs = spark.createDataFrame(runs, "bytes long, first long, until long, shard int")
    sharded = groups.join(runs, "bytes").where("place >= first AND place < until").select(*same_text, "shard")

    part, row = F.spark_partition_id(), F.monotonically_increasing_id()
    placed = written_copy(
        rows.join(sharded, same_text)
        .select("id", "size", "text_crc32", "shard")
        .sortWithinPartitions("shard")
        .withColumn("part", part)
        .withColumn("row", row)
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first_row"))
        .select("shard", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_row")).alias("shift"))
    )
    return placed.join(starts, ["shard", "part"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("row") + F.col("shift")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
