"""Near-duplicate documents through an inverted join of MinHash signature coordinates.

Two texts are linked when their sets of five-word shingles are at least 75% alike
(shared shingles over all shingles of both).  The work goes in four steps:

1. Every text gets a signature of 32 coordinates, each the least value of one hash over
   its shingles.  Two sets agree in a coordinate with a chance equal to their likeness.
   Texts with one and the same set go on as one.
2. Texts are posted under each coordinate value.  Linked texts agree in at least
   ``MATCHES`` of the 32 coordinates but for about 1 pair in 30 million, so they must
   meet in a posting list even if each text skips its ``MATCHES - 1`` most frequent
   values.  Thus the lists of passages that many documents share are not merged.
3. The least text of a list is its hub.  Texts are gathered by hub, once for all the lists
   they share, and large groups are dealt out in pairs of blocks.
4. Inside a block pair, shared shingles are counted exactly on whole sets, for all of its
   texts at once.  Only a tree of links leaves the task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.words import mix, shingle_sets
from strata.session import written_copy

COORDINATES = 32
MATCHES = 10
LIKENESS = 75  # per cent

#: A block of a hub's texts holds about so many texts, or shingles if that makes more blocks.
BLOCK_TEXTS = 400
BLOCK_SHINGLES = 1_000_000
#: Shingles that are counted at once inside a block pair.
COLUMNS = 4096

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_COORDINATE = mix(np.arange(101, 101 + COORDINATES, dtype=np.uint64))


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), COLUMNS):
        part = shingles[None, at : at + COLUMNS] * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return mix(least ^ _COORDINATE)  # equal values of two coordinates stay apart


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        size, one, two = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        signatures = np.zeros((n, COORDINATES), np.uint64)
        for row, shingles in shingle_sets(batch.column(1)):
            size[row] = len(shingles)
            if len(shingles):
                one[row], two[row] = shingles.sum(), mix(shingles).sum()
                signatures[row] = _signature(shingles)
        offsets = np.arange(0, n * COORDINATES + 1, COORDINATES, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.int64()),
                pa.array(size),
                pa.array(one.view(np.int64)),
                pa.array(two.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(signatures.ravel().view(np.int64))),
            ],
            names=["id", "n_shingles", "set_one", "set_two", "signature"],
        )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    place = np.cumsum(common) - 1
    owner, column = owner[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        has = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        counts += has @ has.T  # exact: a chunk's counts are far below 2 ** 24
    return counts


def _link_tree(block: pa.Table) -> pa.Table:
    """The texts of a block pair, each with the least text it is linked to, directly or not."""
    ids = block.column("id").to_numpy()
    sets = [s for _, s in sorted(shingle_sets(block.column("text").combine_chunks()), key=lambda x: x[0])]
    size = np.array([len(s) for s in sets], dtype=np.float64)
    shared = shared_counts(sets)
    linked = (100 * shared >= LIKENESS * (size[:, None] + size[None, :] - shared)) & (shared > 0)
    label, before = ids.copy(), None
    top = np.iinfo(np.int64).max
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(linked, label[None, :], top).min(axis=1))
    moved = label != ids
    return pa.table({"a": ids[moved], "b": label[moved]})


def _hub_pairs(texts: DataFrame) -> DataFrame:
    """``(hub, id, n_shingles)``: each text beside the hubs of the lists that it is posted in."""
    postings = texts.select("id", "n_shingles", F.explode("signature").alias("value"))
    lists = postings.groupBy("value").agg(F.count(F.lit(1)).alias("posted")).where("posted > 1")
    by_text = Window.partitionBy("id").orderBy(F.desc("posted"), "value")
    posted = written_copy(
        postings.join(lists, "value")
        .withColumn("place", F.row_number().over(by_text))
        .where(F.col("place") >= MATCHES)
        .select("id", "n_shingles", "value")
    )
    hubs = posted.groupBy("value").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("posted")).where("posted > 1")
    return posted.join(hubs, "value").select("hub", "id", "n_shingles").distinct()


def _block_pairs(pairs: DataFrame) -> DataFrame:
    """``(hub, one, two, id)``: the block pairs that each text takes part in."""
    sizes = pairs.groupBy("hub").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (
        pairs.join(sizes, "hub")
        .select("hub", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("hub", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its class of near duplicates.

    Returns ``(<id_col>, n_shingles, component_id, kept)``, one row per row of ``docs``:
    the size of its shingle set, the smallest id reachable over links (its own included),
    and whether that is its own id.  Other columns of ``docs`` are ignored.

    A text with fewer than five words counts as one shingle.  A null text or one without
    words has none and is linked with nothing.  Rows that repeat an id are one document.  A
    row without an id gets a null component and is kept.  An empty table gives an empty one.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = written_copy(
        source.mapInArrow(
            _sketches, "id long, n_shingles long, set_one long, set_two long, signature array<long>"
        )
    )
    full = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    same_set = ["set_one", "set_two", "n_shingles"]
    first = full.groupBy(*same_set).agg(F.min("id").alias("first"))
    members = full.drop("signature").join(first, same_set)
    texts = full.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    blocks = _block_pairs(written_copy(_hub_pairs(texts)))
    # Block pairs grow with the corpus, so they are never broadcast, however few they are.
    trees = (
        blocks.hint("merge")
        .join(source.where("id IS NOT NULL"), "id")
        .select("hub", "one", "two", "id", "text")
        .groupBy("hub", "one", "two")
        .applyInArrow(_link_tree, "a long, b long")
    )
    classes = components(trees, "a", "b")
    by_first = members.join(
        classes.select(F.col("node").alias("first"), "component"), "first", "left"
    ).select("id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    alone = sketches.where("n_shingles = 0 OR id IS NULL").select(
        "id", "n_shingles", F.col("id").alias("component_id")
    )
    return by_first.union(alone).select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
