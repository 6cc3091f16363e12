"""Language identification by compression.

A zstandard compressor that starts with text of a language as its dictionary packs more
text of that language smaller.  Each text is compressed once per language, and the smallest
result wins; if the runner-up is nearly as small, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The dictionary of a language is made of at most so many texts, cut to so many characters
#: each.  These two parameters bound the labelled sample, whatever the size of the corpus.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 1024
UNKNOWN = "und"
#: Bytes by which a result has to be smaller for its odds to grow by a factor of e.
ODDS_BYTES = 4.0
LEAST_SCORE = 0.55
#: Short matches count: words of related languages share few long ones.
SETTINGS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 3,
    "window_log": 20,
    "write_content_size": False,
    "write_dict_id": False,
}


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> dict[str, bytes]:
    """Dictionary content per language from a bounded sample of ``labelled``.

    Rows without an id, text or language are left out.  The sample is fixed by a hash of the
    ids, so it does not depend on the order or the number of partitions.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    order = Window.partitionBy("lang").orderBy("order", "id")
    chosen = (
        known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
        .withColumn("order", F.xxhash64("id"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .select("id", "place")
    )
    texts = (
        known.select(
            F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text")
        )
        .join(F.broadcast(chosen), "id")  # at most SAMPLE_TEXTS rows a language
        .orderBy("lang", "place")
        .toArrow()
    )
    content: dict[str, list[str]] = {}
    for lang, text in zip(texts.column("lang").to_pylist(), texts.column("text").to_pylist()):
        content.setdefault(lang, []).append(text.lower())
    return {lang: "\n".join(some).encode() for lang, some in content.items()}


def _classifier(content: dict[str, bytes]):
    names = sorted(content)

    def sizes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for name in names:
            words = zstandard.ZstdCompressionDict(content[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(**SETTINGS)
            packers.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                if not packers or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                data = text.lower().encode()
                sizes = np.array([len(p.compress(data)) for p in packers], dtype=float)
                best = int(sizes.argmin())
                found.append(names[best])
                scores.append(float(1 / np.exp((sizes[best] - sizes) / ODDS_BYTES).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    return sizes_of


def identify_languages(
    docs: DataFrame, content: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(<id_col>, lang_pred, score, accepted)`` for every row of ``docs``, from its whole text.

    ``score`` (0 to 1) is the winner's share of the odds; ``accepted`` is false where it is
    below ``LEAST_SCORE``.  A text that is null or has no letter is ``und`` with score 0 and
    is not accepted.  On a tie, the first language by name wins.  Ids may be null or repeat,
    and may be structs.
    """
    found = T.StructType().add("id", docs.schema[id_col].dataType).add("lang_pred", "string").add("score", "double")
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_classifier(content), found)
        .withColumn("accepted", F.col("score") >= LEAST_SCORE)
        .withColumnRenamed("id", id_col)
    )
