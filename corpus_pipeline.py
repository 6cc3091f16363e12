"""From raw documents to training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)``; its result is written as Parquet and
read again as the documents of the next one.  All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import without_leaks
from strata.llm.language import identify_languages, learn_languages
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality_rules import judge_quality
from strata.llm.queries import tokenizer_file
from strata.session import written_copy


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as a struct in ``doc``.  Operators that judge single texts return it in place of
    an id, so that verdicts need no join."""
    return docs.select(F.struct("*").alias("doc"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, among them those without a text."""
    return judge_quality(_whole(docs), "doc", "doc.text").where("kept").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, among them those without a letter."""
    return identify_languages(_whole(docs), learn_languages(docs), "doc", "doc.text").where("accepted").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the least id."""
    # Ids may be null or repeat, so every row has a number, which is written with it.
    docs = written_copy(_whole(docs).withColumn("row", F.monotonically_increasing_id()))
    groups = near_duplicates(docs, "row", "doc.text").select("row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = docs.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first"))
    return docs.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a test item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written_copy(stage(spark, docs, folder))
    return docs
