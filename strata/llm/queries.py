"""The operators as jobs over tables in one folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.collocations import collocations
from strata.llm.decontamination import benchmark_leaks
from strata.llm.dialogues import rotate_speakers
from strata.llm.fingerprints import fingerprint_duplicates
from strata.llm.html_text import extract_text
from strata.llm.language import identify_languages, learn_languages
from strata.llm.near_duplicates import near_duplicates
from strata.llm.ngram_model import score_texts
from strata.llm.packing import pack_documents
from strata.llm.quality_rules import judge_quality
from strata.llm.sharding import shard_documents

SHARDS = 24


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """One in so many documents is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 1


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(_table(spark, folder, "documents"), SHARDS)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is fit for training."""
    return judge_quality(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items that documents contain."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its speakers sees it."""
    return rotate_speakers(_table(spark, folder, "conversations"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents by a model of four fifths of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(5))
    scored = score_texts(docs, docs.where("NOT coalesce(held_out, false)"))
    return scored.withColumn("held_out", _held_out(5)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~_held_out(3))))
    return found.select("doc_id", _held_out(3).alias("held_out"), "lang_pred", "score", "accepted")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences with an even mix of sources."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the class of texts that have nearly the same one."""
    return fingerprint_duplicates(_table(spark, folder, "documents"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations(_table(spark, folder, "documents"))
