"""Stages of the corpus pipeline on documents whose ids are missing or repeat, made up for the tests."""

import random

import corpus_pipeline as pipeline

KIND = "doc_id long, text string, lang string"


def _texts(docs):
    return sorted(r.text for r in docs.collect())


def test_each_row_is_judged_by_its_own_quality(spark):
    rng = random.Random(3)
    words = [a + b for a in "ka lo mi ne ru sa ti vo".split() for b in "ber dan fel gor hul jim".split()]
    good = [" ".join(rng.choices(words, k=60)).capitalize() + "." for _ in range(80)]
    junk = [" ".join(w + "&&&" for w in rng.choices(words, k=60)) for _ in range(8)]
    docs = spark.createDataFrame([([None, 7][i % 2], t, "x") for i, t in enumerate(good + junk)], KIND)
    assert _texts(pipeline.good_quality(spark, docs, "")) == sorted(good)


def test_one_copy_stays_whatever_its_id(spark):
    rows = [(None, "a b"), (7, "a b"), (7, "a b"), (3, "A  B"), (7, "c d"), (None, "e f"), (None, "e f")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], KIND)
    found = pipeline.one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in found.collect()) == [("A  B", 3), ("c d", 7), ("e f", None)]


def test_a_leak_removes_its_own_row_only(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"see {item} end"), (None, "clean one"), (7, item), (7, "clean two")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], KIND)
    assert _texts(pipeline.no_benchmark(spark, docs, str(tmp_path))) == ["clean one", "clean two"]
