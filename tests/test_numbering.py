"""Dense sequence numbers over many partitions."""

from pyspark.sql import functions as F

from strata.operators.numbering import sequence_numbers


def test_numbers_are_dense_and_follow_the_order(spark):
    df = spark.range(0, 5000, 1, numPartitions=13).select((F.col("id") * 7919 % 5003).alias("v"))
    out = sequence_numbers(df, [F.col("v")], "n").collect()
    pairs = sorted((r.n, r.v) for r in out)
    assert [n for n, _ in pairs] == list(range(1, 5001))
    values = [v for _, v in pairs]
    assert values == sorted(values)


def test_numbering_ignores_input_partitioning(spark):
    base = spark.range(0, 777).select((F.col("id") * 31 % 1009).alias("v"))
    a = {r.v: r.n for r in sequence_numbers(base.repartition(1), [F.col("v")], "n").collect()}
    b = {r.v: r.n for r in sequence_numbers(base.repartition(17), [F.col("v")], "n").collect()}
    assert a == b


def test_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("v"))
    assert sequence_numbers(df, [F.col("v")], "n").count() == 0


def test_surrogate_keys_survive_repartitioned_sources(spark, data_root):
    from strata.plans.warehouse import Warehouse
    from strata.sources.tables import Sources

    src = Sources.from_folder(spark, f"{data_root}/odd")
    shuffled = Sources(**{**src.__dict__, "gdp_sheet": src.gdp_sheet.repartition(11)})
    a = {r.country_norm: r.country_key for r in Warehouse(src).surrogate_keys.collect()}
    b = {r.country_norm: r.country_key for r in Warehouse(shuffled).surrogate_keys.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
