"""Incremental staging: the final staged rows equal the batch flattening,
whatever the batch sizes, across a stop and a restart."""

import tempfile

from pyspark.sql import functions as F

from strata import jobs
from strata.plans import ingest
from strata.sources.tables import read_table
from strata.streaming import staging


def _split(df, folder, parts, first=0):
    """Write ``df`` as ``parts`` separate files, as if they arrived one by one."""
    for i in range(parts):
        df.where(F.col(df.columns[0]) % parts == i).coalesce(1).write.parquet(f"{folder}/part={first + i}")


def test_population_stage_resumes_without_loss_or_duplicates(spark, data_root):
    folder = f"{data_root}/odd"
    records = read_table(spark, folder, "population_records")
    aliases = read_table(spark, folder, "country_aliases")
    root = tempfile.mkdtemp(prefix="strata-stream-")
    first, rest = records.where("record_id % 2 = 0"), records.where("record_id % 2 = 1")
    src = f"{root}/incoming"
    _split(first, f"{src}/a", 3)
    out, ck = f"{root}/stage", f"{root}/ck"
    q = staging.start_population_stage(spark, f"{src}/a", aliases, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    # Restart the same query over a folder that has received more files.
    _split(rest, f"{src}/a", 2, first=3)
    rows = staging.run_population_stage(spark, f"{src}/a", aliases, out, ck, max_files_per_trigger=2)
    want = ingest.population_rows(records, aliases)
    assert rows.count() == want.count()
    assert rows.select("record_id").distinct().count() == want.count()
    assert rows.exceptAll(want.select(*rows.columns)).count() == 0


def test_gdp_stage_gives_seven_cells_per_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sheet = read_table(spark, folder, "gdp_sheet")
    aliases = read_table(spark, folder, "country_aliases")
    root = tempfile.mkdtemp(prefix="strata-stream-")
    _split(sheet, f"{root}/in", 4)
    rows = staging.run_gdp_stage(spark, f"{root}/in", aliases, f"{root}/stage", f"{root}/ck", max_files_per_trigger=1)
    again = staging.run_gdp_stage(spark, f"{root}/in", aliases, f"{root}/stage", f"{root}/ck")
    want = ingest.gdp_cells(sheet, aliases)
    assert rows.count() == 7 * sheet.count() == again.count()
    assert again.exceptAll(want.select(*again.columns)).count() == 0


def test_a_new_year_arrives_after_a_restart(spark, tmp_path):
    # Made-up sheet rows; the second file has another year and lacks one.
    aliases = spark.createDataFrame([("al", "aland")], "alias string, canonical string")
    ids = "line_id long, workbook string, sheet_row int, country string"
    src, out, ck = (str(tmp_path / x) for x in ("in", "stage", "ck"))
    run = lambda: staging.run_gdp_stage(spark, src, aliases, out, ck)
    spark.createDataFrame([(1, "a", 2, "Al", "5", "6")], f"{ids}, y2024 string, y2025 string").write.parquet(f"{src}/part=0")
    assert run().count() == 2
    spark.createDataFrame([(2, "b", 2, "Al", "7", None)], f"{ids}, y2025 string, y2026 string").write.parquet(f"{src}/part=1")
    run()
    assert sorted((r.line_id, r.country_norm, r.year, r.value) for r in run().collect()) == [
        (1, "aland", 2024, "5"), (1, "aland", 2025, "6"), (2, "aland", 2025, "7"), (2, "aland", 2026, None),
    ]


def test_streams_find_a_table_in_one_file_or_many(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("population_records", "gdp_sheet", "country_aliases"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.population_stream_stage, jobs.gdp_stream_stage, jobs.population_history):
        one, many = (job(spark, f, root=str(tmp_path / f"{job.__name__}-{i}")) for i, f in enumerate((source, str(tmp_path))))
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()
