"""The history of population figures is the same whatever the order and number of files."""

import datetime as dt

from strata.streaming import history

RECORD = "record_id long, source_file string, file_time timestamp_ntz, field array<struct<_VALUE string, _name string, _key string>>"


def day(n):
    return dt.datetime(2024, 1, n)


def record(row, when, value, year="2020"):
    """A made-up population record."""
    fields = [("Aland", "Country or Area", "ALN"), (year, "Year", None), (value, "Value", None)]
    return (row, "feed", when, fields)


def test_late_files_correct_stored_spans(spark, tmp_path):
    aliases = spark.createDataFrame([], "alias string, canonical string")
    incoming, table, checkpoint = (str(tmp_path / x) for x in ("in", "history", "ck"))

    def deliver(*records):
        spark.createDataFrame(records, RECORD).coalesce(1).write.mode("append").parquet(incoming)
        return run()

    def run():
        history.start_population_history(spark, incoming, aliases, table, checkpoint).awaitTermination()
        found = history.read_history(spark, table).orderBy("year", "valid_from").collect()
        return [(r.year, r.valid_from.day, r.valid_to and r.valid_to.day, r.population, r.record_id) for r in found]

    # The second figure repeats the first; of two on one day, the higher record counts.
    first = deliver(record(1, day(1), "5"), record(3, day(9), "5"), record(2, day(9), "8"), record(4, day(2), "n/a"))
    assert first == [(2020, 1, None, 5, 1)]
    assert run() == first  # nothing new
    # A late file makes the repeated figure a change; another year is untouched by it.
    late = deliver(record(5, day(4), "7"), record(6, day(4), "1", "2021"))
    assert late == [(2020, 1, 4, 5, 1), (2020, 4, 9, 7, 5), (2020, 9, None, 5, 3), (2021, 4, None, 1, 6)]
    assert deliver(record(7, day(6), "2", "2021"))[:3] == late[:3]


def test_a_batch_that_runs_again_is_stored_once(spark, tmp_path):
    aliases = spark.createDataFrame([], "alias string, canonical string")
    records = spark.createDataFrame([record(1, day(1), "5")], RECORD)
    table = str(tmp_path / "history")
    for _ in range(2):
        history._merge(records, 0, aliases, table)
    assert len(spark.read.parquet(f"{table}/commits").collect()) == 1
    assert history.read_history(spark, table).count() == 1
