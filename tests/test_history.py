"""Histories that are merged from batches, and the edges of cast changes. All records are made up for the tests."""

import datetime as dt

from helpers import spark_rows
from marquee.plans import history, overview
from marquee.sources.archive import read_table

START = dt.datetime(2024, 3, 4)


def test_history_is_the_same_for_any_order_of_batches(spark, odd, tmp_path):
    records = read_table(spark, odd, "title_basics")
    want = spark_rows(history.title_history(spark, odd))
    log = None
    for part in (2, 0, 1, 0):  # out of order, and one batch twice
        log = history.merge_records(log, records.where(f"seq % 3 = {part}"))
    assert spark_rows(history.versions_of(log)) == want
    for _ in range(2):  # a replay into a stored log
        assert spark_rows(history.title_history(spark, odd, target=str(tmp_path / "log"))) == want


def test_cast_changes_between_sendings(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    # 30 minutes after the one before is still the same sending; a minute more isn't.
    credits = [("t", "a", at(0)), ("t", "b", at(30)), ("t", "a", at(61)), ("t", "c", at(61)), ("t", "c", at(61)), ("t", "b", at(62))]
    persons = [("a", "Ann", at(0)), ("a", "ANN", at(61)), ("b", "Bo", at(35)), ("c", "Cy", at(66)), ("c", None, at(61))]
    got = history.cast_changes(spark.createDataFrame(credits, "title_id string, name_id string, ts timestamp"),
                               spark.createDataFrame(persons, "name_id string, primary_name string, ts timestamp"))
    assert {tuple(r)[2:] for r in got.collect()} == {("b", "dropped", "Bo", True), ("c", "appeared", "Cy", False)}


def test_broken_references_are_written_aside(spark, odd, tmp_path):
    counts = overview.catalogue_reference_audit(spark, odd, aside=str(tmp_path / "broken")).collect()
    assert len(counts) == 10
    broken = spark.read.parquet(str(tmp_path / "broken")).groupBy("reference").count().collect()
    assert {r.reference: r["count"] for r in broken} == {r.reference: r.broken_ids for r in counts if r.broken_ids}
