"""Releases of the whole archive: cascading rejections, and loads that fail half-way."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paddock.sources.release import current_release, load_archive, release_report
from tests.conftest import rows_of
from tests.edge import edge_archive, frame


def test_rows_that_refer_to_rejected_rows_are_rejected(spark, scratch):
    # The race of the second season loses its year; one lap is sent twice.
    a = edge_archive(spark)
    races = a.table("races").withColumn("year", F.when(F.col("race_id") != 20, F.col("year")))
    laps = a.table("lap_times").unionByName(a.table("lap_times").where("lap = 1"))
    report = load_archive(a.with_table("races", races).with_table("lap_times", laps), scratch)
    assert rows_of(report) == [
        ("constructor_results", 10, 9, 0, 1), ("constructors", 3, 3, 0, 0), ("drivers", 5, 5, 0, 0),
        ("lap_times", 10, 7, 1, 2), ("pit_stops", 7, 6, 0, 1), ("qualifying", 0, 0, 0, 0),
        ("races", 4, 3, 0, 1), ("results", 10, 9, 0, 1), ("team_colors", 2, 2, 0, 0)]
    tables = current_release(spark, scratch)
    assert tables["results"].where("race_id = 20").count() == 0
    rejected = tables["rejected"].groupBy("table_name", "reason").count()
    assert ("lap_times", "unknown race", 2) in rows_of(rejected)
    assert ("races", "missing year", 1) in rows_of(rejected)


def test_a_failed_load_leaves_the_release_before_it(spark, scratch):
    assert current_release(spark, scratch) == {} and release_report(spark, scratch).count() == 0
    a = edge_archive(spark)
    load_archive(a, scratch)
    before, held = rows_of(release_report(spark, scratch)), current_release(spark, scratch)
    # Fails in the last table, after eight others were written.
    broken = a.table("pit_stops").withColumn("lap", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(PySparkException):
        load_archive(a.with_table("races", frame(spark, "races", [])).with_table(
            "pit_stops", broken), scratch)
    assert rows_of(release_report(spark, scratch)) == before
    assert current_release(spark, scratch)["races"].count() == 4
    load_archive(a.with_table("drivers", frame(spark, "drivers", [])), scratch)
    assert current_release(spark, scratch)["drivers"].count() == 0
    assert held["drivers"].count() == 5


def test_loading_again_gives_the_same_release(spark, scratch):
    a = edge_archive(spark)
    first = rows_of(load_archive(a, scratch))
    tables = {name: rows_of(table) for name, table in current_release(spark, scratch).items()}
    assert rows_of(load_archive(a, scratch)) == first
    assert {name: rows_of(t) for name, t in current_release(spark, scratch).items()} == tables
