"""CSV dialect round trip and typed ingestion with quarantine."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paddock.functions.columns import session_time_ms
from paddock.sources import csv_dialect, ingest
from paddock.sources.archive import Archive
from tests.conftest import data_root, rows_of
from tests.edge import frame


def test_csv_round_trip_keeps_awkward_strings(spark, scratch):
    # Made-up strings with commas, quotes, line breaks, spaces and non-ASCII letters.
    rows = [{"result_id": 1, "race_id": 1, "driver_id": 1, "constructor_id": 1, "points": 0.5,
             "position_text": 'say "hi", then go', "time": " +1 lap ", "status_id": 1},
            {"result_id": 2, "race_id": 1, "driver_id": 2, "constructor_id": 1, "points": 1e-7,
             "position_text": "Ünïcødé\nsecond line", "time": "", "status_id": 1},
            {"result_id": 3, "race_id": 1, "driver_id": 3, "constructor_id": 1, "points": 25.0,
             "position_text": "R", "status_id": 1}]
    df = frame(spark, "results", rows)
    back = csv_dialect.round_trip(df, f"{scratch}/csv", "results")
    assert back.schema == df.schema
    assert rows_of(back) == rows_of(df)


def test_csv_quotes_every_string_and_tells_the_marker_from_text(spark, scratch):
    # Made-up colours, some of which look like the missing marker.
    colours = ["plain", "\\N", "\\\\N", "\\N\n", '"', "", None]
    df = spark.createDataFrame([(n, "a,b", c) for n, c in enumerate(colours)],
                               "constructor_id long, name string, color string").coalesce(1)
    csv_dialect.write_csv(df, f"{scratch}/quoted")
    lines = {row.value for row in spark.read.text(f"{scratch}/quoted").collect()}
    assert {'"constructor_id","name","color"', '0,"a,b","plain"', '4,"a,b",""""',
            '5,"a,b",""', "6,\"a,b\",\\N"} <= lines
    back = csv_dialect.read_csv(spark, f"{scratch}/quoted", "team_colors")
    assert [row.color for row in back.orderBy("constructor_id").collect()] == colours


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_of_other_programs_keeps_quoted_markers_as_text(spark, scratch, line_breaks):
    os.makedirs(f"{scratch}/other")
    # Made-up files in which missing values and text that looks like them stand side by side.
    for n in range(3):
        with open(f"{scratch}/other/{n}.csv", "w", newline="") as fh:
            fh.write("constructor_id,name,color\r\n"
                     f'{n}1,"\\N","\\N"\r\n{n}2,\\N,"\\\\N"\r\n{n}3,"say ""\\N"",""\\N""",\\N\r\n')
    back = csv_dialect.read_csv(spark, f"{scratch}/other", "team_colors", line_breaks)
    expected = [("\\N", "\\N"), (None, "\\\\N"), ('say "\\N","\\N"', None)] * 3
    assert [tuple(row)[1:] for row in back.orderBy("constructor_id").collect()] == expected


def test_csv_of_an_empty_table_and_of_many_partitions(spark, scratch):
    df = spark.range(0, 50, 1, 7).select(F.col("id").alias("constructor_id"), F.lit("x").alias("name"),
                                         F.lit("#000000").alias("color"))
    for n, rows in enumerate([df.limit(0), df, spark.createDataFrame([], df.schema)]):
        csv_dialect.write_csv(rows, f"{scratch}/many{n}")
        for line_breaks in (True, False):
            back = csv_dialect.read_csv(spark, f"{scratch}/many{n}", "team_colors", line_breaks)
            assert sorted(back.collect()) == sorted(rows.collect())


def test_csv_selects_by_header_name_and_fails_on_malformed_lines(spark, scratch):
    path = f"{scratch}/drivers_csv"
    with_extra = frame(spark, "drivers", [{"driver_id": 1, "forename": "Ada", "surname": "Roe"}])
    with_extra.select(F.lit("extra").alias("junk"), *reversed(with_extra.columns)) \
        .coalesce(1).write.option("header", True).option("nullValue", "\\N").csv(path)
    back = csv_dialect.read_csv(spark, path, "drivers").collect()[0]
    assert (back.driver_id, back.forename, back.surname) == (1, "Ada", "Roe")
    bad = f"{scratch}/bad_csv"
    os.makedirs(bad)
    # A made-up broken file: the second data line has too many fields and an open quote.
    with open(f"{bad}/part-0.csv", "w") as fh:
        fh.write('result_id,race_id\n1,2\n"unterminated,3,4,5\n')
    with pytest.raises((PySparkException, Py4JJavaError, ValueError)):
        csv_dialect.read_csv(spark, bad, "results").collect()
    typed = f"{scratch}/typed_csv"
    os.makedirs(typed)
    # A made-up file whose id is not a number.
    with open(f"{typed}/part-0.csv", "w") as fh:
        fh.write("driver_id,driver_ref,number,code,forename,surname,dob,nationality,url\n"
                 "1,ada,\\N,\\N,Ada,Roe,1990-01-01,Xland,u\n"
                 "x2,bo,\\N,\\N,Bo,Lin,1991-02-02,Xland,u\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_dialect.read_csv(spark, typed, "drivers").collect()


def test_ingest_quarantines_repeated_missing_and_unknown(spark, scratch):
    a = Archive.from_folder(spark, f"{data_root()}/sf0.001")
    drivers = a.table("drivers")
    first = drivers.limit(1)
    broken = drivers.unionByName(first).unionByName(
        first.withColumn("driver_id", F.lit(None).cast("bigint")))
    a = a.with_table("drivers", broken)
    ok = ingest.ingest(a, "drivers", f"{scratch}/out")
    q = spark.read.parquet(f"{scratch}/out/drivers_quarantine")
    assert ok.count() + q.count() == broken.count()
    assert q.count() == 3
    assert {r.reason for r in q.collect()} == {"repeated driver_id", "missing driver_id"}
    results = ingest.check_results(a)
    reasons = {r.reason for r in results.quarantine.collect()}
    assert reasons <= {"unknown driver", "repeated result_id"}


def test_team_colour_pattern(spark):
    tc = frame(spark, "team_colors", [
        {"constructor_id": 1, "name": "A", "color": "#a1B2c3"},
        {"constructor_id": 2, "name": "B", "color": "#12345"},
        {"constructor_id": 3, "name": "C", "color": "123456"},
        {"constructor_id": 4, "name": "D", "color": "#GGGGGG"}])
    out = ingest.check_team_colors(Archive.from_frames(team_colors=tc))
    assert [r.constructor_id for r in out.accepted.collect()] == [1]
    assert out.quarantine.count() == 3


def test_session_time_parsing(spark):
    # Made-up qualifying times, well-formed and not.
    values = [" 1:23.456 ", "12:00.001", "", "   ", None, "1:23", "abc", "0:59.999",
              "\t1:01.001\n"]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r.ms for r in df.select(session_time_ms("q").alias("ms")).collect()]
    assert got == [83456, 720001, None, None, None, None, None, 59999, 61001]


def test_colour_and_session_time_limits(spark):
    from pyspark.sql import functions as F

    from paddock.functions.columns import session_time_ms
    from paddock.sources.ingest import COLOUR_PATTERN

    df = spark.createDataFrame([("#aabbcc",), ("#aabbcc\n",), ("9" * 20 + ":00.000",),
                                ("9" * 17 + ":00.000",), ("1:02.003",)], "t string")
    got = [tuple(r) for r in df.select(F.col("t").rlike(COLOUR_PATTERN), session_time_ms("t")).collect()]
    assert got == [(True, None), (False, None), (False, None), (False, None), (False, 62003)]
