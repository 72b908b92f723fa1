"""Lap history: versions, deliveries in any order, and the laps as of any moment."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from paddock.operators.latest import latest_by_key
from paddock.plans.feeds import LAP_COLUMNS, LAP_KEYS
from paddock.plans.history import laps_at, merge_lap_history
from paddock.sources.archive import Archive
from tests.conftest import data_root, rows_of

START = datetime(2020, 1, 1)


def test_late_deliveries_correct_the_versions_around_them(spark, scratch):
    # Made-up arrivals of one lap: hour, position, time. The value of hour 0 returns at hour 4.
    arrivals = [(0, 1, 900), (1, 1, 900), (2, None, 900), (3, None, 900), (4, 1, 900), (5, 1, 800)]
    feed = spark.createDataFrame(
        [(1, 1, 1, position, ms, START + timedelta(hours=hour)) for hour, position, ms in arrivals],
        "race_id long, driver_id long, lap int, position int, lap_ms long, received_at timestamp_ntz")
    hour = F.hour("received_at")
    for n, part in enumerate([feed.where(hour.isin(0, 4, 5)), feed.where(hour.isin(1, 3)),
                              feed.where(hour.isin(0, 2)), feed]):
        found = merge_lap_history(part, f"{scratch}/arrivals", n).orderBy("version").collect()
        if n == 0:
            assert [(v.lap_ms, v.valid_from.hour) for v in found] == [(900, 0), (800, 5)]
    assert [(v.version, v.position, v.lap_ms, v.valid_from.hour, v.valid_to and v.valid_to.hour)
            for v in found] == [(1, 1, 900, 0, 2), (2, None, 900, 2, 4), (3, 1, 900, 4, 5),
                                (4, 1, 800, 5, None)]


def test_any_earlier_state_can_be_read(spark, scratch):
    feed = Archive.from_folder(spark, f"{data_root()}/odd").lap_feed()
    versions = merge_lap_history(feed, f"{scratch}/arrivals")
    for moment in feed.agg(F.percentile_approx("received_at", [0.1, 0.5, 1.0])).first()[0]:
        then = latest_by_key(feed.where(F.col("received_at") <= F.lit(moment)), LAP_KEYS, "received_at",
                             LAP_COLUMNS)
        columns = [*LAP_KEYS, "position", "lap_ms"]
        assert rows_of(laps_at(versions, F.lit(moment)).select(columns)) == rows_of(then.select(columns))


def test_versions_need_one_shuffle(spark, scratch, capsys):
    feed = Archive.from_folder(spark, f"{data_root()}/odd").lap_feed()
    merge_lap_history(feed, f"{scratch}/arrivals").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
