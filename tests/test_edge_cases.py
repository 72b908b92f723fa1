"""Semantics pinned on the hand-made archive: ties, drops, overlaps, fences and labels."""

from __future__ import annotations

import pytest
from paddock.functions.columns import clock_label
from paddock.plans import  laps, seasons
from tests.edge import at, edge_archive, frame


@pytest.fixture(scope="module")
def edge(spark):
    return edge_archive(spark)


def test_standings_ties_go_to_lower_id(edge):
    rows = {r.result_id: r for r in seasons.driver_standings(edge, 2020).collect()}
    assert (rows[4].cumulative_points, rows[4].ranking) == (16.0, 1)
    assert (rows[5].cumulative_points, rows[5].ranking) == (16.0, 2)


def test_standings_absent_driver_and_colour_drop(edge):
    rows = seasons.driver_standings(edge, 2020).where("race_id = 12").collect()
    got = sorted((r.result_id, r.driver_id, r.cumulative_points, r.ranking) for r in rows)
    # Driver 1 missed race 12; driver 2 holds ranks 2 and 3; rank 1 (no colour) is dropped.
    assert got == [(7, 2, 16.5, 2), (9, 2, 16.5, 3)]


def test_standings_race_order_and_selection_keeps_ranks(edge):
    rows = seasons.driver_standings(edge, 2020, ["Bo Lin"]).collect()
    assert {(r.race_id, r.race_order) for r in rows} == {(10, 1), (11, 2), (12, 3)}
    assert sorted(r.ranking for r in rows) == [2, 2, 2, 3]
    assert seasons.driver_standings(edge, 2020, []).count() == 0


def test_constructor_standings_final_race(edge):
    rows = seasons.constructor_standings(edge, 2020).where("race_id = 12").collect()
    got = sorted((r.constructor_name, r.cumulative_points, r.ranking) for r in rows)
    assert got == [("Blue", 16.0, 3), ("Red", 16.5, 2)]


def test_season_summary_merges_by_name(edge):
    rows = {r.name: (r.wins, r.poles, r.points)
            for r in seasons.driver_season_summary(edge, 2020).collect()}
    assert rows == {"Cy Oak": (1, 0, 21.0), "Bo Lin": (1, 2, 16.5), "Ada Roe": (1, 1, 16.0)}


def test_lap_fences(edge):
    f = laps.lap_fences(edge).collect()[0]
    assert (f.q1, f.q3, f.lower, f.upper) == (90000.0, 92000.0, 87000.0, 95000.0)
    assert (f.n, f.below, f.above) == (9, 1, 2)


def test_fastest_lap_after_trim_and_colour(edge):
    rows = laps.race_fastest_lap(edge, 2020, "North GP").collect()
    assert sorted((r.driver_name, r.lap_time) for r in rows) == [
        ("Ada Roe", "01:30.000"), ("Bo Lin", "01:30.000")]


def test_lap_record_untrimmed(edge):
    rows = laps.event_lap_record(edge, "North GP").collect()
    assert [(r.driver_name, r.lap_time) for r in rows] == [("Ada Roe", "01:00.000")]


def test_lap_trend_pools_years(edge):
    rows = {r.year: r for r in laps.lap_trend(edge, "North GP").collect()}
    assert rows[2020].best_ms == 60000 and abs(rows[2020].mean_ms - 86166.6667) < 1e-3
    assert rows[2021].mean_ms == 1907502.0 and rows[2021].best_ms == 92000
    assert rows[2021].mean_time == "31:47.502"


def test_clock_label_does_not_wrap(spark):
    df = spark.createDataFrame([(3723004,), (None,), (0,)], "ms bigint")  # made-up durations
    got = [r.t for r in df.select(clock_label("ms").alias("t")).collect()]
    assert got == ["62:03.004", None, "00:00.000"]


def test_value_on_fence_is_trimmed_and_zero_iqr_removes_all(spark, edge):
    # Made-up laps, all equal, so the IQR is 0 and both fences sit on the value.
    laps_on_fence = [(10, 1, 1, 100), (10, 1, 2, 100), (10, 1, 3, 100), (10, 1, 4, 100)]
    feed = frame(spark, "lap_times", [
        {"race_id": r, "driver_id": d, "lap": lap, "milliseconds": ms,
         "received_at": at(lap)} for r, d, lap, ms in laps_on_fence])
    a = edge.with_table("lap_times", feed)
    assert laps.race_laps(a, 2020, "North GP").count() == 0
    f = laps.lap_fences(a).collect()[0]
    assert (f.iqr, f.below, f.above) == (0.0, 4, 4)


def test_position_above_level_count_is_off_scale(spark, edge):
    # Made-up entries: two classified, one at position 7, and a DNF: three labels (1, 7, DNF).
    res = frame(spark, "results", [
        {"result_id": 1, "race_id": 10, "driver_id": 1, "constructor_id": 1, "position": 1,
         "points": 1.0},
        {"result_id": 2, "race_id": 10, "driver_id": 2, "constructor_id": 2, "position": 7,
         "points": 0.0},
        {"result_id": 3, "race_id": 10, "driver_id": 3, "constructor_id": 1, "points": 0.0}])
    a = edge.with_table("results", res)
    rows = {r.result_id: r.position_order for r in seasons.season_driver_results(a, 2020).collect()}
    assert rows == {1: 1, 2: None, 3: 4}
    lv = seasons.season_position_levels(a).collect()[0]
    assert (lv.levels, lv.max_position, lv.off_scale) == (3, 7, 1)


def test_repeated_entry_multiplies_laps(spark, edge):
    # Made-up laps. Driver 2 has two entries in race 12; a lap there appears once per entry.
    feed = frame(spark, "lap_times", [
        {"race_id": r, "driver_id": d, "lap": i + 1, "milliseconds": ms,
         "received_at": at(i)}
        for i, (r, d, ms) in enumerate([(10, 1, 90000), (10, 2, 91000), (12, 2, 90500),
                                        (11, 1, 90800), (10, 1, 91200)])])
    a = edge.with_table("lap_times", feed)
    rows = laps.race_laps(a, 2020, "East GP").collect()
    assert sorted(r.result_id for r in rows) == [7, 9]


def test_shared_drive_colour_comes_from_first_entry(spark, edge):
    rows = {r.driver_name: r.color for r in seasons.driver_standings_series(
        edge, 2020).select("driver_name", "color").collect()}
    assert rows["Bo Lin"] == "#0000FF"


def test_champions_count_every_entry(edge):
    champs = sorted((r.year, r.driver_name, r.points, r.wins)
                    for r in seasons.season_champions(edge).collect())
    assert champs == [(2020, "Cy Oak", 21.0, 1), (2021, "Ada Roe", 10.0, 1)]
    teams = sorted((r.year, r.constructor_name, r.points)
                   for r in seasons.constructor_champions(edge).collect())
    assert teams == [(2020, "Grey", 21.0), (2021, "Blue", 10.0)]


def test_career_summary_merges_namesakes(edge):
    rows = {r.driver_name: r for r in seasons.driver_career_summary(edge).collect()}
    ada = rows["Ada Roe"]
    assert (ada.seasons, ada.entries, ada.wins, ada.podiums, ada.poles, ada.points) == (
        2, 3, 2, 3, 2, 26.0)
    assert (ada.first_year, ada.last_year) == (2020, 2021)
    assert "Di Fox" not in rows


def test_clock_label_is_exact_for_huge_values(spark):
    big = 9_007_199_254_740_993  # 2**53 + 1: not representable as a double
    df = spark.createDataFrame([(big,)], "ms bigint")
    label = df.select(clock_label("ms").alias("t")).collect()[0].t
    assert label == f"{big // 60000:02d}:{(big // 1000) % 60:02d}.{big % 1000:03d}"
