"""Chart series against a brute-force regrouping of the standings, and plan invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import seasons
from paddock.sources.archive import Archive
from tests.conftest import data_root


@pytest.fixture(scope="module")
def archive(spark):
    return Archive.from_folder(spark, f"{data_root()}/odd")


def test_standings_series_regroup_the_standings(archive):
    rows = seasons.driver_standings(archive, 2019).collect()
    expected: dict = {}
    for r in sorted(rows, key=lambda r: (r.race_id, r.result_id)):
        e = expected.setdefault(r.driver_id, {"color": r.color, "series": []})
        e["series"].append((r.race_id, r.race_name, r.cumulative_points, r.ranking))
    got = {r.driver_id: r for r in seasons.driver_standings_series(archive, 2019).collect()}
    assert set(got) == set(expected)
    for driver, e in expected.items():
        assert got[driver].color == e["color"]
        assert [tuple(x) for x in got[driver].series] == e["series"]


def test_team_and_results_series_cover_every_row(archive):
    rows = seasons.constructor_standings(archive, 2019).count()
    series = seasons.constructor_standings_series(archive, 2019)
    assert series.select(F.sum(F.size("series"))).collect()[0][0] == rows
    res = seasons.season_driver_results(archive, 2019).count()
    rs = seasons.driver_results_series(archive, 2019)
    assert rs.select(F.sum(F.size("series"))).collect()[0][0] == res


def test_unfiltered_ranks_are_one_to_n_before_colouring(archive):
    from paddock.operators.ordering import ordinal_rank, running_total
    from paddock.plans.views import driver_race_results
    rows = running_total(driver_race_results(archive), ["year", "driver_id"],
                         ["race_id", "result_id"], "points", "cumulative_points")
    rows = ordinal_rank(rows, ["year", "race_id"],
                        [F.col("cumulative_points").desc(), "driver_id", "result_id"], "ranking")
    bad = rows.groupBy("race_id").agg(F.count(F.lit(1)).alias("n"), F.max("ranking").alias("m"),
                                      F.count_distinct("ranking").alias("d"))
    assert bad.where("n != m OR n != d").count() == 0


def test_last_running_total_equals_season_sum(archive):
    from paddock.operators.ordering import running_total
    from paddock.plans.views import driver_race_results
    rows = running_total(driver_race_results(archive), ["year", "driver_id"],
                         ["race_id", "result_id"], "points", "cumulative_points")
    last = rows.groupBy("year", "driver_id").agg(
        F.max_by("cumulative_points", F.struct("race_id", "result_id")).alias("last"),
        F.sum("points").alias("total"))
    assert last.where("abs(last - total) > 1e-9").count() == 0


def test_repartitioned_input_gives_same_answer(spark, archive):
    base = sorted(tuple(r) for r in seasons.driver_standings(archive, 2019).collect())
    shuffled = archive.with_table("results", archive.table("results").repartition(7))
    again = sorted(tuple(r) for r in seasons.driver_standings(shuffled, 2019).collect())
    assert base == again
