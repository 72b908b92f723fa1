"""The dashboard refresh writes every analysis; its tables equal the one-job analyses."""

from __future__ import annotations

from threading import Barrier

from paddock import jobs
from paddock.plans import laps, refresh, seasons
from paddock.sources.archive import Archive
from tests.conftest import data_root, rows_of


def test_refresh_writes_every_analysis(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    manifest = refresh.dashboard_refresh(spark, Archive.from_folder(spark, folder), f"{scratch}/out")
    written = {r.analysis: (r.path, r.rows) for r in manifest.collect()}
    assert {"driver_standings", "race_fastest_lap", "team_pit_distribution", "top_wins",
            "lap_fences", "finish_breakdown"} <= set(written)
    assert all(rows > 0 for _, rows in written.values())
    same = {"driver_standings": jobs.all_seasons_driver_standings,
            "lap_trend": jobs.all_events_lap_trend,
            "race_fastest_lap": jobs.all_races_fastest_lap,
            "driver_lap_distribution": jobs.all_races_driver_lap_distribution,
            "team_pit_distribution": jobs.all_seasons_team_pit_distribution,
            "finish_breakdown": jobs.all_drivers_finish_breakdown}
    for name, job in same.items():
        expected = job(spark, folder)
        got = spark.read.parquet(written[name][0]).select(*expected.columns)
        assert rows_of(got) == rows_of(expected), name
    archive = Archive.from_folder(spark, folder)
    whole = {"race_laps": laps.race_laps(archive), "lap_captions": laps.lap_captions(archive),
             "final_race_driver_results": seasons.final_race_driver_results(archive),
             "final_race_driver_standings": seasons.final_race_driver_standings(archive),
             "final_race_constructor_standings": seasons.final_race_constructor_standings(archive)}
    for name, expected in whole.items():
        got = spark.read.parquet(written[name][0]).select(*expected.columns)
        assert rows_of(got) == rows_of(expected), name


def test_analyses_are_written_side_by_side(spark, scratch, monkeypatch):
    both = Barrier(2, timeout=60)

    class Waiting:
        """A table whose writing starts only when another one's does."""
        columns = ["id"]
        write = property(lambda self: self)
        mode = lambda self, _: self

        def parquet(self, path):
            both.wait()
            spark.range(3).write.parquet(path)

    monkeypatch.setattr(refresh, "analyses", lambda *_: {"one": Waiting(), "two": Waiting()})
    archive = Archive.from_folder(spark, f"{data_root()}/sf0.001")
    manifest = refresh.dashboard_refresh(spark, archive, f"{scratch}/out").collect()
    assert {r.analysis: r.rows for r in manifest} == {
        "lap_fences": 1, "pit_stop_fences": 1, "one": 3, "two": 3}
