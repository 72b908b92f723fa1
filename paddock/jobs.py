"""Runnable jobs: each takes a session and the folder holding the archive's Parquet tables.

These are the entry points a scheduler calls. Each loads the archive lazily and returns the
analysis as a DataFrame with its default arguments. Per-season and per-event analyses default
to what the dashboard opens on, derived from the data inside the plan (scalar subqueries, no
driver-side collect): the latest season in ``races``, the event of that season's first race,
and the first driver by id. Leaving a selection out means "everyone".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import (best, feeds, finishes, history, laps, pits, progress, qualifying, quality,
                           ratings, refresh, seasons, teams, views)
from paddock.session import new_run_dir
from paddock.sources import csv_dialect, ingest, release
from paddock.sources.archive import Archive
from paddock.streaming import feeds as stream_feeds
from paddock.streaming import fences, live


def latest_season(a: Archive) -> Column:
    """The most recent season in the calendar, as a scalar subquery."""
    return a.races().agg(F.max("year")).scalar()


def opening_event(a: Archive) -> Column:
    """The event name of the latest season's first race (lowest race id)."""
    races = a.races()
    latest = races.where(F.col("year") == latest_season(a))
    return latest.agg(F.min_by("race_name", "race_id")).scalar()


def first_driver_name(a: Archive) -> Column:
    """The display name of the driver with the lowest id."""
    return a.drivers().agg(F.min_by("driver_name", "driver_id")).scalar()


def _archive(spark: SparkSession, folder: str) -> Archive:
    return Archive.from_folder(spark, folder)


# Shared views ------------------------------------------------------------------------------
def driver_race_results(spark: SparkSession, folder: str) -> DataFrame:
    return views.driver_race_results(_archive(spark, folder))


def constructor_race_results(spark: SparkSession, folder: str) -> DataFrame:
    return views.constructor_race_results(_archive(spark, folder))


# Seasons -----------------------------------------------------------------------------------
def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.driver_standings(a, latest_season(a))


def all_seasons_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_standings(_archive(spark, folder))


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.constructor_standings(a, latest_season(a))


def all_seasons_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.constructor_standings(_archive(spark, folder))


def driver_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.driver_season_summary(a, latest_season(a))


def all_seasons_driver_summary(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_season_summary(_archive(spark, folder))


def constructor_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.constructor_season_summary(a, latest_season(a))


def all_seasons_constructor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.constructor_season_summary(_archive(spark, folder))


def season_driver_results(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.season_driver_results(a, latest_season(a))


def final_race_driver_results(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.final_race_driver_results(a, latest_season(a))


def final_race_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.final_race_driver_standings(a, latest_season(a))


def final_race_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.final_race_constructor_standings(a, latest_season(a))


def driver_standings_series(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.driver_standings_series(a, latest_season(a))


def constructor_standings_series(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.constructor_standings_series(a, latest_season(a))


def driver_results_series(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.driver_results_series(a, latest_season(a))


def driver_qualifying_pace(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying.driver_qualifying_pace(_archive(spark, folder))


def season_entrants(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.season_entrants(a, latest_season(a))


def season_race_names(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return seasons.season_race_names(a, latest_season(a))


def event_names(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.event_names(_archive(spark, folder))


def driver_names(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_names(_archive(spark, folder))


def season_position_levels(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.season_position_levels(_archive(spark, folder))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.season_champions(_archive(spark, folder))


def constructor_champions(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.constructor_champions(_archive(spark, folder))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_career_summary(_archive(spark, folder))


# Laps --------------------------------------------------------------------------------------
def lap_fences(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_fences(_archive(spark, folder))


def race_laps(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return laps.race_laps(a, latest_season(a), opening_event(a))


def race_fastest_lap(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return laps.race_fastest_lap(a, latest_season(a), opening_event(a))


def all_races_fastest_lap(spark: SparkSession, folder: str) -> DataFrame:
    return laps.race_fastest_lap(_archive(spark, folder))


def event_laps(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return laps.event_laps(a, opening_event(a))


def event_lap_record(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return laps.event_lap_record(a, opening_event(a))


def all_events_lap_record(spark: SparkSession, folder: str) -> DataFrame:
    return laps.event_lap_record(_archive(spark, folder))


def lap_trend(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return laps.lap_trend(a, opening_event(a))


def all_events_lap_trend(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_trend(_archive(spark, folder))


def driver_lap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return laps.driver_lap_distribution(a, latest_season(a), opening_event(a))


def all_races_driver_lap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return laps.driver_lap_distribution(_archive(spark, folder))


def lap_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_time_labels(_archive(spark, folder))


def lap_captions(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return laps.lap_captions(a, latest_season(a), opening_event(a))


def race_trim_counts(spark: SparkSession, folder: str) -> DataFrame:
    return laps.race_trim_counts(_archive(spark, folder))


def approx_lap_fences(spark: SparkSession, folder: str) -> DataFrame:
    return laps.approx_lap_fences(_archive(spark, folder))


def approx_driver_lap_medians(spark: SparkSession, folder: str) -> DataFrame:
    return laps.approx_driver_lap_medians(_archive(spark, folder))


# Pit stops ---------------------------------------------------------------------------------
def pit_stop_fences(spark: SparkSession, folder: str) -> DataFrame:
    return pits.pit_stop_fences(_archive(spark, folder))


def season_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return pits.season_pit_stops(a, latest_season(a))


def race_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return pits.race_pit_stops(a, latest_season(a), opening_event(a))


def team_pit_distribution(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return pits.team_pit_distribution(a, latest_season(a))


def all_seasons_team_pit_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pits.team_pit_distribution(_archive(spark, folder))


def approx_pit_stop_fences(spark: SparkSession, folder: str) -> DataFrame:
    return pits.approx_pit_stop_fences(_archive(spark, folder))


# Leaderboards and finishes -----------------------------------------------------------------
def top_wins(spark: SparkSession, folder: str) -> DataFrame:
    return best.top_wins(_archive(spark, folder))


def top_poles(spark: SparkSession, folder: str) -> DataFrame:
    return best.top_poles(_archive(spark, folder))


def top_starts(spark: SparkSession, folder: str) -> DataFrame:
    return best.top_starts(_archive(spark, folder))


def finish_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return finishes.finish_breakdown(a, first_driver_name(a))


def finish_total(spark: SparkSession, folder: str) -> DataFrame:
    a = _archive(spark, folder)
    return finishes.finish_total(a, first_driver_name(a))


def all_drivers_finish_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return finishes.all_drivers_finish_breakdown(_archive(spark, folder))


# Data quality and feed audits --------------------------------------------------------------
def results_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.results_reference_check(_archive(spark, folder))


def duplicate_race_entries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_race_entries(_archive(spark, folder))


def teams_without_colour(spark: SparkSession, folder: str) -> DataFrame:
    return quality.teams_without_colour(_archive(spark, folder))


def colour_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.colour_join_coverage(_archive(spark, folder))


def lap_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lap_feed_audit(_archive(spark, folder))


def pit_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pit_feed_audit(_archive(spark, folder))


def approx_season_entrant_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_season_entrant_counts(_archive(spark, folder))


# Progress of races, ratings and teams --------------------------------------------------------
def race_running_order(spark: SparkSession, folder: str) -> DataFrame:
    return progress.running_order(_archive(spark, folder))


def race_overtakes(spark: SparkSession, folder: str) -> DataFrame:
    return progress.race_overtakes(_archive(spark, folder))


def race_stints(spark: SparkSession, folder: str) -> DataFrame:
    return progress.race_stints(_archive(spark, folder))


def race_pace_phases(spark: SparkSession, folder: str) -> DataFrame:
    return progress.pace_phases(_archive(spark, folder))


def driver_pace_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.driver_pace_ratings(_archive(spark, folder),
                                       new_run_dir(spark, "driver_pace_ratings"))


def teammate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return teams.teammate_comparison(_archive(spark, folder))


def team_points_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return teams.points_reconciliation(_archive(spark, folder))


# Feed tables and streams -------------------------------------------------------------------
def merge_lap_feed(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "merge_lap_feed") + "/laps"
    return feeds.merge_lap_feed(_archive(spark, folder), path)


def lap_time_history(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "lap_time_history") + "/arrivals"
    return history.lap_time_history(_archive(spark, folder), path)


def merge_pit_stop_feed(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "merge_pit_stop_feed") + "/stops"
    return feeds.merge_pit_stop_feed(_archive(spark, folder), path)


def stream_lap_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_lap_feed_ingest")
    return stream_feeds.ingest_lap_stream(spark, stream_feeds.table_glob(folder, "lap_times"),
                                          run + "/laps", run + "/checkpoint")


def stream_pit_stop_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_pit_stop_ingest")
    return stream_feeds.ingest_stop_stream(spark, stream_feeds.table_glob(folder, "pit_stops"),
                                           run + "/stops", run + "/checkpoint")


def stream_fastest_lap(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_fastest_lap")
    return live.stream_fastest_laps(spark, stream_feeds.table_glob(folder, "lap_times"),
                                    run + "/laps", run + "/fastest", run + "/checkpoint")


def live_lap_fences(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "live_lap_fences")
    return fences.stream_lap_fences(spark, stream_feeds.table_glob(folder, "lap_times"),
                                    run + "/laps", run + "/sketches", run + "/fences",
                                    run + "/checkpoint")


def stream_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_constructor_standings")
    return live.stream_constructor_standings(
        _archive(spark, folder), stream_feeds.table_glob(folder, "constructor_results"),
        run + "/team_points", run + "/standings", run + "/checkpoint")


def stream_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_driver_standings")
    return live.stream_driver_standings(_archive(spark, folder),
                                        stream_feeds.table_glob(folder, "results"),
                                        run + "/results", run + "/standings", run + "/checkpoint")


# Ingestion, CSV and the dashboard refresh --------------------------------------------------
def _ingest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return ingest.ingest(_archive(spark, folder), table, new_run_dir(spark, f"ingest_{table}"))


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "drivers")


def ingest_races(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "races")


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "constructors")


def ingest_team_colors(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "team_colors")


def ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "results")


def ingest_constructor_results(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "constructor_results")


def ingest_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "qualifying")


def load_archive(spark: SparkSession, folder: str) -> DataFrame:
    return release.load_archive(_archive(spark, folder), new_run_dir(spark, "load_archive"))


def csv_round_trip_results(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_dir(spark, "csv_round_trip_results") + "/results_csv"
    return csv_dialect.round_trip(_archive(spark, folder).table("results"), path, "results")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "dashboard_refresh")
    return refresh.dashboard_refresh(spark, _archive(spark, folder), out)
