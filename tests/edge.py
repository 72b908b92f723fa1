"""A tiny hand-made archive pinning the semantics; every name and number is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.archive import TABLES, Archive, ddl


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows of ``table`` under its declared schema; unlisted columns are null."""
    names = [name for name, _ in TABLES[table]]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl(table))


T0 = dt.datetime(2020, 5, 1, 12, 0, 0)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


RESULTS = [
    # result_id, race_id, driver_id, constructor_id, grid, position, points
    (1, 10, 1, 1, 1, 1, 10.0), (2, 10, 2, 2, 2, 2, 6.0), (3, 10, 3, 3, 3, 3, 0.0),
    (4, 11, 1, 1, 2, 2, 6.0), (5, 11, 2, 2, 1, 1, 10.0), (6, 11, 3, 3, 3, None, 1.0),
    (7, 12, 2, 1, 1, 4, 0.5), (8, 12, 3, 3, 2, 1, 20.0), (9, 12, 2, 2, 0, 5, 0.0),
    (10, 20, 4, 2, 1, 1, 10.0),
]

LAPS = [(10, 1, 60000), (10, 1, 90000), (10, 1, 96000), (10, 2, 90000), (10, 2, 92000),
        (10, 3, 89000), (11, 1, 91000), (20, 4, 92000), (20, 4, 3723004)]

STOPS = [(10, 1, 20000), (10, 2, 21000), (10, 3, 21500), (11, 1, 22000), (11, 2, 23000),
         (12, 2, 22500), (20, 4, 900000)]


def edge_archive(spark: SparkSession) -> Archive:
    races = frame(spark, "races", [
        {"race_id": 10, "year": 2020, "round": 1, "name": "North GP"},
        {"race_id": 11, "year": 2020, "round": 2, "name": "South GP"},
        {"race_id": 12, "year": 2020, "round": 3, "name": "East GP"},
        {"race_id": 20, "year": 2021, "round": 1, "name": "North GP"}])
    drivers = frame(spark, "drivers", [
        {"driver_id": 1, "forename": "Ada", "surname": "Roe"},
        {"driver_id": 2, "forename": "Bo", "surname": "Lin"},
        {"driver_id": 3, "forename": "Cy", "surname": "Oak"},
        {"driver_id": 4, "forename": "Ada", "surname": "Roe"},
        {"driver_id": 5, "forename": "Di", "surname": "Fox"}])
    constructors = frame(spark, "constructors", [
        {"constructor_id": 1, "name": "Red"}, {"constructor_id": 2, "name": "Blue"},
        {"constructor_id": 3, "name": "Grey"}])
    colours = frame(spark, "team_colors", [
        {"constructor_id": 1, "name": "Red", "color": "#FF0000"},
        {"constructor_id": 2, "name": "Blue", "color": "#0000FF"}])
    results = frame(spark, "results", [
        dict(zip(["result_id", "race_id", "driver_id", "constructor_id", "grid", "position",
                  "points"], r)) for r in RESULTS])
    team_points: dict[tuple[int, int], float] = {}
    for _, race, _, team, _, _, pts in RESULTS:
        team_points[(race, team)] = team_points.get((race, team), 0.0) + pts
    constructor_results = frame(spark, "constructor_results", [
        {"constructor_results_id": i + 1, "race_id": race, "constructor_id": team, "points": p}
        for i, ((race, team), p) in enumerate(sorted(team_points.items()))])
    lap_times = frame(spark, "lap_times", [
        {"race_id": r, "driver_id": d, "lap": i + 1, "milliseconds": ms, "received_at": at(i)}
        for i, (r, d, ms) in enumerate(LAPS)])
    pit_stops = frame(spark, "pit_stops", [
        {"race_id": r, "driver_id": d, "stop": i + 1, "lap": 1, "milliseconds": ms,
         "received_at": at(i), "duration": "x", "time": "12:00:00"}
        for i, (r, d, ms) in enumerate(STOPS)])
    empty = {t: frame(spark, t, []) for t in ("circuits", "finish_status", "qualifying")}
    return Archive.from_frames(races=races, drivers=drivers, constructors=constructors,
                               team_colors=colours, results=results,
                               constructor_results=constructor_results, lap_times=lap_times,
                               pit_stops=pit_stops, **empty)
