"""Shared views: entries with race and driver, team points with race and team, valid feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import position_label
from paddock.operators.latest import latest_by_key
from paddock.sources.archive import Archive


def driver_race_results(a: Archive) -> DataFrame:
    """Every entry with its season, race name, driver name and position label.

    Inner joins: entries whose race or driver is unknown vanish. Repeated (race, driver)
    entries, which shared drives produce, stay separate rows.
    """
    res = a.results()
    races = a.races().select("race_id", "year", "race_name")
    drivers = a.drivers().select("driver_id", "driver_name")
    return (res.join(races, "race_id").join(drivers, "driver_id")
            .select("result_id", "race_id", "year", "race_name", "driver_id", "driver_name",
                    "constructor_id", "grid", "position",
                    position_label("position").alias("position_label"), "points"))


def constructor_race_results(a: Archive) -> DataFrame:
    """Each delivered team-points row with its season, race name and team name.

    Team points are taken as delivered, never recomputed from driver results; a pair
    delivered twice appears twice.
    """
    cr = a.constructor_results()
    races = a.races().select("race_id", "year", "race_name")
    teams = a.constructors()
    return (cr.join(races, "race_id").join(teams, "constructor_id")
            .select("constructor_results_id", "race_id", "year", "race_name", "constructor_id",
                    "constructor_name", "points"))


def _only_races(df: DataFrame, races: DataFrame | None) -> DataFrame:
    if races is None:
        return df
    return df.join(races.select("race_id"), "race_id", "left_semi")


def _keyed(feed: DataFrame) -> DataFrame:
    """Feed rows that name their race and driver; a row without them is no valid lap or stop.

    The feeds always carry both. Stating it here makes the de-duplication feeding the fences
    identical to the one feeding the joined analyses, so Spark runs that shuffle once.
    """
    return feed.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())


def valid_laps(a: Archive, races: DataFrame | None = None) -> DataFrame:
    """One row per (race, driver, lap): the latest arrival of the lap feed.

    With ``races``, only their laps: the race is part of the key, so the feed is filtered
    before the de-duplication shuffle and only those races' rows move. An archive may carry
    this table already resolved (``valid_laps``), as the refresh job does.
    """
    if "valid_laps" in a.raw:
        return _only_races(a.table("valid_laps"), races)
    return latest_by_key(_only_races(_keyed(a.lap_feed()), races), ["race_id", "driver_id", "lap"],
                         "received_at",
                         ["race_id", "driver_id", "lap", "position", "lap_ms", "received_at"])


def valid_stops(a: Archive, races: DataFrame | None = None) -> DataFrame:
    """One row per (race, driver, stop): the latest arrival of the pit-stop feed.

    Only fixed-width columns, so the de-duplication stays a hash aggregate. An archive may
    carry this table already resolved (``valid_stops``).
    """
    if "valid_stops" in a.raw:
        return _only_races(a.table("valid_stops"), races)
    return latest_by_key(_only_races(_keyed(a.pit_feed()), races), ["race_id", "driver_id", "stop"], "received_at",
                         ["race_id", "driver_id", "stop", "lap", "stop_ms", "received_at"])


def entry_colours(a: Archive) -> DataFrame:
    """Entries with team name and colour (inner joins to constructors and team_colors)."""
    return (a.results().select("result_id", "race_id", "driver_id", "constructor_id")
            .join(a.constructors(), "constructor_id")
            .join(a.team_colors(), "constructor_id"))


def restrict(df: DataFrame, column: str, values) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``; ``None`` keeps all, empty keeps none."""
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))
