"""The dashboard refresh: every tab's analyses for every season, race and event, written once.

The valid feeds and the whole-archive fences are resolved first and written as tables, which
cuts their lineage: every later analysis reads them instead of re-deduplicating the feeds, and
a lost executor costs a re-read, not a recomputation from the raw feed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import best, finishes, laps, pits, quality, seasons
from paddock.plans.views import valid_laps, valid_stops
from paddock.sources.archive import Archive


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def analyses(a: Archive, lap_fences: DataFrame, stop_fences: DataFrame) -> dict[str, DataFrame]:
    """Every tab's analyses over all seasons, races and events."""
    return {
        "driver_standings": seasons.driver_standings(a),
        "constructor_standings": seasons.constructor_standings(a),
        "driver_season_summary": seasons.driver_season_summary(a),
        "constructor_season_summary": seasons.constructor_season_summary(a),
        "season_driver_results": seasons.season_driver_results(a),
        "driver_standings_series": seasons.driver_standings_series(a),
        "constructor_standings_series": seasons.constructor_standings_series(a),
        "driver_results_series": seasons.driver_results_series(a),
        "final_race_driver_results": seasons.final_race_driver_results(a),
        "final_race_driver_standings": seasons.final_race_driver_standings(a),
        "final_race_constructor_standings": seasons.final_race_constructor_standings(a),
        "season_entrants": seasons.season_entrants(a),
        "season_champions": seasons.season_champions(a),
        "constructor_champions": seasons.constructor_champions(a),
        "driver_career_summary": seasons.driver_career_summary(a),
        "season_race_names": seasons.season_race_names(a),
        "event_names": seasons.event_names(a),
        "driver_names": seasons.driver_names(a),
        "race_laps": laps.race_laps(a, fences=lap_fences),
        "lap_captions": laps.lap_captions(a, fences=lap_fences),
        "race_fastest_lap": laps.race_fastest_lap(a, fences=lap_fences),
        "event_lap_record": laps.event_lap_record(a),
        "lap_trend": laps.lap_trend(a),
        "driver_lap_distribution": laps.driver_lap_distribution(a, fences=lap_fences),
        "pit_stops": pits.season_pit_stops(a, fences=stop_fences),
        "team_pit_distribution": pits.team_pit_distribution(a, fences=stop_fences),
        "top_wins": best.top_wins(a),
        "top_poles": best.top_poles(a),
        "top_starts": best.top_starts(a),
        "finish_breakdown": finishes.all_drivers_finish_breakdown(a),
        "colour_join_coverage": quality.colour_join_coverage(a),
    }


def dashboard_refresh(spark: SparkSession, a: Archive, out: str, at_once: int = 8) -> DataFrame:
    """Write every analysis under ``out/<name>`` and return a manifest (name, path, rows).

    Tables with a season column are partitioned by it. ``at_once`` analyses are written side by side:
    most have few tasks or end with a few slow ones, which leaves room for those of others.
    """
    # Sorted by race so the Parquet row-group statistics make race filters selective.
    resolved = valid_laps(a).sortWithinPartitions("race_id", "driver_id", "lap")
    a = a.with_table("valid_laps", _materialise(resolved, f"{out}/_valid_laps"))
    a = a.with_table("valid_stops", _materialise(valid_stops(a), f"{out}/_valid_stops"))
    lap_fences = _materialise(laps.lap_fence_table(a), f"{out}/lap_fences")
    stop_fences = _materialise(pits.pit_stop_fence_table(a), f"{out}/pit_stop_fences")
    written = {"lap_fences": f"{out}/lap_fences", "pit_stop_fences": f"{out}/pit_stop_fences"}

    def write(name: str, df: DataFrame) -> None:
        if "year" in df.columns:
            # A season's page reads one folder; rows are gathered by season to keep files few.
            writer = df.hint("rebalance", F.col("year")).write.partitionBy("year")
        else:
            writer = df.write
        writer.mode("errorifexists").parquet(f"{out}/{name}")

    with ThreadPoolExecutor(at_once) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(write), name, df)
                   for name, df in analyses(a, lap_fences, stop_fences).items()}
    for name, job in started.items():
        job.result()
        written[name] = f"{out}/{name}"
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("analysis"), F.lit(path).alias("path"), "rows")
             for name, path in written.items()]
    manifest = parts[0]
    for part in parts[1:]:
        manifest = manifest.unionByName(part)
    return manifest
