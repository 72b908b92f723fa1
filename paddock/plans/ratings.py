"""Driver ratings: lap pace over a whole career, apart from what the car contributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.effects import additive_effects
from paddock.operators.quantiles import trim_strictly
from paddock.plans.laps import lap_fence_table
from paddock.plans.views import valid_laps
from paddock.sources.archive import Archive


def relative_paces(a: Archive, fences: DataFrame | None = None) -> DataFrame:
    """Per entry, how much slower than the race's mean its driver's mean lap was, in percent.

    Only laps strictly inside the whole-archive fences count. Laps are summed per race and driver
    first, so the race's mean and the joins see one row per driver, however long the race.
    """
    fences = lap_fence_table(a) if fences is None else fences
    driven = trim_strictly(valid_laps(a), "lap_ms", fences).groupBy("race_id", "driver_id").agg(
        F.sum("lap_ms").alias("ms"), F.count("*").alias("laps"))
    field = driven.groupBy("race_id").agg((F.sum("ms") / F.sum("laps")).alias("race_ms"))
    pace = 100 * (F.col("ms") / F.col("laps") / F.col("race_ms") - 1)
    return (a.results().join(driven, ["race_id", "driver_id"])
            .join(field.where("race_ms > 0"), "race_id")
            .join(a.races().select("race_id", "year"), "race_id")
            .join(a.drivers().select("driver_id"), "driver_id")
            .select("race_id", "driver_id", "constructor_id", "year", pace.alias("pace_pct")))


def driver_pace_ratings(a: Archive, path: str, fences: DataFrame | None = None) -> DataFrame:
    """Every driver's pace in percent of the field's, negative where faster, in equal cars.

    An entry's relative pace is taken as the sum of its driver's rating and one of its team's
    season; see :func:`additive_effects`. Teammates thus compare directly, and drivers of different
    teams through the teammates that they shared. Working tables are written under ``path``.
    """
    rated = additive_effects(relative_paces(a, fences), "driver_id", ["constructor_id", "year"],
                             "pace_pct", path)
    names = a.drivers().groupBy("driver_id").agg(F.min("driver_name").alias("driver_name"))
    return rated.join(names, "driver_id").select("driver_id", "driver_name", "observations",
                                                 F.col("effect").alias("pace_pct"))


# Reference SQL (DuckDB) for the paces that ratings are learnt from.
RELATIVE_PACES_SQL = """WITH latest AS (
  SELECT race_id, driver_id, lap, max_by(milliseconds, received_at) AS ms FROM lap_times
  WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY ALL),
q AS (SELECT quantile_cont(ms, 0.25) AS q1, quantile_cont(ms, 0.75) AS q3 FROM latest),
clean AS (SELECT latest.* FROM latest, q WHERE ms > q1 - 1.5 * (q3 - q1)
                                           AND ms < q3 + 1.5 * (q3 - q1)),
own AS (SELECT race_id, driver_id, avg(ms) AS m FROM clean GROUP BY ALL),
field AS (SELECT race_id, avg(ms) AS r FROM clean GROUP BY ALL)
SELECT res.race_id, res.driver_id, res.constructor_id, ra.year, 100 * (m / r - 1) AS pace_pct
FROM results res JOIN own USING (race_id, driver_id) JOIN field USING (race_id)
JOIN races ra USING (race_id) JOIN drivers d ON d.driver_id = res.driver_id WHERE r > 0"""
