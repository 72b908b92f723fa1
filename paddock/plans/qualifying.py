"""Qualifying analyses: drivers' session times against the pole time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.archive import Archive
from paddock.sources.ingest import INGEST_QUALIFYING_SQL, check_qualifying

SESSIONS = ["q1_ms", "q2_ms", "q3_ms"]


def driver_qualifying_pace(a: Archive) -> DataFrame:
    """Per season and driver: best time of each session, best and mean gap to the pole time.

    A driver's time in a race is that of their last session with a time; the pole time is the
    smallest time of the last session in which anyone has one. So the gap of a driver who went out
    early compares two sessions, and can be negative.
    """
    fastest = [F.min(s).alias(s) for s in SESSIONS]
    last = F.coalesce(*reversed(SESSIONS))
    times = check_qualifying(a).accepted.groupBy("race_id", "driver_id").agg(*fastest)
    poles = times.groupBy("race_id").agg(*fastest).select("race_id", last.alias("pole_ms"))
    return (times.withColumn("ms", last).join(poles, "race_id")
            .join(a.races().select("race_id", "year"), "race_id").groupBy("year", "driver_id")
            .agg(*[F.min(s).alias(f"best_{s}") for s in SESSIONS],
                 F.min(F.col("ms") - F.col("pole_ms")).alias("best_gap_ms"),
                 F.avg(F.col("ms") - F.col("pole_ms")).alias("mean_gap_ms"))
            .join(a.drivers().select("driver_id", "driver_name"), "driver_id")
            .select("year", "driver_id", "driver_name", *[f"best_{s}" for s in SESSIONS],
                    "best_gap_ms", "mean_gap_ms"))


# Reference SQL (DuckDB, over the archive's tables under their own names).
DRIVER_QUALIFYING_PACE_SQL = f"""WITH accepted AS ({INGEST_QUALIFYING_SQL}),
times AS (SELECT race_id, driver_id, min(q1_ms) AS q1, min(q2_ms) AS q2, min(q3_ms) AS q3
  FROM accepted GROUP BY ALL),
poles AS (SELECT race_id, coalesce(min(q3), min(q2), min(q1)) AS pole FROM times GROUP BY ALL)
SELECT r.year, t.driver_id, d.forename || ' ' || d.surname AS driver_name, min(q1) AS best_q1_ms,
  min(q2) AS best_q2_ms, min(q3) AS best_q3_ms, min(coalesce(q3, q2, q1) - pole) AS best_gap_ms,
  avg(coalesce(q3, q2, q1) - pole) AS mean_gap_ms
FROM times t JOIN poles USING (race_id) JOIN races r USING (race_id) JOIN drivers d USING (driver_id)
GROUP BY ALL"""
