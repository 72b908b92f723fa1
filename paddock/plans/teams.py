"""Comparisons inside a team: teammates in equal cars, and team points against drivers' points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.archive import Archive

ENTRY = ["race_id", "constructor_id", "driver_id"]


def _ahead_and_behind(place: str) -> tuple[Column, Column]:
    """How many teammates of the same race have a larger and a smaller ``place``.

    Both follow from the row's position among the team's places, so no pairs are formed. Missing
    places count for neither side.
    """
    team = Window.partitionBy("race_id", "constructor_id")
    up_to = team.orderBy(F.asc_nulls_last(place))  # with equal places
    has = F.col(place).isNotNull()
    larger = F.count(place).over(team) - F.count(place).over(up_to)
    smaller = F.rank().over(up_to) - 1
    return F.when(has, larger).otherwise(0), F.when(has, smaller).otherwise(0)


def teammate_comparison(a: Archive) -> DataFrame:
    """Per season, team and driver: how often teammates finished and qualified behind and ahead.

    A driver's several entries for a team in one race count once, with the best place. A missing
    or equal place counts for neither teammate, so all that is won is lost by somebody else.
    """
    entries = a.results().groupBy(*ENTRY).agg(F.min("position").alias("finish"))
    grid = a.table("qualifying").groupBy(*ENTRY).agg(F.min("position").alias("grid"))
    finished, qualified = _ahead_and_behind("finish"), _ahead_and_behind("grid")
    compared = entries.join(grid, ENTRY, "left").select(
        *ENTRY, finished[0].alias("finished_ahead"), finished[1].alias("finished_behind"),
        qualified[0].alias("qualified_ahead"), qualified[1].alias("qualified_behind"))
    counts = compared.columns[len(ENTRY):]
    return (compared.join(a.races().select("race_id", "year"), "race_id")
            .groupBy("year", "constructor_id", "driver_id")
            .agg(F.count("*").alias("races"), *[F.sum(c).cast("long").alias(c) for c in counts]))


def points_reconciliation(a: Archive, tolerance: float = 0.000001) -> DataFrame:
    """Races where a team's delivered points differ from the points that its drivers scored.

    Only races with delivered team points count; early seasons had none. Teams found on one side
    only have 0 on the other. Both tables are summed in one pass over their union, which needs no
    join between them.
    """
    delivered = a.table("constructor_results").select(
        "race_id", "constructor_id", F.lit(1).alias("delivery"), "points",
        F.lit(0.0).alias("scored"), F.coalesce(F.col("status") == "D", F.lit(False)).alias("out"))
    scored = a.results().select(
        "race_id", "constructor_id", F.lit(0).alias("delivery"), F.lit(0.0).alias("points"),
        F.col("points").alias("scored"), F.lit(False).alias("out"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0))
    teams = delivered.unionByName(scored).groupBy("race_id", "constructor_id").agg(
        F.sum("delivery").alias("deliveries"), total("points").alias("delivered_points"),
        F.sum(1 - F.col("delivery")).alias("entries"), total("scored").alias("driver_points"),
        F.max("out").alias("disqualified"))
    difference = F.col("delivered_points") - F.col("driver_points")
    return (teams.where(F.abs(difference) > tolerance)
            .join(delivered.select("race_id").distinct(), "race_id", "left_semi")
            .select("race_id", "constructor_id", "deliveries", "delivered_points", "entries",
                    "driver_points", difference.alias("difference"), "disqualified"))


# Reference SQL (DuckDB).
def _count(place: str, side: str) -> str:
    return (f"(SELECT count(*) FROM e m WHERE m.race_id = e.race_id AND m.constructor_id = "
            f"e.constructor_id AND m.{place} {side} e.{place})")


TEAMMATE_COMPARISON_SQL = f"""WITH q AS (
  SELECT race_id, constructor_id, driver_id, min(position) AS grid FROM qualifying GROUP BY ALL),
r AS (SELECT race_id, constructor_id, driver_id, min(position) AS finish FROM results GROUP BY ALL),
e AS (SELECT r.*, q.grid FROM r LEFT JOIN q USING (race_id, constructor_id, driver_id)),
c AS (SELECT e.*, {_count('finish', '>')} AS fa, {_count('finish', '<')} AS fb,
             {_count('grid', '>')} AS qa, {_count('grid', '<')} AS qb FROM e)
SELECT year, constructor_id, driver_id, count(*) AS races, CAST(sum(fa) AS BIGINT) AS finished_ahead,
       CAST(sum(fb) AS BIGINT) AS finished_behind, CAST(sum(qa) AS BIGINT) AS qualified_ahead,
       CAST(sum(qb) AS BIGINT) AS qualified_behind
FROM c JOIN races USING (race_id) GROUP BY year, constructor_id, driver_id"""

POINTS_RECONCILIATION_SQL = """WITH t AS (
  SELECT race_id, constructor_id, count(*) AS n, sum(points) AS points,
         coalesce(bool_or(status = 'D'), false) AS dq FROM constructor_results GROUP BY ALL),
d AS (SELECT race_id, constructor_id, count(*) AS n, sum(points) AS points FROM results GROUP BY ALL),
j AS (SELECT race_id, constructor_id, coalesce(t.n, 0) AS deliveries,
        coalesce(t.points, 0) AS delivered_points, coalesce(d.n, 0) AS entries,
        coalesce(d.points, 0) AS driver_points, delivered_points - driver_points AS difference,
        coalesce(dq, false) AS disqualified
      FROM t FULL JOIN d USING (race_id, constructor_id))
SELECT * FROM j WHERE abs(difference) > 0.000001
                  AND race_id IN (SELECT race_id FROM constructor_results)"""
