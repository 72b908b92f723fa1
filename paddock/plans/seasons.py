"""Season analyses: race-by-race results and standings, season totals, selector lists.

Every function takes an optional ``year``; left out, all seasons are computed in one job with
``year`` as a grouping key. Selections (driver or team names) are applied after ranking, so a
partial selection shows the gaps a full ranking leaves, and the colour join is inner, so
entries of teams without a colour vanish after being ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordering import (first_seen_order, ordered_series, ordinal_rank,
                                        running_total)
from paddock.plans.views import constructor_race_results, driver_race_results, restrict
from paddock.sources.archive import Archive


def _season(df: DataFrame, year) -> DataFrame:
    return df if year is None else df.where(F.col("year") == year)


def season_driver_results(a: Archive, year=None, drivers=None) -> DataFrame:
    """Each selected driver's finishing label per race, with a season-wide position order.

    ``position_order`` is the position when it lies in 1..n, n + 1 for DNF and null above n,
    where n is the number of distinct labels in the season before selection.
    """
    rows = _season(driver_race_results(a), year)
    levels = rows.groupBy("year").agg(F.count_distinct("position_label").alias("_levels"))
    rows = rows.join(levels, "year")
    order = (F.when(F.col("position").isNull(), F.col("_levels") + 1)
             .when((F.col("position") >= 1) & (F.col("position") <= F.col("_levels")),
                   F.col("position")))
    rows = rows.withColumn("position_order", order.cast("int"))
    rows = restrict(rows, "driver_name", drivers).join(a.team_colors(), "constructor_id")
    rows = first_seen_order(rows, ["year"], "race_name", "race_id", "race_order")
    return rows.select("year", "race_id", "race_name", "race_order", "result_id", "driver_id",
                       "driver_name", "position_label", "position_order", "color")


def ranked_entries(a: Archive, year=None) -> DataFrame:
    """Every entry of the season(s) with its running points total and rank, before colouring.

    The running total is per (year, driver) in race-id then result-id order; the rank is
    1..n per race by total descending, then driver id, then result id.
    """
    rows = _season(driver_race_results(a), year)
    rows = running_total(rows, ["year", "driver_id"], ["race_id", "result_id"], "points",
                         "cumulative_points")
    return ordinal_rank(rows, ["year", "race_id"],
                        [F.col("cumulative_points").desc(), "driver_id", "result_id"], "ranking")


def driver_standings(a: Archive, year=None, drivers=None) -> DataFrame:
    """Cumulative points and championship rank of each driver after each race.

    The whole field is ranked first (``ranked_entries``), then the selection and the colour
    join are applied.
    """
    rows = ranked_entries(a, year)
    rows = restrict(rows, "driver_name", drivers).join(a.team_colors(), "constructor_id")
    rows = first_seen_order(rows, ["year"], "race_name", "race_id", "race_order")
    return rows.select("year", "race_id", "race_name", "race_order", "result_id", "driver_id",
                       "driver_name", "cumulative_points", "ranking", "color")


def ranked_team_entries(a: Archive, year=None) -> DataFrame:
    """Every delivered team-points row with its running total and rank, before colouring."""
    rows = _season(constructor_race_results(a), year)
    rows = running_total(rows, ["year", "constructor_id"], ["race_id", "constructor_results_id"],
                         "points", "cumulative_points")
    return ordinal_rank(rows, ["year", "race_id"],
                        [F.col("cumulative_points").desc(), "constructor_id",
                         "constructor_results_id"], "ranking")


def constructor_standings(a: Archive, year=None, constructors=None) -> DataFrame:
    """Cumulative delivered team points and rank after each race, ranked before selection."""
    rows = ranked_team_entries(a, year)
    rows = restrict(rows, "constructor_name", constructors).join(a.team_colors(),
                                                                  "constructor_id")
    rows = first_seen_order(rows, ["year"], "race_name", "race_id", "race_order")
    return rows.select("year", "race_id", "race_name", "race_order", "constructor_results_id",
                       "constructor_id", "constructor_name", "cumulative_points", "ranking",
                       "color")


def driver_season_summary(a: Archive, year=None, drivers=None) -> DataFrame:
    """Wins, poles and points per driver name (namesakes merge); no colour join."""
    rows = restrict(_season(driver_race_results(a), year), "driver_name", drivers)
    return rows.groupBy("year", F.col("driver_name").alias("name")).agg(
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.sum("points").alias("points"))


def constructor_season_summary(a: Archive, year=None, constructors=None) -> DataFrame:
    """Delivered team points per team name (teams sharing a name merge); no colour join."""
    rows = restrict(_season(constructor_race_results(a), year), "constructor_name", constructors)
    return rows.groupBy("year", F.col("constructor_name").alias("name")).agg(
        F.sum("points").alias("points"))


def final_race_rows(rows: DataFrame) -> DataFrame:
    """The rows at the highest race id left in each season: one race for all, per season."""
    return rows.join(rows.groupBy("year").agg(F.max("race_id").alias("race_id")),
                     ["year", "race_id"], "left_semi")


def final_race_driver_results(a: Archive, year=None, drivers=None) -> DataFrame:
    return final_race_rows(season_driver_results(a, year, drivers))


def final_race_driver_standings(a: Archive, year=None, drivers=None) -> DataFrame:
    return final_race_rows(driver_standings(a, year, drivers))


def final_race_constructor_standings(a: Archive, year=None, constructors=None) -> DataFrame:
    return final_race_rows(constructor_standings(a, year, constructors))


def driver_standings_series(a: Archive, year=None, drivers=None) -> DataFrame:
    """One ordered standings series per driver, coloured like the driver's first row."""
    rows = driver_standings(a, year, drivers)
    return _series(rows, "driver_id", "driver_name", "result_id",
                   ["race_id", "race_name", "cumulative_points", "ranking"])


def constructor_standings_series(a: Archive, year=None, constructors=None) -> DataFrame:
    """One ordered standings series per team, coloured like the team's first row."""
    rows = constructor_standings(a, year, constructors)
    return _series(rows, "constructor_id", "constructor_name", "constructor_results_id",
                   ["race_id", "race_name", "cumulative_points", "ranking"])


def driver_results_series(a: Archive, year=None, drivers=None) -> DataFrame:
    """One ordered series of finishing labels per driver, coloured like the first row."""
    rows = season_driver_results(a, year, drivers)
    return _series(rows, "driver_id", "driver_name", "result_id",
                   ["race_id", "race_name", "position_label", "position_order"])


def _series(rows: DataFrame, key: str, name: str, row_id: str, fields: list[str]) -> DataFrame:
    first = F.min(F.struct("race_id", row_id, "color"))
    series = ordered_series(rows, ["year", key], ["race_id", row_id], fields)
    heads = rows.groupBy("year", key).agg(F.first(name).alias(name), first.alias("_first"))
    return (heads.join(series, ["year", key])
            .select("year", key, name, F.col("_first.color").alias("color"), "series"))


def season_entrants(a: Archive, year=None) -> DataFrame:
    """Distinct driver names and team names per season, for the selection lists."""
    drivers = (_season(driver_race_results(a), year)
               .select("year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name")))
    teams = (_season(constructor_race_results(a), year)
             .select("year", F.lit("constructor").alias("kind"),
                     F.col("constructor_name").alias("name")))
    return drivers.unionByName(teams).distinct()


def season_race_names(a: Archive, year=None) -> DataFrame:
    """The races of a season with their names as stored, one row per race."""
    return _season(a.races(), year).select("race_id", "race_name")


def event_names(a: Archive) -> DataFrame:
    """Every distinct event name (binary), with its race count and first and last season."""
    return a.races().groupBy("race_name").agg(
        F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))


def driver_names(a: Archive) -> DataFrame:
    """Every driver's display name, namesakes and drivers without results included."""
    return a.drivers().select("driver_id", "driver_name")


def season_position_levels(a: Archive) -> DataFrame:
    """Per season: distinct finishing labels, highest position, and entries above the scale."""
    rows = driver_race_results(a)
    levels = rows.groupBy("year").agg(F.count_distinct("position_label").alias("levels"),
                                      F.max("position").alias("max_position"))
    off = rows.join(levels.select("year", "levels"), "year").groupBy("year").agg(
        F.count_if(F.col("position") > F.col("levels")).alias("off_scale"))
    return levels.join(off, "year").select("year", "levels", "max_position", "off_scale")



def _season_leaders(totals: DataFrame) -> DataFrame:
    """The rows with the most points per season, from sums that are added up once.

    Adding doubles again in another order can give another sum, so the maximum is not joined back.
    A season has a few hundred totals at most.
    """
    by_points = Window.partitionBy("year").orderBy(F.desc("points"))
    return totals.withColumn("_rank", F.rank().over(by_points)).where("_rank = 1")


def season_champions(a: Archive) -> DataFrame:
    """Per season, the driver (by id) with the most points over all entries; ties all kept.

    Unlike the last race's standings, a champion who missed the final race still counts.
    """
    totals = driver_race_results(a).groupBy("year", "driver_id").agg(
        F.first("driver_name").alias("driver_name"), F.sum("points").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    return _season_leaders(totals).select(
        "year", "driver_id", "driver_name", "points", "wins")


def constructor_champions(a: Archive) -> DataFrame:
    """Per season, the team (by id) with the most delivered points; ties all kept."""
    totals = constructor_race_results(a).groupBy("year", "constructor_id").agg(
        F.first("constructor_name").alias("constructor_name"), F.sum("points").alias("points"))
    return _season_leaders(totals).select(
        "year", "constructor_id", "constructor_name", "points")


def driver_career_summary(a: Archive) -> DataFrame:
    """Career totals per driver name (namesakes merge): seasons, entries, wins, podiums, poles,
    points, first and last season."""
    pos = F.col("position")
    return driver_race_results(a).groupBy("driver_name").agg(
        F.count_distinct("year").alias("seasons"), F.count(F.lit(1)).alias("entries"),
        F.count_if(pos == 1).alias("wins"), F.count_if(pos.between(1, 3)).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"), F.sum("points").alias("points"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


# Reference SQL (DuckDB, over the archive's tables under their own names) for the season
# analyses with the default arguments of ``paddock.jobs``: the latest season, no selection.
LATEST_SEASON_CTE = "params AS (SELECT max(year) AS y FROM races)"

DRIVER_ENTRIES_CTE = """dr AS (
  SELECT r.result_id, r.race_id, ra.year, ra.name AS race_name, r.driver_id,
         d.forename || ' ' || d.surname AS driver_name, r.constructor_id, r.grid, r.position,
         coalesce(CAST(r.position AS VARCHAR), 'DNF') AS position_label, r.points
  FROM results r JOIN races ra ON r.race_id = ra.race_id JOIN drivers d ON r.driver_id = d.driver_id)"""

TEAM_POINTS_CTE = """cr AS (
  SELECT c.constructor_results_id, c.race_id, ra.year, ra.name AS race_name, c.constructor_id,
         t.name AS constructor_name, c.points
  FROM constructor_results c JOIN races ra ON c.race_id = ra.race_id
  JOIN constructors t ON c.constructor_id = t.constructor_id)"""

DRIVER_RACE_RESULTS_SQL = f"WITH {DRIVER_ENTRIES_CTE} SELECT * FROM dr"

CONSTRUCTOR_RACE_RESULTS_SQL = f"WITH {TEAM_POINTS_CTE} SELECT * FROM cr"


def _standings_sql(source: str, entity: str, row_id: str, name: str, where: str) -> str:
    return f"""
, s AS (SELECT *, sum(points) OVER (PARTITION BY year, {entity} ORDER BY race_id, {row_id}
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
        FROM {source} WHERE {where}),
r AS (SELECT *, row_number() OVER (PARTITION BY year, race_id
          ORDER BY cumulative_points DESC, {entity}, {row_id}) AS ranking FROM s),
c AS (SELECT r.*, tc.color FROM r JOIN team_colors tc ON r.constructor_id = tc.constructor_id),
o AS (SELECT year, race_name, CAST(dense_rank() OVER (PARTITION BY year ORDER BY min(race_id))
          AS INTEGER) AS race_order FROM c GROUP BY year, race_name)
SELECT c.year, c.race_id, c.race_name, o.race_order, c.{row_id}, c.{entity}, c.{name},
       c.cumulative_points, CAST(c.ranking AS BIGINT) AS ranking, c.color
FROM c JOIN o ON c.year = o.year AND c.race_name = o.race_name"""


DRIVER_STANDINGS_SQL = (f"WITH {LATEST_SEASON_CTE}, {DRIVER_ENTRIES_CTE}" + _standings_sql(
    "dr", "driver_id", "result_id", "driver_name", "year = (SELECT y FROM params)"))

ALL_SEASONS_DRIVER_STANDINGS_SQL = (f"WITH {DRIVER_ENTRIES_CTE}" + _standings_sql(
    "dr", "driver_id", "result_id", "driver_name", "true"))

CONSTRUCTOR_STANDINGS_SQL = (f"WITH {LATEST_SEASON_CTE}, {TEAM_POINTS_CTE}" + _standings_sql(
    "cr", "constructor_id", "constructor_results_id", "constructor_name",
    "year = (SELECT y FROM params)"))

ALL_SEASONS_CONSTRUCTOR_STANDINGS_SQL = (f"WITH {TEAM_POINTS_CTE}" + _standings_sql(
    "cr", "constructor_id", "constructor_results_id", "constructor_name", "true"))


def _final_race_sql(inner: str) -> str:
    return f"""SELECT * FROM ({inner}) x
WHERE race_id = (SELECT max(race_id) FROM ({inner}) y WHERE y.year = x.year)"""


FINAL_RACE_DRIVER_STANDINGS_SQL = _final_race_sql(DRIVER_STANDINGS_SQL)
FINAL_RACE_CONSTRUCTOR_STANDINGS_SQL = _final_race_sql(CONSTRUCTOR_STANDINGS_SQL)

SEASON_DRIVER_RESULTS_SQL = f"""WITH {LATEST_SEASON_CTE}, {DRIVER_ENTRIES_CTE},
s AS (SELECT * FROM dr WHERE year = (SELECT y FROM params)),
lv AS (SELECT count(DISTINCT position_label) AS n FROM s),
c AS (SELECT s.*, CAST(CASE WHEN s.position IS NULL THEN lv.n + 1
                            WHEN s.position BETWEEN 1 AND lv.n THEN s.position END AS INTEGER)
             AS position_order, tc.color
      FROM s, lv JOIN team_colors tc ON s.constructor_id = tc.constructor_id),
o AS (SELECT race_name, CAST(dense_rank() OVER (ORDER BY min(race_id)) AS INTEGER) AS race_order
      FROM c GROUP BY race_name)
SELECT c.year, c.race_id, c.race_name, o.race_order, c.result_id, c.driver_id, c.driver_name,
       c.position_label, c.position_order, c.color
FROM c JOIN o ON c.race_name = o.race_name"""

FINAL_RACE_DRIVER_RESULTS_SQL = _final_race_sql(SEASON_DRIVER_RESULTS_SQL)

DRIVER_SEASON_SUMMARY_SQL = f"""WITH {LATEST_SEASON_CTE}, {DRIVER_ENTRIES_CTE}
SELECT year, driver_name AS name, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE grid = 1) AS poles, sum(points) AS points
FROM dr WHERE year = (SELECT y FROM params) GROUP BY year, driver_name"""

ALL_SEASONS_DRIVER_SUMMARY_SQL = f"""WITH {DRIVER_ENTRIES_CTE}
SELECT year, driver_name AS name, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE grid = 1) AS poles, sum(points) AS points
FROM dr GROUP BY year, driver_name"""

CONSTRUCTOR_SEASON_SUMMARY_SQL = f"""WITH {LATEST_SEASON_CTE}, {TEAM_POINTS_CTE}
SELECT year, constructor_name AS name, sum(points) AS points
FROM cr WHERE year = (SELECT y FROM params) GROUP BY year, constructor_name"""

ALL_SEASONS_CONSTRUCTOR_SUMMARY_SQL = f"""WITH {TEAM_POINTS_CTE}
SELECT year, constructor_name AS name, sum(points) AS points FROM cr GROUP BY year, constructor_name"""

SEASON_ENTRANTS_SQL = f"""WITH {LATEST_SEASON_CTE}, {DRIVER_ENTRIES_CTE}, {TEAM_POINTS_CTE}
SELECT DISTINCT year, 'driver' AS kind, driver_name AS name FROM dr WHERE year = (SELECT y FROM params)
UNION
SELECT DISTINCT year, 'constructor' AS kind, constructor_name AS name FROM cr
WHERE year = (SELECT y FROM params)"""

SEASON_RACE_NAMES_SQL = """SELECT race_id, name AS race_name FROM races
WHERE year = (SELECT max(year) FROM races)"""

EVENT_NAMES_SQL = """SELECT name AS race_name, count(*) AS races, min(year) AS first_year,
       max(year) AS last_year FROM races GROUP BY name"""

DRIVER_NAMES_SQL = "SELECT driver_id, forename || ' ' || surname AS driver_name FROM drivers"

SEASON_POSITION_LEVELS_SQL = f"""WITH {DRIVER_ENTRIES_CTE},
lv AS (SELECT year, count(DISTINCT position_label) AS levels, max(position) AS max_position
       FROM dr GROUP BY year)
SELECT lv.year, lv.levels, lv.max_position,
       count(*) FILTER (WHERE dr.position > lv.levels) AS off_scale
FROM lv JOIN dr ON dr.year = lv.year GROUP BY lv.year, lv.levels, lv.max_position"""

SEASON_CHAMPIONS_SQL = f"""WITH {DRIVER_ENTRIES_CTE},
t AS (SELECT year, driver_id, first(driver_name) AS driver_name, sum(points) AS points,
             count(*) FILTER (WHERE position = 1) AS wins FROM dr GROUP BY year, driver_id)
SELECT * FROM t WHERE points = (SELECT max(points) FROM t t2 WHERE t2.year = t.year)"""

CONSTRUCTOR_CHAMPIONS_SQL = f"""WITH {TEAM_POINTS_CTE},
t AS (SELECT year, constructor_id, first(constructor_name) AS constructor_name,
             sum(points) AS points FROM cr GROUP BY year, constructor_id)
SELECT * FROM t WHERE points = (SELECT max(points) FROM t t2 WHERE t2.year = t.year)"""

DRIVER_CAREER_SUMMARY_SQL = f"""WITH {DRIVER_ENTRIES_CTE}
SELECT driver_name, count(DISTINCT year) AS seasons, count(*) AS entries,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE grid = 1) AS poles, sum(points) AS points,
       min(year) AS first_year, max(year) AS last_year
FROM dr GROUP BY driver_name"""


def _series_sql(inner: str, key: str, name: str, row_id: str, fields: list[str]) -> str:
    items = ", ".join(f"'{f}': {f}" for f in fields)
    return f"""SELECT year, {key}, first({name}) AS {name},
       (list(color ORDER BY race_id, {row_id}))[1] AS color,
       list({{{items}}} ORDER BY race_id, {row_id}) AS series
FROM ({inner}) x GROUP BY year, {key}"""


DRIVER_STANDINGS_SERIES_SQL = _series_sql(DRIVER_STANDINGS_SQL, "driver_id", "driver_name",
                                          "result_id", ["race_id", "race_name",
                                                        "cumulative_points", "ranking"])
CONSTRUCTOR_STANDINGS_SERIES_SQL = _series_sql(
    CONSTRUCTOR_STANDINGS_SQL, "constructor_id", "constructor_name", "constructor_results_id",
    ["race_id", "race_name", "cumulative_points", "ranking"])
DRIVER_RESULTS_SERIES_SQL = _series_sql(SEASON_DRIVER_RESULTS_SQL, "driver_id", "driver_name",
                                        "result_id", ["race_id", "race_name", "position_label",
                                                      "position_order"])
