"""Lap-time analyses: fences, one race's trimmed laps, fastest laps, records, trends, boxes.

Valid laps are the latest arrival of each (race, driver, lap) in the feed. Outlier fences
come from the exact quartiles of every valid lap in the archive, before any filter or join,
and trimming is strict on both sides. A race's fastest lap is taken after trimming and the
colour join; an event's lap record before both, so a timing fault can hold a record.

``year`` and ``name`` are optional: left out, every season or event is computed in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import caption, clock_label
from paddock.operators.ordering import rows_at_group_extreme
from paddock.operators.quantiles import box_statistics, fence_counts, iqr_fences, trim_strictly
from paddock.plans.views import entry_colours, valid_laps
from paddock.sources.archive import Archive

# Rank accuracy of the approximate quantiles: relative rank error is 1 / accuracy.
APPROX_FENCE_ACCURACY = 10000
APPROX_MEDIAN_ACCURACY = 1000


def _races(a: Archive, year=None, name=None) -> DataFrame:
    races = a.races()
    if year is not None:
        races = races.where(F.col("year") == year)
    if name is not None:
        races = races.where(F.col("race_name") == name)
    return races


def lap_fence_table(a: Archive) -> DataFrame:
    """One row ``n, q1, q3, iqr, lower, upper`` over every valid lap of the archive."""
    return iqr_fences(valid_laps(a), "lap_ms")


def lap_fences(a: Archive) -> DataFrame:
    """Whole-archive lap fences with the counts on or beyond each fence."""
    laps = valid_laps(a)
    return fence_counts(laps, "lap_ms", iqr_fences(laps, "lap_ms"))


def _trimmed_laps(a: Archive, year, name, fences: DataFrame | None) -> DataFrame:
    """Valid laps of the chosen races strictly inside the whole-archive fences."""
    fences = lap_fence_table(a) if fences is None else fences
    chosen = None if year is None and name is None else _races(a, year, name)
    return trim_strictly(valid_laps(a, chosen), "lap_ms", fences)


def _entered(a: Archive, laps: DataFrame) -> DataFrame:
    """``laps`` joined to drivers and to every coloured entry of the (race, driver) pair."""
    return (laps.join(a.drivers().select("driver_id", "driver_name"), "driver_id")
            .join(entry_colours(a), ["race_id", "driver_id"]))


def race_laps(a: Archive, year=None, name=None, fences: DataFrame | None = None) -> DataFrame:
    """A race's trimmed laps with driver, entry, team and colour.

    Laps of the chosen races (every race with that year and name) strictly inside the
    whole-archive fences, joined to drivers, to every entry of the (race, driver) pair, to the
    entry's team and to the team's colour (uncoloured teams vanish).
    """
    return _entered(a, _trimmed_laps(a, year, name, fences)).select(
        "race_id", "result_id", "driver_id", "driver_name", "constructor_name", "color", "lap",
        "lap_ms", clock_label("lap_ms").alias("lap_time"))


def race_fastest_lap(a: Archive, year=None, name=None, fences: DataFrame | None = None):
    """Every trimmed, coloured lap tied at its race's minimum.

    Laps are reduced to each driver's best before the joins, which decide whose laps count; only
    laps as fast as the race's minimum are then joined and labelled.
    """
    laps = _trimmed_laps(a, year, name, fences)
    best = laps.groupBy("race_id", "driver_id").agg(F.min("lap_ms").alias("lap_ms"))
    fastest = _entered(a, best).groupBy("race_id").agg(F.min("lap_ms").alias("lap_ms"))
    return _entered(a, laps.join(fastest, ["race_id", "lap_ms"], "left_semi")).select(
        "race_id", "result_id", "driver_id", "driver_name", "lap", "lap_ms",
        clock_label("lap_ms").alias("lap_time"))


def named_event_laps(a: Archive, name=None) -> DataFrame:
    """Valid laps of every edition of an event (exact name), untrimmed, with the event name."""
    races = _races(a, name=name).select("race_id", "race_name")
    chosen = None if name is None else races
    return valid_laps(a, chosen).join(races, "race_id").select("race_name", "race_id", "driver_id",
                                                       "lap", "lap_ms")


def event_laps(a: Archive, name=None) -> DataFrame:
    """Valid laps of every edition of the named event, across all years, untrimmed."""
    return named_event_laps(a, name).select("race_id", "driver_id", "lap", "lap_ms")


def event_lap_record(a: Archive, name=None) -> DataFrame:
    """Every valid lap tied at its event's all-time minimum, with the driver's name.

    Each race's minimum is found first, so event names are joined to one row per race.
    """
    races = _races(a, name=name).select("race_id", "race_name")
    laps = valid_laps(a, None if name is None else races)
    best = laps.groupBy("race_id").agg(F.min("lap_ms").alias("lap_ms")).join(races, "race_id")
    records = rows_at_group_extreme(best, ["race_name"], "lap_ms")
    return (laps.join(records, ["race_id", "lap_ms"])
            .join(a.drivers().select("driver_id", "driver_name"), "driver_id")
            .select("race_name", "race_id", "driver_id", "driver_name", "lap", "lap_ms",
                    clock_label("lap_ms").alias("lap_time")))


def lap_trend(a: Archive, name=None) -> DataFrame:
    """Mean and best valid lap per (event, year), untrimmed, with clock labels."""
    laps = named_event_laps(a, name).join(a.races().select("race_id", "year"), "race_id")
    trend = laps.groupBy("race_name", "year").agg(
        F.count(F.lit(1)).alias("laps"),
        (F.sum(F.col("lap_ms").cast("double")) / F.count(F.lit(1))).alias("mean_ms"),
        F.min("lap_ms").alias("best_ms"))
    return trend.select("race_name", "year", "laps", "mean_ms", "best_ms",
                        clock_label(F.floor("mean_ms")).alias("mean_time"),
                        clock_label("best_ms").alias("best_time"))


def driver_lap_distribution(a: Archive, year=None, name=None,
                            fences: DataFrame | None = None) -> DataFrame:
    """Box statistics of trimmed laps per (race, driver name), ordered by median.

    Namesakes merge; the colour is that of the group's row with the smallest (entry, lap),
    which is the colour of its smallest entry, since every lap of an entry has its colour.
    """
    rows = race_laps(a, year, name, fences)
    stats = box_statistics(rows, ["race_id", "driver_name"], "lap_ms", ["result_id"], "color")
    w = Window.partitionBy("race_id").orderBy("median_ms", "driver_name")
    stats = stats.withColumn("display_order", F.row_number().over(w).cast("int"))
    return stats.select("race_id", "driver_name", "display_order", "color", "n", "min_ms",
                        "q1_ms", "median_ms", "q3_ms", "max_ms", "whisker_low_ms",
                        "whisker_high_ms", "outliers")


def lap_time_labels(a: Archive) -> DataFrame:
    """Every valid lap with its clock label (minutes never wrap at an hour)."""
    return valid_laps(a).select("race_id", "driver_id", "lap", "lap_ms",
                                clock_label("lap_ms").alias("lap_time"))


def lap_captions(a: Archive, year=None, name=None, fences: DataFrame | None = None):
    """Caption lines for a race's fastest lap and for its event's lap record."""
    fastest = race_fastest_lap(a, year, name, fences).select(
        F.lit("fastest_lap").alias("kind"), "race_id", "driver_id", "lap",
        caption("Fastest lap", "driver_name", "lap_time").alias("caption"))
    record = event_lap_record(a, name).select(
        F.lit("lap_record").alias("kind"), "race_id", "driver_id", "lap",
        caption("Lap record", "driver_name", "lap_time").alias("caption"))
    return fastest.unionByName(record)


def race_trim_counts(a: Archive) -> DataFrame:
    """Per race: valid laps, laps on or beyond each whole-archive fence, and laps kept."""
    laps = valid_laps(a)
    f = iqr_fences(laps, "lap_ms").select(F.struct("lower", "upper").alias("f")).scalar()
    counts = laps.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(F.col("lap_ms") <= f["lower"]).alias("below"),
        F.count_if(F.col("lap_ms") >= f["upper"]).alias("above"))
    return counts.withColumn("kept", F.col("laps") - F.col("below") - F.col("above"))


def approx_fences(rows: DataFrame, value: str, accuracy: int = APPROX_FENCE_ACCURACY):
    """Quartiles within a rank error of ``1 / accuracy`` and fences exactly derived from them.

    Each task keeps a bounded quantile summary (Greenwald-Khanna), merged in one step: the
    cheap alternative to exact fences when the archive is very large.
    """
    q = rows.agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(value, [0.25, 0.75], accuracy).alias("q"))
    q = q.select("n", F.col("q")[0].cast("double").alias("q1"),
                 F.col("q")[1].cast("double").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    return q.select("n", "q1", "q3", "iqr", (F.col("q1") - 1.5 * F.col("iqr")).alias("lower"),
                    (F.col("q3") + 1.5 * F.col("iqr")).alias("upper"))


def approx_lap_fences(a: Archive) -> DataFrame:
    return approx_fences(valid_laps(a), "lap_ms")


def approx_driver_lap_medians(a: Archive) -> DataFrame:
    """Per (race, driver): exact count and best lap, approximate median lap, untrimmed."""
    return valid_laps(a).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("lap_ms").alias("best_ms"),
        F.percentile_approx("lap_ms", 0.5, APPROX_MEDIAN_ACCURACY).alias("median_ms"))


# Reference SQL (DuckDB, archive tables under their own names) with the default arguments of
# ``paddock.jobs``: the latest season and the event of its first race.
def clock_label_sql(ms: str) -> str:
    """SQL for the MM:SS.mmm label of an integer millisecond expression."""
    return f"printf('%02d:%02d.%03d', ({ms}) // 60000, (({ms}) // 1000) % 60, ({ms}) % 1000)"


def latest_rows_cte(alias: str, table: str, keys: str, value: str, columns: str) -> str:
    """SQL for the latest arrival per key of a feed table."""
    return f"""{alias} AS (
  SELECT {columns}, milliseconds AS {value} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY received_at DESC) AS rn
    FROM {table}) t WHERE rn = 1)"""


def fence_cte(alias: str, source: str, value: str) -> str:
    """SQL for whole-table type-7 quartile fences of a value."""
    return f"""{alias} AS (
  SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM (SELECT count(*) AS n, quantile_cont({value}, 0.25) AS q1,
               quantile_cont({value}, 0.75) AS q3 FROM {source}) q)"""


VALID_LAPS_CTE = latest_rows_cte("vl", "lap_times", "race_id, driver_id, lap", "lap_ms",
                                 "race_id, driver_id, lap, position, received_at")
LAP_FENCES_CTE = fence_cte("fz", "vl", "lap_ms")
DEFAULT_EVENT_CTE = """params AS (SELECT max(year) AS y FROM races),
ev AS (SELECT arg_min(name, race_id) AS n FROM races WHERE year = (SELECT y FROM params))"""


def _race_laps_cte(where: str) -> str:
    return f"""rl AS (
  SELECT vl.race_id, res.result_id, vl.driver_id, d.forename || ' ' || d.surname AS driver_name,
         c.name AS constructor_name, tc.color, vl.lap, vl.lap_ms
  FROM vl JOIN races ra ON vl.race_id = ra.race_id
  JOIN drivers d ON vl.driver_id = d.driver_id
  JOIN results res ON res.race_id = vl.race_id AND res.driver_id = vl.driver_id
  JOIN constructors c ON res.constructor_id = c.constructor_id
  JOIN team_colors tc ON tc.constructor_id = res.constructor_id
  WHERE {where} AND vl.lap_ms > (SELECT lower FROM fz) AND vl.lap_ms < (SELECT upper FROM fz))"""


_ONE_RACE = "ra.year = (SELECT y FROM params) AND ra.name = (SELECT n FROM ev)"
_ONE_RACE_LAPS = f"{DEFAULT_EVENT_CTE}, {VALID_LAPS_CTE}, {LAP_FENCES_CTE}, {_race_laps_cte(_ONE_RACE)}"
_ALL_RACE_LAPS = f"{VALID_LAPS_CTE}, {LAP_FENCES_CTE}, {_race_laps_cte('true')}"

LAP_FENCES_SQL = f"""WITH {VALID_LAPS_CTE}, {LAP_FENCES_CTE}
SELECT n, q1, q3, iqr, lower, upper,
       (SELECT count(*) FROM vl WHERE lap_ms <= fz.lower) AS below,
       (SELECT count(*) FROM vl WHERE lap_ms >= fz.upper) AS above FROM fz"""

RACE_LAPS_SQL = f"""WITH {_ONE_RACE_LAPS}
SELECT *, {clock_label_sql('lap_ms')} AS lap_time FROM rl"""


def _fastest_sql(prefix: str) -> str:
    return f"""WITH {prefix}
SELECT race_id, result_id, driver_id, driver_name, lap, lap_ms,
       {clock_label_sql('lap_ms')} AS lap_time
FROM rl WHERE lap_ms = (SELECT min(lap_ms) FROM rl r2 WHERE r2.race_id = rl.race_id)"""


RACE_FASTEST_LAP_SQL = _fastest_sql(_ONE_RACE_LAPS)
ALL_RACES_FASTEST_LAP_SQL = _fastest_sql(_ALL_RACE_LAPS)

EVENT_LAPS_SQL = f"""WITH {DEFAULT_EVENT_CTE}, {VALID_LAPS_CTE}
SELECT vl.race_id, vl.driver_id, vl.lap, vl.lap_ms FROM vl JOIN races ra ON vl.race_id = ra.race_id
WHERE ra.name = (SELECT n FROM ev)"""


def _record_sql(prefix: str, where: str) -> str:
    return f"""WITH {prefix},
el AS (SELECT ra.name AS race_name, vl.race_id, vl.driver_id, vl.lap, vl.lap_ms
       FROM vl JOIN races ra ON vl.race_id = ra.race_id WHERE {where}),
m AS (SELECT race_name, min(lap_ms) AS best FROM el GROUP BY race_name)
SELECT el.race_name, el.race_id, el.driver_id, d.forename || ' ' || d.surname AS driver_name,
       el.lap, el.lap_ms, {clock_label_sql('el.lap_ms')} AS lap_time
FROM el JOIN m ON el.race_name = m.race_name AND el.lap_ms = m.best
JOIN drivers d ON el.driver_id = d.driver_id"""


EVENT_LAP_RECORD_SQL = _record_sql(f"{DEFAULT_EVENT_CTE}, {VALID_LAPS_CTE}",
                                   "ra.name = (SELECT n FROM ev)")
ALL_EVENTS_LAP_RECORD_SQL = _record_sql(VALID_LAPS_CTE, "true")


def _trend_sql(prefix: str, where: str) -> str:
    return f"""WITH {prefix},
t AS (SELECT ra.name AS race_name, ra.year, count(*) AS laps,
             sum(CAST(vl.lap_ms AS DOUBLE)) / count(*) AS mean_ms, min(vl.lap_ms) AS best_ms
      FROM vl JOIN races ra ON vl.race_id = ra.race_id WHERE {where} GROUP BY ra.name, ra.year)
SELECT race_name, year, laps, mean_ms, best_ms,
       {clock_label_sql('CAST(floor(mean_ms) AS BIGINT)')} AS mean_time,
       {clock_label_sql('best_ms')} AS best_time FROM t"""


LAP_TREND_SQL = _trend_sql(f"{DEFAULT_EVENT_CTE}, {VALID_LAPS_CTE}", "ra.name = (SELECT n FROM ev)")
ALL_EVENTS_LAP_TREND_SQL = _trend_sql(VALID_LAPS_CTE, "true")


def box_statistics_sql(source: str, groups: str, value: str, first_order: str,
                       order_within: str) -> str:
    """SQL for per-group box statistics with colour of the first row and display order."""
    keys = " AND ".join(f"s.{g.strip()} = g.{g.strip()}" for g in groups.split(","))
    return f"""g AS (
  SELECT {groups}, count(*) AS n, min({value}) AS min_ms, max({value}) AS max_ms,
         quantile_cont({value}, 0.25) AS q1_ms, quantile_cont({value}, 0.5) AS median_ms,
         quantile_cont({value}, 0.75) AS q3_ms
  FROM {source} GROUP BY {groups}),
wk AS (
  SELECT {", ".join("g." + x.strip() for x in groups.split(","))},
         min(s.{value}) FILTER (WHERE s.{value} >= g.q1_ms - 1.5 * (g.q3_ms - g.q1_ms)) AS wl,
         max(s.{value}) FILTER (WHERE s.{value} <= g.q3_ms + 1.5 * (g.q3_ms - g.q1_ms)) AS wh,
         count(*) FILTER (WHERE s.{value} < g.q1_ms - 1.5 * (g.q3_ms - g.q1_ms)
                            OR s.{value} > g.q3_ms + 1.5 * (g.q3_ms - g.q1_ms)) AS outliers
  FROM {source} s JOIN g ON {keys} GROUP BY {", ".join("g." + x.strip() for x in groups.split(","))}),
fc AS (
  SELECT {groups}, color FROM (
    SELECT {groups}, color, row_number() OVER (PARTITION BY {groups} ORDER BY {first_order}) AS rn
    FROM {source}) x WHERE rn = 1)
SELECT {", ".join("g." + x.strip() for x in groups.split(","))},
       CAST(row_number() OVER (PARTITION BY g.{order_within} ORDER BY g.median_ms,
            g.{[x.strip() for x in groups.split(",")][-1]}) AS INTEGER) AS display_order,
       fc.color, g.n, g.min_ms, g.q1_ms, g.median_ms, g.q3_ms, g.max_ms,
       wk.wl AS whisker_low_ms, wk.wh AS whisker_high_ms, wk.outliers
FROM g JOIN wk USING ({groups}) JOIN fc USING ({groups})"""


DRIVER_LAP_DISTRIBUTION_SQL = (f"WITH {_ONE_RACE_LAPS}, " + box_statistics_sql(
    "rl", "race_id, driver_name", "lap_ms", "result_id, lap", "race_id"))
ALL_RACES_DRIVER_LAP_DISTRIBUTION_SQL = (f"WITH {_ALL_RACE_LAPS}, " + box_statistics_sql(
    "rl", "race_id, driver_name", "lap_ms", "result_id, lap", "race_id"))

LAP_TIME_LABELS_SQL = f"""WITH {VALID_LAPS_CTE}
SELECT race_id, driver_id, lap, lap_ms, {clock_label_sql('lap_ms')} AS lap_time FROM vl"""

LAP_CAPTIONS_SQL = f"""WITH {_ONE_RACE_LAPS},
el AS (SELECT ra.name AS race_name, vl.race_id, vl.driver_id, vl.lap, vl.lap_ms
       FROM vl JOIN races ra ON vl.race_id = ra.race_id WHERE ra.name = (SELECT n FROM ev))
SELECT 'fastest_lap' AS kind, race_id, driver_id, lap,
       'Fastest lap: ' || driver_name || ' (' || {clock_label_sql('lap_ms')} || ')' AS caption
FROM rl WHERE lap_ms = (SELECT min(lap_ms) FROM rl r2 WHERE r2.race_id = rl.race_id)
UNION ALL
SELECT 'lap_record', el.race_id, el.driver_id, el.lap,
       'Lap record: ' || d.forename || ' ' || d.surname || ' (' || {clock_label_sql('el.lap_ms')} || ')'
FROM el JOIN drivers d ON el.driver_id = d.driver_id
WHERE el.lap_ms = (SELECT min(lap_ms) FROM el)"""

RACE_TRIM_COUNTS_SQL = f"""WITH {VALID_LAPS_CTE}, {LAP_FENCES_CTE}
SELECT race_id, count(*) AS laps,
       count(*) FILTER (WHERE lap_ms <= (SELECT lower FROM fz)) AS below,
       count(*) FILTER (WHERE lap_ms >= (SELECT upper FROM fz)) AS above,
       count(*) FILTER (WHERE lap_ms > (SELECT lower FROM fz) AND lap_ms < (SELECT upper FROM fz))
         AS kept
FROM vl GROUP BY race_id"""
