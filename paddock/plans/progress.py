"""How races unfold lap by lap: the running order, stints between stops, and phases of steady pace."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.lookup import SLICE, rows_named_in
from paddock.operators.quantiles import fence_scalar
from paddock.plans.laps import LAP_FENCES_CTE, VALID_LAPS_CTE, lap_fence_table
from paddock.plans.pits import VALID_STOPS_CTE
from paddock.plans.views import valid_laps, valid_stops
from paddock.sources.archive import Archive


def running_order(a: Archive) -> DataFrame:
    """Elapsed time, place and gaps of every driver after every lap, untrimmed.

    A driver's elapsed time is known as long as no lap is missing, so the rows of a driver end at
    the first gap. Places are never shared; equal times go to the lower driver id. Totals run over
    one driver's laps and places over one lap's drivers, which spreads even a race with a large
    share of all laps over as many tasks as it has laps.
    """
    laps = valid_laps(a).where("lap >= 1")
    driven = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    # The n-th lap in order is lap n exactly as long as none is missing.
    elapsed = laps.select(
        "race_id", "driver_id", "lap", F.row_number().over(driven).alias("nth"),
        F.sum("lap_ms").over(driven.rowsBetween(Window.unboundedPreceding, 0)).alias("elapsed_ms"))
    order = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms", "driver_id")
    return elapsed.where("nth = lap").select(
        "race_id", "driver_id", "lap", "elapsed_ms",
        F.row_number().over(order).cast("bigint").alias("place"),
        (F.col("elapsed_ms") - F.first("elapsed_ms").over(order)).alias("gap_to_leader_ms"),
        (F.col("elapsed_ms") - F.lag("elapsed_ms").over(order)).alias("gap_ahead_ms"))


def greater_before(values: np.ndarray) -> np.ndarray:
    """For each of ``values``, how many of those before it are greater.

    Places are halved again and again. At each step the values of a part are in ascending order, so
    those of its first half that come after one of its second half are the greater ones.
    """
    place, slots = np.argsort(values, kind="stable"), np.arange(len(values))
    found = np.zeros(len(values), "int64")
    for half in (1 << bit for bit in reversed(range(len(values).bit_length()))):
        second = (place & half) > 0
        start = slots & -2 * half
        firsts = np.concatenate([[0], np.cumsum(~second)])
        firsts = firsts[:-1] - firsts[start]
        found[place[second]] += half - firsts[second]
        parted = np.empty_like(place)
        parted[np.where(second, slots + half - firsts, start + firsts)] = place
        place = parted
    return found


def passes_made(before: Sequence[int], after: Sequence[int],
                lap: Sequence[int] | None = None) -> list[int]:
    """For each entry, how many others were ahead of it ``before`` and are behind it ``after``.

    Smaller is ahead, and equal times are neither. With ``lap``, only entries of one lap are compared.
    """
    before, after = np.asarray(before, "int64"), np.asarray(after, "int64")
    lap = np.zeros(len(before), "int64") if lap is None else np.asarray(lap)
    # Numbers that rise with the lap, then with the later time, and are equal where both are.
    later, level = np.lexsort((after, lap)), np.zeros(len(lap), "int64")
    level[later[1:]] = np.cumsum((np.diff(lap[later]) != 0) | (np.diff(after[later]) != 0))
    order, made = np.lexsort((after, before, lap)), np.empty(len(lap), "int64")
    made[order] = greater_before(level[order])
    return made.tolist()


PASSES = ["track_passes", "track_losses", "pit_passes", "pit_losses"]


def count_passes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passes on each lap, from rows sorted by race and lap; a lap may go on in the next batch."""
    def tally(rows: pd.DataFrame) -> pd.DataFrame:
        lap = rows.groupby(["race_id", "lap"]).ngroup().to_numpy()
        started = rows["before"].notna().to_numpy()
        before, after = rows["before"].fillna(-1).to_numpy("int64"), rows["after"].to_numpy("int64")
        passes = np.zeros((len(rows), 4), "int64")
        for group, column in ((started & ~rows["pitted"].to_numpy(bool), 0), (started, 2)):
            passes[group, column] = passes_made(before[group], after[group], lap[group])
            # Seen from behind, being passed is passing.
            passes[group, column + 1] = passes_made(-before[group], -after[group], lap[group])
        passes[:, 2:] -= passes[:, :2]
        # The first lap stands for drivers without a pass.
        kept = passes.any(axis=1) | (rows["lap"].to_numpy() == 1)
        return rows.loc[kept, ["race_id", "driver_id"]].assign(**dict(zip(PASSES, passes[kept].T)))

    waiting = []
    for rows in batches:
        if not len(rows):
            continue
        race, lap = rows["race_id"].to_numpy(), rows["lap"].to_numpy()
        start = len(rows) - int(((race == race[-1]) & (lap == lap[-1])).sum())
        if waiting and (start or (waiting[-1]["race_id"].iloc[-1], waiting[-1]["lap"].iloc[-1])
                        != (race[0], lap[0])):
            yield tally(pd.concat([*waiting, rows[:start]], ignore_index=True))
            waiting = []
        elif start:
            yield tally(rows[:start].reset_index(drop=True))
        waiting.append(rows[start:])
    if waiting:
        yield tally(pd.concat(waiting, ignore_index=True))


def race_overtakes(a: Archive) -> DataFrame:
    """How often each driver passed others and was passed, on the track and through pit stops.

    A driver passes another on a lap if the elapsed time was the larger one after the lap before and
    is the smaller one after it. If either of them stopped on one of those two laps, it counts as a
    pit pass. Races without any stop are left out, and drivers without a pass have zeros. Tasks get
    whole laps, many at a time, so a long race is spread over as many tasks as it has laps.
    """
    driven = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    stops = valid_stops(a).select("race_id", "driver_id", "lap")
    pitted = stops.select("race_id", "driver_id", F.explode(F.array("lap", F.col("lap") + 1))
                          .alias("lap")).distinct().withColumn("pitted", F.lit(True))
    laps = (running_order(a).withColumn("before", F.lag("elapsed_ms").over(driven))
            .join(pitted, ["race_id", "driver_id", "lap"], "left")
            .select("race_id", "driver_id", "lap", "before", F.col("elapsed_ms").alias("after"),
                    F.coalesce("pitted", F.lit(False)).alias("pitted")))
    laps = rows_named_in(laps, stops.select("race_id"), ["lap"]).drop(SLICE)
    return (laps.repartition("race_id", "lap").sortWithinPartitions("race_id", "lap")
            .mapInPandas(count_passes, "race_id long, driver_id long, "
                         + ", ".join(f"{c} long" for c in PASSES))
            .groupBy("race_id", "driver_id").agg(*[F.sum(c).alias(c) for c in PASSES]))


def race_stints(a: Archive, fences: DataFrame | None = None) -> DataFrame:
    """Each driver's stints between pit stops, in every race with a stop.

    A stop on a lap ends the stint with that lap, and several stops on one lap end it once. Length
    counts all valid laps; pace and fade only those strictly inside the whole-archive fences. The
    fade is the slope of a straight line through the lap times, in milliseconds a lap.

    Stops are first gathered to one list per race and driver, no longer than the race. Laps are
    then dealt by race and driver once, for the lookup and for the stints alike.
    """
    fences = fence_scalar(lap_fence_table(a) if fences is None else fences)
    stops = valid_stops(a)
    ended = stops.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("stops"))
    laps = valid_laps(a).join(stops.select("race_id").distinct(), "race_id", "left_semi")
    before = F.filter("stops", lambda stop: stop < F.col("lap"))
    clean = (F.col("lap_ms") > fences["lower"]) & (F.col("lap_ms") < fences["upper"])
    rows = laps.join(ended, ["race_id", "driver_id"], "left").select(
        "race_id", "driver_id", "lap", (1 + F.coalesce(F.size(before), F.lit(0))).alias("stint"),
        F.when(clean, F.col("lap")).cast("long").alias("x"), F.when(clean, F.col("lap_ms")).alias("y"))
    # Sums of whole numbers are exact, in whatever order rows come.
    stints = rows.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"), F.count("y").alias("clean_laps"),
        F.percentile("y", 0.5).alias("median_ms"), F.min("y").alias("best_ms"),
        F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"))
    n = F.col("clean_laps")
    slope = ((n * F.col("xy") - F.col("x") * F.col("y"))
             / F.nullif(n * F.col("xx") - F.col("x") * F.col("x"), F.lit(0)))
    return stints.select("race_id", "driver_id", "stint", "first_lap", "last_lap", "laps",
                         "clean_laps", "median_ms", "best_ms", F.round(slope, 6).alias("fade_ms"))


def best_cut(values: np.ndarray, cost: float) -> list[int]:
    """Where to cut ``values`` into runs, so that squared errors plus ``cost`` a run are least.

    Errors are taken from each run's mean. Returns the start of every run.
    """
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    least, starts = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        first = np.arange(end)
        spread = (squares[end] - squares[first]) - (sums[end] - sums[first]) ** 2 / (end - first)
        total = least[:end] + spread + cost
        starts[end] = int(total.argmin())
        least[end] = total[starts[end]]
    runs, end = [], len(values)
    while end:
        end = int(starts[end])
        runs.append(end)
    return runs[::-1]


def pace_phases(a: Archive, cost: float = 0.02, neutral: float = 1.2) -> DataFrame:
    """Each race cut into phases of steady pace, the neutralised ones marked.

    The field's median on a lap, over the race's median of those, shows how much the whole field
    slowed down. Phases cut these ratios in lap order so that the squared distances from each
    phase's mean plus ``cost`` a phase are least; where a phase's mean reaches ``neutral`` the race
    was neutralised. Medians are taken by Spark, race by race and lap by lap; what is cut has a row
    per lap of the race, whatever the number of drivers.
    """
    field = valid_laps(a).groupBy("race_id", "lap").agg(F.percentile("lap_ms", 0.5).alias("field_ms"))
    usual = field.groupBy("race_id").agg(F.percentile("field_ms", 0.5).alias("usual_ms"))
    ratios = field.join(usual.where("usual_ms > 0"), "race_id").select(
        "race_id", "lap", (F.col("field_ms") / F.col("usual_ms")).alias("ratio"))

    def cut(race: pd.DataFrame) -> pd.DataFrame:
        race = race.sort_values("lap")
        lap, ratio = race["lap"].to_numpy(), race["ratio"].to_numpy()
        starts = best_cut(ratio, cost)
        ends = [*starts[1:], len(lap)]
        pace = [ratio[start:end].mean() for start, end in zip(starts, ends)]
        return pd.DataFrame({
            "race_id": race["race_id"].iloc[0], "phase": range(1, len(starts) + 1),
            "first_lap": lap[starts], "last_lap": lap[np.array(ends) - 1],
            "laps": np.subtract(ends, starts), "pace_ratio": pace,
            "neutralised": np.array(pace) >= neutral})

    return ratios.groupBy("race_id").applyInPandas(
        cut, "race_id long, phase int, first_lap int, last_lap int, laps long, pace_ratio double, "
             "neutralised boolean")


# Reference SQL (DuckDB).
RUNNING_ORDER_SQL = f"""WITH {VALID_LAPS_CTE},
e AS (SELECT race_id, driver_id, lap,
        row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS nth,
        CAST(sum(lap_ms) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS BIGINT) AS elapsed_ms
      FROM vl WHERE lap >= 1 AND race_id IS NOT NULL AND driver_id IS NOT NULL)
SELECT race_id, driver_id, lap, elapsed_ms, row_number() OVER o AS place,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_to_leader_ms,
       elapsed_ms - lag(elapsed_ms) OVER o AS gap_ahead_ms
FROM e WHERE nth = lap WINDOW o AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)"""

RACE_OVERTAKES_SQL = f"""WITH {VALID_STOPS_CTE}, o AS ({RUNNING_ORDER_SQL}),
e AS (SELECT o.race_id, o.driver_id, o.lap, p.elapsed_ms AS before, o.elapsed_ms AS after,
             EXISTS (SELECT 1 FROM vs WHERE vs.race_id = o.race_id AND vs.driver_id = o.driver_id
                     AND vs.lap IN (o.lap - 1, o.lap)) AS pitted
      FROM o JOIN o p ON p.race_id = o.race_id AND p.driver_id = o.driver_id AND p.lap = o.lap - 1),
passes AS (SELECT a.race_id, a.driver_id AS winner, b.driver_id AS loser, a.pitted OR b.pitted AS pit
           FROM e a JOIN e b ON a.race_id = b.race_id AND a.lap = b.lap
                            AND a.before > b.before AND a.after < b.after),
sides AS (SELECT race_id, winner AS driver_id, NOT pit AS tp, false AS tl, pit AS pp, false AS pl
          FROM passes UNION ALL
          SELECT race_id, loser, false, NOT pit, false, pit FROM passes UNION ALL
          SELECT race_id, driver_id, false, false, false, false FROM o
          WHERE lap = 1 AND race_id IN (SELECT race_id FROM vs))
SELECT race_id, driver_id, count(*) FILTER (tp) AS track_passes, count(*) FILTER (tl) AS track_losses,
       count(*) FILTER (pp) AS pit_passes, count(*) FILTER (pl) AS pit_losses
FROM sides WHERE race_id IN (SELECT race_id FROM vs) GROUP BY race_id, driver_id"""

RACE_STINTS_SQL = f"""WITH {VALID_LAPS_CTE}, {LAP_FENCES_CTE}, {VALID_STOPS_CTE},
ends AS (SELECT DISTINCT race_id, driver_id, lap FROM vs),
s AS (SELECT vl.race_id, vl.driver_id, vl.lap, CAST(1 + count(ends.lap) AS INTEGER) AS stint,
             any_value(vl.lap_ms) AS ms
      FROM vl LEFT JOIN ends ON ends.race_id = vl.race_id AND ends.driver_id = vl.driver_id
                            AND ends.lap < vl.lap
      WHERE vl.race_id IN (SELECT race_id FROM vs) GROUP BY vl.race_id, vl.driver_id, vl.lap),
c AS (SELECT s.*, CASE WHEN ms > lower AND ms < upper THEN ms END AS clean FROM s, fz)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(clean) AS clean_laps, quantile_cont(clean, 0.5) AS median_ms, min(clean) AS best_ms,
       CASE WHEN count(clean) > 1 THEN round(regr_slope(clean, lap), 6) END AS fade_ms
FROM c GROUP BY race_id, driver_id, stint"""
