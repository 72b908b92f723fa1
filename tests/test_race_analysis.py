"""Ratings, phases, stints and order against direct solutions, on small archives made up here."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from paddock.operators.effects import additive_effects
from paddock.plans import progress, ratings, teams
from paddock.sources.archive import Archive
from tests.conftest import data_root, rows_of
from tests.edge import at, edge_archive, frame


def solved(rows: list[tuple]) -> dict:
    """Member effects by a direct solution of all equations at once."""
    names = list({("member", row[0]) for row in rows} | {("group", row[1:-1]) for row in rows})
    place = {name: n for n, name in enumerate(names)}
    design = np.zeros((len(rows), len(names)))
    for n, row in enumerate(rows):
        design[n, place["member", row[0]]] = design[n, place["group", row[1:-1]]] = 1
    effects = np.linalg.solve(design.T @ design + np.eye(len(names)),
                              design.T @ np.array([row[-1] for row in rows], float))
    return {name[1]: effects[n] for name, n in place.items() if name[0] == "member"}


def test_effects_match_a_direct_solution(spark, scratch):
    draw = np.random.default_rng(1)
    # One member and one group hold a third of all rows; two pairs share no rows with the rest.
    rows = [(int(m) if m else None, int(t), int(y) if y else None, float(v)) for m, t, y, v in zip(
        draw.choice(40, 900), draw.choice(6, 900), draw.choice(5, 900), draw.normal(3, 2, 900))]
    rows += [(7, 2, 3, 1.5)] * 400 + [(90, 8, 1, -4.0), (91, 9, 1, 6.0), (91, 9, 1, 7.0)]
    df = spark.createDataFrame([*rows, (92, 1, 1, None)], "m long, t int, y int, v double")
    found = additive_effects(df, "m", ["t", "y"], "v", f"{scratch}/work").collect()
    expected = solved(rows)
    assert {row.m: row.effect for row in found} == pytest.approx(expected, abs=2e-6)
    assert sum(row.observations for row in found) == len(rows)


def test_effects_of_nothing_are_empty(spark, scratch):
    nothing = spark.createDataFrame([], "m long, t int, v double")
    assert additive_effects(nothing, "m", ["t"], "v", f"{scratch}/work").collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ratings_match_a_direct_solution(spark, scratch, scale):
    a = Archive.from_folder(spark, f"{data_root()}/{scale}")
    paces = [tuple(row) for row in ratings.relative_paces(a).select(
        "driver_id", "constructor_id", "year", "pace_pct").collect()]
    found = ratings.driver_pace_ratings(a, f"{scratch}/work").collect()
    assert {row.driver_id: row.pace_pct for row in found} == pytest.approx(solved(paces), abs=2e-6)


def test_paces_match_reference_sql(spark):
    from tests.conftest import duck_views, sql_rows
    folder = f"{data_root()}/odd"
    found = ratings.relative_paces(Archive.from_folder(spark, folder))
    assert rows_of(found) == sql_rows(duck_views(folder), ratings.RELATIVE_PACES_SQL)[1]


def least(values: list[float], cost: float) -> float:
    """The least total over all ways to cut, tried one by one."""
    totals = []
    for cuts in itertools.product([False, True], repeat=len(values) - 1):
        places = [0, *[n + 1 for n, cut in enumerate(cuts) if cut], len(values)]
        runs = [values[a:b] for a, b in zip(places, places[1:])]
        totals.append(sum(cost + sum((v - np.mean(run)) ** 2 for v in run) for run in runs))
    return min(totals)


def test_best_cut_is_the_best_of_all_cuts():
    draw = np.random.default_rng(2)
    for length in (1, 2, 5, 11):
        for _ in range(10):
            values = draw.choice([1.0, 1.02, 1.4, 0.9], length) + draw.normal(0, 0.03, length)
            starts = progress.best_cut(values, 0.02)
            ends = [*starts[1:], length]
            total = sum(0.02 + ((values[a:b] - values[a:b].mean()) ** 2).sum()
                        for a, b in zip(starts, ends))
            assert starts[0] == 0 and total == pytest.approx(least(values.tolist(), 0.02))


def laps_of(spark, rows: list[tuple]):
    return frame(spark, "lap_times", [
        {"race_id": race, "driver_id": driver, "lap": lap, "milliseconds": ms, "received_at": at(n)}
        for n, (race, driver, lap, ms) in enumerate(rows)])


def test_a_neutralised_phase_is_found(spark):
    # Three drivers; laps 8 to 12 are slow for all, lap 20 for one of them only. Lap 5 is missing.
    rows = [(1, d, lap, 90_000 + 100 * d + (45_000 if 8 <= lap <= 12 else 0)
             + (60_000 if (d, lap) == (1, 20) else 0))
            for d in (1, 2, 3) for lap in range(1, 31) if lap != 5]
    archive = edge_archive(spark).with_table("lap_times", laps_of(spark, rows + [(2, 1, 1, 0)]))
    found = sorted(map(tuple, progress.pace_phases(archive).collect()))
    assert [(*row[:5], row[6]) for row in found] == [
        (1, 1, 1, 7, 6, False), (1, 2, 8, 12, 5, True), (1, 3, 13, 30, 18, False)]


def test_running_order_ends_at_a_missing_lap(spark):
    rows = [(1, 1, 1, 100), (1, 1, 2, 100), (1, 1, 4, 100), (1, 2, 1, 90), (1, 2, 2, 110),
            (1, 2, 3, 0), (1, 3, 2, 50), (1, 3, 0, 5)]
    archive = edge_archive(spark).with_table("lap_times", laps_of(spark, rows))
    assert rows_of(progress.running_order(archive)) == [
        (1, 1, 1, 100, 2, 10, 10), (1, 1, 2, 200, 1, 0, None), (1, 2, 1, 90, 1, 0, None),
        (1, 2, 2, 200, 2, 0, 0), (1, 2, 3, 200, 1, 0, None)]


def test_stops_on_one_lap_end_one_stint(spark):
    rows = [(1, 1, lap, 1000 + 10 * lap) for lap in range(1, 8)] + [(1, 2, 1, 1010), (2, 1, 1, 1000)]
    stops = frame(spark, "pit_stops", [
        {"race_id": 1, "driver_id": 1, "stop": n, "lap": lap, "milliseconds": 20, "received_at": at(n)}
        for n, lap in enumerate([3, 3, 5, 9])])
    archive = edge_archive(spark).with_table("lap_times", laps_of(spark, rows)).with_table(
        "pit_stops", stops)
    assert rows_of(progress.race_stints(archive)) == [
        (1, 1, 1, 1, 3, 3, 3, 1020.0, 1010, 10.0), (1, 1, 2, 4, 5, 2, 2, 1045.0, 1040, 10.0),
        (1, 1, 3, 6, 7, 2, 2, 1065.0, 1060, 10.0), (1, 2, 1, 1, 1, 1, 1, 1010.0, 1010, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_what_teammates_win_others_lose(spark, scale):
    a = Archive.from_folder(spark, f"{data_root()}/{scale}")
    sums = teams.teammate_comparison(a).groupBy("year", "constructor_id").sum(
        "finished_ahead", "finished_behind", "qualified_ahead", "qualified_behind").collect()
    assert sums and all(row[2] == row[3] and row[4] == row[5] for row in sums)


def test_passes_match_a_comparison_of_all_pairs():
    draw = np.random.default_rng(6)
    for n in (0, 1, 2, 40):
        before, after = draw.integers(0, 30, (2, n)).tolist()
        assert progress.passes_made(before, after) == [
            sum(before[b] < before[a] and after[b] > after[a] for b in range(n)) for a in range(n)]


def test_passes_are_counted_on_laps_that_span_batches():
    draw = np.random.default_rng(7)
    rows = pd.DataFrame({"race_id": np.repeat([1, 2], 60), "driver_id": np.tile(range(20), 6),
                         "lap": np.tile(np.repeat([1, 2, 3], 20), 2), "pitted": draw.random(120) < 0.2,
                         "before": draw.integers(0, 30, 120), "after": draw.integers(0, 30, 120)})
    rows["before"] = rows["before"].where(rows["lap"] > 1)
    expected = {(race, driver): [0] * 4 for race in (1, 2) for driver in range(20)}
    for a, b in itertools.permutations(rows.itertuples(), 2):
        if (a.race_id, a.lap) == (b.race_id, b.lap) and a.before > b.before and a.after < b.after:
            column = 2 * (a.pitted or b.pitted)
            expected[a.race_id, a.driver_id][column] += 1
            expected[b.race_id, b.driver_id][column + 1] += 1
    for size in (7, 20, 33, 120):
        found = pd.concat(progress.count_passes(rows[n:n + size] for n in range(0, 120, size)))
        found = found.groupby(["race_id", "driver_id"]).sum()
        assert {key: list(row) for key, row in zip(found.index, found.to_numpy())} == expected
