"""Operators against brute-force Python on random small inputs (made-up values)."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators.latest import latest_by_key
from paddock.operators.ordering import rows_at_group_extreme, top_k
from paddock.operators.quantiles import (box_statistics, exact_quantiles, iqr_fences,
                                         trim_strictly)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Groups with a skewed size distribution and many repeated values.
values = st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]), st.integers(0, 40)),
                  min_size=1, max_size=60)


@SETTINGS
@given(rows=values)
def test_fences_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g int, v bigint")
    f = iqr_fences(df, "v").collect()[0]
    q1, q3 = np.percentile([v for _, v in rows], [25, 75], method="linear")
    assert (f.n, f.q1, f.q3) == (len(rows), q1, q3)
    kept = sorted(r.v for r in trim_strictly(df, "v", iqr_fences(df, "v")).collect())
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert kept == sorted(v for _, v in rows if lo < v < hi)


@SETTINGS
@given(rows=values)
def test_box_statistics_match_brute_force(spark, rows):
    data = [(g, v, i, f"c{i}") for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v bigint, k int, color string")
    got = {r.g: r for r in box_statistics(df, ["g"], "v", ["k"], "color").collect()}
    for g in {g for g, _ in rows}:
        vs = sorted(v for gg, v in rows if gg == g)
        q1, med, q3 = np.percentile(vs, [25, 50, 75], method="linear")
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [v for v in vs if lo <= v <= hi]
        r = got[g]
        assert (r.n, r.min_ms, r.max_ms) == (len(vs), vs[0], vs[-1])
        assert (r.q1_ms, r.median_ms, r.q3_ms) == (q1, med, q3)
        assert (r.whisker_low_ms, r.whisker_high_ms) == (min(inside), max(inside))
        assert r.outliers == len(vs) - len(inside)
        first = min(i for i, (gg, _) in enumerate(rows) if gg == g)
        assert r.color == f"c{first}"


feed = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 5),
                          st.integers(0, 1000)), min_size=1, max_size=40)


@SETTINGS
@given(rows=feed)
def test_latest_by_key_matches_brute_force(spark, rows):
    # Arrival time is unique per key here, as the feed promises for differing rows.
    seen, data = set(), []
    for race, driver, t, ms in rows:
        if (race, driver, t) not in seen:
            seen.add((race, driver, t))
            data.append((race, driver, t, ms))
    df = spark.createDataFrame(data + data[:3], "race int, driver int, t int, ms int")
    got = sorted(tuple(r) for r in latest_by_key(df, ["race", "driver"], "t",
                                                 ["race", "driver", "t", "ms"]).collect())
    best: dict = {}
    for race, driver, t, ms in data:
        if (race, driver) not in best or t > best[(race, driver)][0]:
            best[(race, driver)] = (t, ms)
    assert got == sorted((r, d, t, ms) for (r, d), (t, ms) in best.items())


@SETTINGS
@given(rows=values)
def test_rows_at_group_minimum_keep_ties(spark, rows):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v bigint, i int")
    got = sorted(r.i for r in rows_at_group_extreme(df, ["g"], "v").collect())
    mins = {g: min(v for gg, v, _ in data if gg == g) for g, _, _ in data}
    assert got == sorted(i for g, v, i in data if v == mins[g])


@SETTINGS
@given(counts=st.lists(st.integers(0, 5), min_size=1, max_size=30), k=st.integers(1, 25))
def test_top_k_cuts_at_k_with_ties_to_smaller_key(spark, counts, k):
    df = spark.createDataFrame([(f"n{i:02d}", c) for i, c in enumerate(counts)],
                               "name string, c int")
    got = [(r.name, r.display_order) for r in
           top_k(df, "name", "c", k).orderBy("display_order").collect()]
    expected = sorted(((f"n{i:02d}", c) for i, c in enumerate(counts)),
                      key=lambda x: (-x[1], x[0]))[:k]
    assert got == [(name, i + 1) for i, (name, _) in enumerate(expected)]


@SETTINGS
@given(rows=values, width=st.integers(1, 7))
def test_exact_quantiles_match_numpy(spark, rows, width):
    df = spark.createDataFrame([*rows, (1, None)], "g int, v bigint")
    got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0], width).collect()[0]
    expected = np.percentile([v for _, v in rows], [0, 25, 50, 75, 100], method="linear")
    assert got.n == len(rows)
    assert [got[f"q{i}"] for i in range(5)] == pytest.approx(list(expected))


def test_exact_quantiles_do_not_depend_on_a_reused_shuffle(spark):
    df = spark.range(150_000).selectExpr("id * id % 1000003 as v")
    expected = np.percentile([i * i % 1000003 for i in range(150_000)], [25, 75])
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_quantiles(df, "v", [0.25, 0.75]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [got.q0, got.q1] == pytest.approx(list(expected))


def test_quantiles_of_nothing_are_null(spark):
    found = iqr_fences(spark.createDataFrame([(None,)], "v bigint"), "v").collect()
    assert [tuple(row) for row in found] == [(0, None, None, None, None, None)]


entries = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(0, 3)),
                   min_size=1, max_size=30)


@SETTINGS
@given(rows=entries)
def test_running_totals_and_ranks_match_brute_force(spark, rows):
    from paddock.operators.ordering import ordinal_rank, running_total
    data = [(i, race, driver, float(pts)) for i, (race, driver, pts) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, race int, driver int, pts double")
    df = running_total(df, ["driver"], ["race", "id"], "pts", "cum")
    df = ordinal_rank(df, ["race"], [F.col("cum").desc(), "driver", "id"], "rank")
    got = {r.id: (r.cum, r.rank) for r in df.collect()}
    cum = {}
    for i, race, driver, pts in sorted(data, key=lambda x: (x[1], x[0])):
        cum[i] = sum(p for j, rr, d, p in data if d == driver and (rr, j) <= (race, i))
    for race in {r for _, r, _, _ in data}:
        members = sorted((i for i, r, _, _ in data if r == race),
                         key=lambda i: (-cum[i], data[i][2], i))
        for rank, i in enumerate(members, start=1):
            assert got[i] == (cum[i], rank)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.integers(1, 50)),
                     min_size=1, max_size=25))
def test_first_seen_order_ranks_labels_by_first_id(spark, rows):
    from paddock.operators.ordering import first_seen_order
    df = spark.createDataFrame([(1, label, rid) for label, rid in rows],
                               "y int, label string, rid int")
    got = {r.label: r.o for r in first_seen_order(df, ["y"], "label", "rid", "o").collect()}
    firsts = {}
    for label, rid in rows:
        firsts[label] = min(rid, firsts.get(label, rid))
    distinct = sorted(set(firsts.values()))
    assert got == {label: distinct.index(f) + 1 for label, f in firsts.items()}
