"""Approximate analyses checked against their stated error bounds by brute force."""

from __future__ import annotations

import bisect

import pytest

from paddock.plans import laps
from paddock.plans.views import valid_laps
from paddock.sources.archive import Archive
from tests.conftest import data_root


@pytest.fixture(scope="module")
def archive(spark):
    return Archive.from_folder(spark, f"{data_root()}/odd")


def _rank_ok(values, q, p, eps):
    n = len(values)
    below = bisect.bisect_left(values, q)
    at_or_below = bisect.bisect_right(values, q)
    return q in set(values) and below <= (p + eps) * n and at_or_below >= (p - eps) * n


def test_approx_lap_fences_within_rank_error(archive):
    values = sorted(r.lap_ms for r in valid_laps(archive).select("lap_ms").collect())
    f = laps.approx_lap_fences(archive).collect()[0]
    assert f.n == len(values)
    assert _rank_ok(values, f.q1, 0.25, 0.001) and _rank_ok(values, f.q3, 0.75, 0.001)
    assert f.lower == f.q1 - 1.5 * (f.q3 - f.q1) and f.upper == f.q3 + 1.5 * (f.q3 - f.q1)


def test_approx_driver_medians_within_rank_error(archive):
    groups: dict = {}
    for r in valid_laps(archive).select("race_id", "driver_id", "lap_ms").collect():
        groups.setdefault((r.race_id, r.driver_id), []).append(r.lap_ms)
    out = laps.approx_driver_lap_medians(archive).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.race_id, r.driver_id)])
        n = len(values)
        assert r.n == n and r.best_ms == values[0] and r.median_ms in set(values)
        assert bisect.bisect_left(values, r.median_ms) <= 0.5 * n + 0.01 * n + 1
        assert bisect.bisect_right(values, r.median_ms) >= 0.5 * n - 0.01 * n - 1
