"""Physical plans stay in the JVM: no Python UDFs, no cross products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from paddock import jobs
from tests.conftest import data_root

READ_ONLY_JOBS = [
    jobs.driver_standings, jobs.all_seasons_driver_standings, jobs.constructor_standings,
    jobs.season_driver_results, jobs.driver_standings_series, jobs.season_position_levels,
    jobs.lap_fences, jobs.race_laps, jobs.all_races_fastest_lap, jobs.all_events_lap_record,
    jobs.all_events_lap_trend, jobs.all_races_driver_lap_distribution, jobs.lap_captions,
    jobs.race_trim_counts, jobs.approx_lap_fences, jobs.approx_driver_lap_medians,
    jobs.all_seasons_team_pit_distribution, jobs.top_wins, jobs.top_poles, jobs.top_starts,
    jobs.all_drivers_finish_breakdown, jobs.finish_breakdown, jobs.results_reference_check,
    jobs.teams_without_colour, jobs.colour_join_coverage, jobs.lap_feed_audit,
    jobs.pit_feed_audit, jobs.approx_season_entrant_counts,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_is_jvm_only_and_join_based(spark, job):
    text = plan_text(job(spark, f"{data_root()}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in text, node


def test_lap_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.all_races_fastest_lap(spark, f"{data_root()}/sf0.001"))
    scans = [line for line in text.splitlines()
             if "ReadSchema" in line and "received_at" in line]
    assert scans
    # The lap feed's text columns (time) and position are pruned away.
    assert all("time:string" not in line and "position" not in line for line in scans)


def test_box_histogram_is_a_hash_aggregate(spark):
    import re
    text = plan_text(jobs.all_races_driver_lap_distribution(spark, f"{data_root()}/sf0.001"),
                     "simple")
    assert re.search(r"HashAggregate[^\n]*keys=\[race_id#\d+L, driver_name#\d+, lap_ms#\d+L\]",
                     text)
    assert not re.search(r"SortAggregate[^\n]*keys=\[race_id#\d+L, driver_name#\d+, lap_ms", text)


def test_sizing_conf_bounds_partitions():
    from paddock.session import sizing_conf
    small = sizing_conf(10 * 2**20)
    huge = sizing_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert huge["spark.sql.shuffle.partitions"] == "100000"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)


def test_feed_audit_holds_no_table_of_its_keys(spark):
    text = plan_text(jobs.lap_feed_audit(spark, f"{data_root()}/sf0.001"), "simple")
    keys = [line for line in text.splitlines() if "Aggregate(" in line]
    assert keys and all("lap#" not in line.split("functions=")[0] for line in keys)
