"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from paddock.__main__ import available, main
from tests.conftest import data_root


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available())
    assert {"dashboard_refresh", "all_races_fastest_lap", "stream_lap_feed_ingest"} <= set(listed)


def test_runs_a_job_and_writes_it(spark, scratch):
    out = f"{scratch}/champions"
    main(["season_champions", f"{data_root()}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
