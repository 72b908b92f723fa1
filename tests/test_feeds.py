"""Laws of the feed tables, batch and streamed: order, splitting, re-delivery, restarts."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from paddock.plans.feeds import LAP_COLUMNS, lap_table
from paddock.sources import feed_table
from paddock.sources.archive import Archive
from paddock.streaming.feeds import ingest_lap_stream
from paddock.streaming.live import fastest_laps
from tests.conftest import data_root, rows_of


def _feed(spark):
    return Archive.from_folder(spark, f"{data_root()}/odd").lap_feed().select(*LAP_COLUMNS)


def _expected(feed):
    from paddock.operators.latest import latest_by_key
    return rows_of(latest_by_key(feed, ["race_id", "driver_id", "lap"], "received_at",
                                 LAP_COLUMNS))


def test_merge_is_order_and_split_independent_and_idempotent(spark, scratch):
    feed = _feed(spark).withColumn("_part", F.pmod(F.xxhash64("race_id", "lap", "received_at"),
                                                   F.lit(4)))
    expected = _expected(feed.drop("_part"))
    table = lap_table(spark, f"{scratch}/laps")
    order = [3, 1, 0, 2]
    random.Random(7).shuffle(order)
    for part in order:
        table.merge(feed.where(F.col("_part") == part).drop("_part"), f"d{part}")
    # The same delivery again under its own id, and again under a new id.
    table.merge(feed.where(F.col("_part") == order[0]).drop("_part"), f"d{order[0]}")
    table.merge(feed.where(F.col("_part") == order[1]).drop("_part"), "again")
    assert rows_of(table.read()) == expected


def test_older_arrival_never_overwrites_newer(spark, scratch):
    # Made-up feed rows: one lap sent twice, the later arrival corrected upwards.
    rows = [(1, 1, 1, 3, 90000, "2020-01-01 10:00:00"), (1, 1, 1, 3, 95000, "2020-01-01 11:00:00")]
    df = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int, position int, "
                               "lap_ms bigint, received_at string").withColumn(
        "received_at", F.to_timestamp_ntz("received_at"))
    table = lap_table(spark, f"{scratch}/laps")
    table.merge(df.where("lap_ms = 95000"), "newer")
    table.merge(df.where("lap_ms = 90000"), "late-but-older")
    assert [r.lap_ms for r in table.read().collect()] == [95000]


def test_deliveries_write_few_files_and_buckets_stay_as_made(spark, scratch):
    import glob

    feed = _feed(spark)
    table = lap_table(spark, f"{scratch}/laps")
    table.new_buckets = 3
    table.merge(feed.repartition(40), "one")
    assert len(glob.glob(f"{scratch}/laps/generation=0/*/*/*.parquet")) <= 6
    reopened = lap_table(spark, f"{scratch}/laps")
    assert reopened.buckets == 3
    race = feed.select("race_id").limit(1)
    assert reopened.read(race).count() == table.read().join(race, "race_id").count() > 0


def test_a_table_of_one_write_is_read_without_moving_rows(spark, scratch):
    feed = _feed(spark)
    expected = _expected(feed)
    table = lap_table(spark, f"{scratch}/laps")
    plan = lambda: table.read()._jdf.queryExecution().executedPlan().toString()
    table.merge(feed, "one")
    assert "Exchange" not in plan() and rows_of(table.read()) == expected
    # The same delivery written again, as after a failure: now every key is there twice.
    table.merge(feed, "one")
    assert "Exchange" in plan() and rows_of(table.read()) == expected
    table.compact()
    assert "Exchange" not in plan() and rows_of(table.read()) == expected


def test_large_deliveries_are_dealt_to_more_tasks(spark, scratch, monkeypatch):
    import glob

    feed = _feed(spark)
    rows = feed.count()
    monkeypatch.setattr(feed_table, "ROWS_A_TASK", rows // 40)
    table = lap_table(spark, f"{scratch}/laps")
    table.new_buckets = 1
    for _ in range(2):
        table.merge(feed, "one", rows)
    # Each task leaves one file in the only bucket; the session has 8 tasks.
    assert len(glob.glob(f"{scratch}/laps/generation=0/*/*/*.parquet")) > 2 * 20
    assert table.read().rdd.getNumPartitions() > 40
    assert rows_of(table.read()) == _expected(feed)
    assert rows_of(table.read(feed.select("race_id"))) == _expected(feed)


def test_corrections_win_after_a_new_checkpoint(spark, scratch):
    from tests.edge import edge_archive
    from paddock.plans.seasons import driver_standings
    from paddock.streaming.live import STANDINGS_COLUMNS, stream_driver_standings

    a = edge_archive(spark)
    results = a.table("results")
    source = f"{scratch}/in"
    run = lambda checkpoint, folder: stream_driver_standings(
        a, f"{source}/{folder}", f"{scratch}/results", f"{scratch}/standings",
        f"{scratch}/{checkpoint}").select(*STANDINGS_COLUMNS)
    for n in range(3):
        results.write.mode("overwrite").parquet(f"{source}/first{n}")
        run("checkpoint-a", "first*")
    corrected = results.withColumn("points", F.col("points") + F.when(
        F.col("result_id") == results.agg(F.min("result_id")).scalar(), 77.0).otherwise(0.0))
    corrected.write.parquet(f"{source}/second")
    got = run("checkpoint-b", "second")
    expected = driver_standings(a.with_table("results", corrected)).select(*STANDINGS_COLUMNS)
    assert rows_of(got) == rows_of(expected)


def test_stream_ingest_survives_restarts(spark, scratch):
    """Deliveries land as files; the stream is stopped and restarted between them."""
    feed = _feed(spark).withColumn("milliseconds", F.col("lap_ms")).drop("lap_ms") \
        .withColumn("time", F.lit("x"))
    feed = feed.select("race_id", "driver_id", "lap", "position", "time", "milliseconds",
                       "received_at")
    expected = _expected(_feed(spark))
    source = f"{scratch}/incoming"
    cut = F.pmod(F.year("received_at"), F.lit(3))
    checkpoint, path = f"{scratch}/checkpoint", f"{scratch}/laps"
    for part in range(3):
        feed.where(cut == part).coalesce(2).write.parquet(f"{source}/delivery={part}")
        got = ingest_lap_stream(spark, f"{source}/*", path, checkpoint, max_files_per_trigger=1)
    assert rows_of(got) == expected
    # A restart with nothing new changes nothing.
    again = ingest_lap_stream(spark, f"{source}/*", path, checkpoint)
    assert rows_of(again) == expected
    assert os.path.isdir(f"{checkpoint}/commits")


def test_fastest_laps_drop_corrected_and_zero_laps(spark):
    # Made-up valid laps: a zero-time glitch and a tie at the minimum.
    rows = [(1, 1, 1, 0), (1, 2, 1, 70000), (1, 3, 1, 70000), (2, 1, 1, 80000)]
    laps = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int, lap_ms bigint")
    got = sorted(tuple(r) for r in fastest_laps(laps).collect())
    assert got == [(1, 2, 1, 70000), (1, 3, 1, 70000), (2, 1, 1, 80000)]


def test_stream_standings_recompute_touched_seasons(spark, scratch):
    """Results arrive in three deliveries, later ones holding earlier races, with restarts."""
    from paddock.plans.seasons import driver_standings
    from paddock.streaming.live import STANDINGS_COLUMNS, stream_driver_standings
    a = Archive.from_folder(spark, f"{data_root()}/odd")
    results = a.table("results")
    source = f"{scratch}/incoming"
    for part in range(3):
        results.where(F.pmod(F.col("result_id"), F.lit(3)) == part).coalesce(1).write.parquet(
            f"{source}/delivery={part}")
        got = stream_driver_standings(a, f"{source}/*", f"{scratch}/results",
                                      f"{scratch}/standings", f"{scratch}/checkpoint",
                                      max_files_per_trigger=1)
    expected = driver_standings(a).select(*STANDINGS_COLUMNS)
    assert rows_of(got) == rows_of(expected)


def test_stream_fastest_laps_follow_corrections_across_restarts(spark, scratch):
    from tests.edge import at, frame
    from paddock.streaming.live import stream_fastest_laps
    # Made-up lap feed in three deliveries. Race 1: driver 1's quick lap is later corrected
    # upwards, so driver 2 takes the fastest lap. Race 2: only a 0 ms glitch at first.
    deliveries = [
        [(1, 1, 1, 70000, 0), (1, 2, 1, 71000, 0), (2, 1, 1, 0, 0)],
        [(1, 1, 1, 75000, 10), (1, 2, 1, 71000, 0)],
        [(2, 1, 2, 80000, 20), (2, 2, 1, 80000, 21)],
    ]
    source = f"{scratch}/incoming"
    for i, rows in enumerate(deliveries):
        frame(spark, "lap_times", [
            {"race_id": r, "driver_id": d, "lap": lap, "milliseconds": ms, "time": "x",
             "received_at": at(t)} for r, d, lap, ms, t in rows]).coalesce(1).write.parquet(
            f"{source}/delivery={i}")
        got = stream_fastest_laps(spark, f"{source}/*", f"{scratch}/laps", f"{scratch}/fastest",
                                  f"{scratch}/checkpoint", max_files_per_trigger=1)
        if i == 0:
            assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 1, 70000)]
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 2, 1, 71000), (2, 1, 2, 80000), (2, 2, 1, 80000)]


def test_restricted_read_scans_only_touched_buckets(spark, scratch):
    table = lap_table(spark, f"{scratch}/laps")
    feed = _feed(spark)
    table.merge(feed, "all")
    touched = feed.select("race_id").distinct().limit(1)
    plan = table.read(touched)
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain()
    assert "PartitionFilters: [isnotnull(bucket" in out.getvalue()
    race = touched.collect()[0].race_id
    expected = _expected(feed.where(F.col("race_id") == race))
    assert rows_of(plan) == expected


def test_stop_stream_matches_latest_stops_after_restarts(spark, scratch):
    from paddock.plans.feeds import STREAM_STOP_COLUMNS
    from paddock.plans.views import valid_stops
    from paddock.streaming.feeds import ingest_stop_stream
    a = Archive.from_folder(spark, f"{data_root()}/odd")
    feed = a.table("pit_stops")
    source = f"{scratch}/incoming"
    for part in range(2):
        feed.where(F.pmod(F.dayofmonth("received_at"), F.lit(2)) == part).coalesce(1) \
            .write.parquet(f"{source}/delivery={part}")
        got = ingest_stop_stream(spark, f"{source}/*", f"{scratch}/stops", f"{scratch}/cp")
    assert rows_of(got) == rows_of(valid_stops(a).select(*STREAM_STOP_COLUMNS))


def test_stream_standings_drop_an_entry_that_loses_its_colour(spark, scratch):
    from paddock.plans.seasons import driver_standings
    from paddock.streaming.live import STANDINGS_COLUMNS, stream_driver_standings
    from tests.edge import edge_archive
    a = edge_archive(spark)
    results = a.table("results")
    source = f"{scratch}/incoming"
    results.coalesce(1).write.parquet(f"{source}/delivery=0")
    stream_driver_standings(a, f"{source}/*", f"{scratch}/results", f"{scratch}/standings",
                            f"{scratch}/checkpoint")
    # Made-up correction: entry 1 re-delivered under team 3, which has no colour.
    moved = results.where("result_id = 1").withColumn("constructor_id", F.lit(3).cast("bigint"))
    moved.coalesce(1).write.parquet(f"{source}/delivery=1")
    got = stream_driver_standings(a, f"{source}/*", f"{scratch}/results",
                                  f"{scratch}/standings", f"{scratch}/checkpoint")
    corrected = results.where("result_id != 1").unionByName(moved)
    expected = driver_standings(a.with_table("results", corrected)).select(*STANDINGS_COLUMNS)
    assert rows_of(got) == rows_of(expected)
    assert 1 not in {r.result_id for r in got.collect()}


def test_compaction_keeps_the_state_and_later_merges(spark, scratch):
    feed = _feed(spark).withColumn("_part", F.pmod(F.xxhash64("race_id", "lap"), F.lit(3)))
    expected = _expected(feed.drop("_part"))
    table = lap_table(spark, f"{scratch}/laps")
    table.merge(feed.where("_part = 0").drop("_part"), "a")
    table.merge(feed.where("_part = 1").drop("_part"), "b")
    table.compact()
    assert table.generation() == 1
    table.merge(feed.where("_part = 2").drop("_part"), "c")
    # An old delivery arriving again after the compaction changes nothing.
    table.merge(feed.where("_part = 0").drop("_part"), "a")
    assert rows_of(table.read()) == expected
    reopened = lap_table(spark, f"{scratch}/laps")
    assert reopened.generation() == 1 and rows_of(reopened.read()) == expected


def test_streams_compacting_after_every_batch(spark, scratch):
    from paddock.plans.seasons import driver_standings
    from paddock.streaming.feeds import ingest_lap_stream
    from paddock.streaming.live import STANDINGS_COLUMNS, stream_driver_standings
    a = Archive.from_folder(spark, f"{data_root()}/odd")
    feed = a.table("lap_times")
    results = a.table("results")
    for part in range(2):
        feed.where(F.pmod(F.col("race_id"), F.lit(2)) == part).coalesce(1).write.parquet(
            f"{scratch}/laps_in/delivery={part}")
        results.where(F.pmod(F.col("result_id"), F.lit(2)) == part).coalesce(1).write.parquet(
            f"{scratch}/results_in/delivery={part}")
    laps = ingest_lap_stream(spark, f"{scratch}/laps_in/*", f"{scratch}/laps", f"{scratch}/cp1",
                             max_files_per_trigger=1, compact_every=1)
    assert rows_of(laps) == _expected(_feed(spark))
    standings = stream_driver_standings(a, f"{scratch}/results_in/*", f"{scratch}/results",
                                        f"{scratch}/standings", f"{scratch}/cp2",
                                        max_files_per_trigger=1, compact_every=1)
    assert rows_of(standings) == rows_of(driver_standings(a).select(*STANDINGS_COLUMNS))
    assert lap_table(spark, f"{scratch}/laps").generation() == 2


def test_stream_team_standings_across_restarts(spark, scratch):
    from paddock.plans.seasons import constructor_standings
    from paddock.streaming.live import TEAM_STANDINGS_COLUMNS, stream_constructor_standings
    a = Archive.from_folder(spark, f"{data_root()}/odd")
    points = a.table("constructor_results")
    source = f"{scratch}/incoming"
    for part in range(2):
        points.where(F.pmod(F.col("constructor_results_id"), F.lit(2)) == part).coalesce(1) \
            .write.parquet(f"{source}/delivery={part}")
        got = stream_constructor_standings(a, f"{source}/*", f"{scratch}/points",
                                           f"{scratch}/standings", f"{scratch}/checkpoint")
    expected = constructor_standings(a).select(*TEAM_STANDINGS_COLUMNS)
    assert rows_of(got) == rows_of(expected)


def test_laps_of_one_race_are_read_by_many_tasks(spark, scratch):
    # Made-up laps of a single race, as large as a table that cannot be sent to every task.
    laps = spark.range(20_000).select(
        F.lit(1).cast("long").alias("race_id"), F.col("id").alias("driver_id"), F.lit(1).alias("lap"),
        F.lit(1).alias("position"), F.col("id").alias("lap_ms"),
        F.expr("timestamp_ntz'2020-01-01 10:00:00'").alias("received_at"))
    table = lap_table(spark, f"{scratch}/laps")
    table.merge(laps, "all")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        sizes = [row["count"] for row in table.read(laps.select("race_id")).groupBy(
            F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def _steps(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_reading_moves_every_arrival_once_as_it_is(spark, scratch):
    table = lap_table(spark, f"{scratch}/laps")
    table.merge(_feed(spark), "a delivery/with any: name")
    steps = _steps(table.read())
    assert steps.count("Exchange") == 0 and "Aggregate" not in steps
    assert rows_of(table.read()) == _expected(_feed(spark))


def test_streamed_laps_are_stored_once_and_moved_once(spark, scratch):
    feed = Archive.from_folder(spark, f"{data_root()}/odd").table("lap_times")
    feed.unionByName(feed).write.parquet(f"{scratch}/source")
    laps = ingest_lap_stream(spark, f"{scratch}/source", f"{scratch}/laps", f"{scratch}/checkpoint")
    steps = _steps(laps)
    assert steps.count("Exchange") == 0 and "Aggregate" not in steps
    stored = spark.read.parquet(f"{scratch}/laps/generation=0")
    assert stored.count() == laps.count() > 0
