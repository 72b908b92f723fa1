"""Live fences: rank errors after every batch, late corrections included."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from paddock.sources.archive import Archive
from paddock.streaming.fences import fence_history, stream_lap_fences
from tests.conftest import data_root


def close(values: list[int], quartile: float, share: float) -> bool:
    n = len(values)
    return (bisect_left(values, quartile) <= (share + 0.001) * n
            and bisect_right(values, quartile) >= (share - 0.001) * n)


def test_fences_follow_late_corrections_across_restarts(spark, scratch):
    feed = Archive.from_folder(spark, f"{data_root()}/sf0.001").table("lap_times")
    # Later deliveries correct a third of the laps of earlier ones, far from their first times.
    slower = feed.where("driver_id % 3 = 0").withColumn(
        "milliseconds", F.col("milliseconds") + 40_000).withColumn(
        "received_at", F.expr("received_at + interval 9 days"))
    paths = [f"{scratch}/{name}" for name in ("laps", "sketches", "fences", "checkpoint")]
    arrived = []
    deliveries = [feed.where("lap % 2 = 0"), slower.where("lap % 2 = 0"), feed.where("lap % 2 = 1"),
                  slower.where("lap % 2 = 1").unionByName(feed.where("lap = 2"))]
    for delivery in deliveries:
        delivery.coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        arrived += delivery.select("race_id", "driver_id", "lap", "received_at",
                                   "milliseconds").collect()
        latest = {row[:3]: row[4] for row in sorted(arrived, key=lambda row: row[3])}
        values = sorted(latest.values())
        found = stream_lap_fences(spark, f"{scratch}/source", *paths).collect()
        assert len(found) == 1 and found[0].n == len(values)
        assert close(values, found[0].q1, 0.25) and close(values, found[0].q3, 0.75)
        assert found[0].upper == found[0].q3 + 1.5 * (found[0].q3 - found[0].q1)
    published = fence_history(spark, paths[2]).read().orderBy("published").collect()
    assert len(published) == len(deliveries) and published[-1].n == len(values)


def test_fences_of_one_large_race(spark, scratch):
    # Made-up laps of a single race, joined as in a table that cannot be sent to every task.
    laps = spark.range(30_000).selectExpr(
        "1L AS race_id", "id AS driver_id", "1 AS lap", "1 AS position", "'x' AS time",
        "id AS milliseconds", "timestamp_ntz'2020-01-01 10:00:00' AS received_at")
    laps.write.parquet(f"{scratch}/source")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = stream_lap_fences(spark, f"{scratch}/source", *[
            f"{scratch}/{name}" for name in ("laps", "sketches", "fences", "checkpoint")]).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found.n == 30_000 and close(list(range(30_000)), found.q1, 0.25)
    assert close(list(range(30_000)), found.q3, 0.75)
