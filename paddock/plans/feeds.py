"""Batch upserts of the timing feeds into keyed tables (latest arrival wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.sources.archive import Archive
from paddock.sources.feed_table import FeedTable

LAP_KEYS = ["race_id", "driver_id", "lap"]
LAP_COLUMNS = ["race_id", "driver_id", "lap", "position", "lap_ms", "received_at"]
STOP_KEYS = ["race_id", "driver_id", "stop"]
STOP_COLUMNS = ["race_id", "driver_id", "stop", "lap", "time", "duration", "stop_ms",
                "received_at"]
STREAM_STOP_COLUMNS = ["race_id", "driver_id", "stop", "lap", "stop_ms", "received_at"]


def lap_table(spark, path: str) -> FeedTable:
    """The laps table: one row per (race, driver, lap), laid out by race bucket."""
    return FeedTable(spark, path, LAP_KEYS, "received_at", LAP_COLUMNS, bucket_by="race_id")


def stop_table(spark, path: str, columns=STOP_COLUMNS) -> FeedTable:
    """The stops table: one row per (race, driver, stop), laid out by race bucket."""
    return FeedTable(spark, path, STOP_KEYS, "received_at", columns, bucket_by="race_id")


def merge_lap_feed(a: Archive, path: str, delivery_id="archive") -> DataFrame:
    """Merge the archive's lap feed, as one delivery, into the laps table at ``path``."""
    feed = a.lap_feed()
    table = lap_table(feed.sparkSession, path)
    table.merge(feed, delivery_id, feed.count())
    return table.read()


def merge_pit_stop_feed(a: Archive, path: str, delivery_id="archive") -> DataFrame:
    """Merge the archive's pit-stop feed, as one delivery, into the stops table at ``path``."""
    feed = a.pit_feed()
    table = stop_table(feed.sparkSession, path)
    table.merge(feed, delivery_id, feed.count())
    return table.read()


# Reference SQL (DuckDB).
MERGE_LAP_FEED_SQL = """
SELECT race_id, driver_id, lap, position, milliseconds AS lap_ms, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at DESC) AS rn
  FROM lap_times) t WHERE rn = 1"""

MERGE_PIT_STOP_FEED_SQL = """
SELECT race_id, driver_id, stop, lap, time, duration, milliseconds AS stop_ms, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY received_at DESC) AS rn
  FROM pit_stops) t WHERE rn = 1"""

STREAM_PIT_STOP_INGEST_SQL = """
SELECT race_id, driver_id, stop, lap, milliseconds AS stop_ms, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY received_at DESC) AS rn
  FROM pit_stops) t WHERE rn = 1"""
