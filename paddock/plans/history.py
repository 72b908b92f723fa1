"""Every version of every lap, with the period in which it was the valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.feeds import LAP_COLUMNS, LAP_KEYS
from paddock.sources.archive import Archive
from paddock.sources.feed_table import FeedTable


def arrival_table(spark, path: str) -> FeedTable:
    """Every row that the lap feed ever delivered, once, laid out by race bucket."""
    return FeedTable(spark, path, [*LAP_KEYS, "received_at"], "received_at", LAP_COLUMNS,
                     bucket_by="race_id")


def merge_lap_history(feed: DataFrame, path: str, delivery_id="archive") -> DataFrame:
    """Merge a delivery of the lap feed into the arrivals at ``path`` and return all versions.

    Deliveries may come in any order and more than once.
    """
    table = arrival_table(feed.sparkSession, path)
    table.merge(feed, delivery_id, feed.count())
    return lap_versions(table.read(together=LAP_KEYS))


def lap_versions(arrivals: DataFrame) -> DataFrame:
    """The versions of each lap, numbered from 1; ``valid_to`` is null for the current one.

    An arrival that repeats the values before it opens no version. Periods follow from all arrivals
    whenever they are read, so a late one corrects the versions around it. If the arrivals of a lap lie
    together, nothing is shuffled, and a window holds only the arrivals of one lap.
    """
    order = Window.partitionBy(*LAP_KEYS).orderBy("received_at")
    values = F.struct("position", "lap_ms")
    opened = arrivals.withColumn("_same", values.eqNullSafe(F.lag(values).over(order))).where("not _same")
    return opened.select(*LAP_KEYS, F.row_number().over(order).alias("version"), "position", "lap_ms",
                         F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(order).alias("valid_to"))


def laps_at(versions: DataFrame, moment) -> DataFrame:
    """The laps as they were valid at ``moment``."""
    return versions.where((F.col("valid_from") <= moment)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def lap_time_history(a: Archive, path: str) -> DataFrame:
    """All versions in the archive's lap feed, merged as one delivery into the table at ``path``."""
    return merge_lap_history(a.lap_feed(), path)


# Reference SQL (DuckDB).
LAP_TIME_HISTORY_SQL = """
WITH arrivals AS (
  SELECT DISTINCT ON (race_id, driver_id, lap, received_at) * FROM lap_times
), compared AS (
  SELECT *, lag(milliseconds) OVER w AS old_ms, lag(position) OVER w AS old_position,
         row_number() OVER w AS n
  FROM arrivals WINDOW w AS (PARTITION BY race_id, driver_id, lap ORDER BY received_at)
)
SELECT race_id, driver_id, lap,
       row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at)::INT AS version,
       position, milliseconds AS lap_ms, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) AS valid_to
FROM compared
WHERE n = 1 OR milliseconds IS DISTINCT FROM old_ms OR position IS DISTINCT FROM old_position"""
