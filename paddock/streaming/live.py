"""Live tables kept by streams: fastest laps per race and driver standings per season.

Each micro-batch first merges its rows into the underlying keyed table (late and corrected
rows included), then recomputes only what the batch touched (its races, or its seasons) and
upserts that part of the live table. A correction that slows a lap, or a late result for an
earlier race, therefore changes the live table in the batch that delivers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ordering import rows_at_group_extreme
from paddock.plans.feeds import lap_table
from paddock.plans.seasons import ranked_entries, ranked_team_entries
from paddock.sources.archive import TABLES, Archive, ddl
from paddock.sources.feed_table import FeedTable
from paddock.streaming.feeds import COMPACT_EVERY, compact_due, lap_stream

RESULT_COLUMNS = [name for name, _ in TABLES["results"]]
TEAM_POINTS_COLUMNS = [name for name, _ in TABLES["constructor_results"]]


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Every valid lap with a positive time tied at its race's minimum."""
    positive = laps.where(F.col("lap_ms") > 0)
    return rows_at_group_extreme(positive, ["race_id"], "lap_ms").select(
        "race_id", "driver_id", "lap", "lap_ms")


def fastest_table(spark: SparkSession, path: str) -> FeedTable:
    """Per race, the laps tied at its minimum, as of the latest batch that touched the race."""
    return FeedTable(spark, path, ["race_id"], "_batch", ["race_id", "laps", "_batch"],
                     bucket_by="race_id")


def stream_fastest_laps(spark: SparkSession, source: str, table_path: str, fastest_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Keep the laps table and a per-race fastest-lap table current from the lap feed stream.

    Each micro-batch is merged into the laps table; then only the races it touched are
    resolved again (the race filter runs before the resolution) and their tied fastest laps
    are upserted as one row per race. A race whose laps were all corrected away gets an empty
    list, which clears its earlier answer. A replayed batch writes the same rows again.
    """
    laps = lap_table(spark, table_path)
    fastest = fastest_table(spark, fastest_path)
    # Batch numbers start again with a new checkpoint; the order must go on rising.
    first = fastest.next_order()

    def apply(batch: DataFrame, batch_id: int) -> None:
        laps.merge(batch, batch_id, batch.count())
        touched = batch.select("race_id").distinct()
        tied = fastest_laps(laps.read(touched)).groupBy("race_id").agg(
            F.collect_list(F.struct("driver_id", "lap", "lap_ms")).alias("laps"))
        per_race = touched.join(tied, "race_id", "left").select(
            "race_id", F.coalesce("laps", F.array().cast(tied.schema["laps"].dataType))
            .alias("laps"), F.lit(first + batch_id).cast("bigint").alias("_batch"))
        fastest.merge(per_race, batch_id)
        if compact_due(batch_id, compact_every):
            laps.compact()
            fastest.compact()

    query = (lap_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return fastest_table(spark, fastest_path).read().select("race_id", F.inline("laps"))


def results_table(spark: SparkSession, path: str) -> FeedTable:
    """Entries keyed by result id; a re-delivered entry replaces the earlier copy."""
    return FeedTable(spark, path, ["result_id"], "_batch", [*RESULT_COLUMNS, "_batch"],
                     bucket_by="race_id")


def team_points_table(spark: SparkSession, path: str) -> FeedTable:
    """Delivered team points keyed by their row id; a re-delivered row replaces the earlier."""
    return FeedTable(spark, path, ["constructor_results_id"], "_batch",
                     [*TEAM_POINTS_COLUMNS, "_batch"], bucket_by="race_id")


STANDINGS_COLUMNS = ["year", "race_id", "result_id", "driver_id", "driver_name",
                     "cumulative_points", "ranking", "color"]
TEAM_STANDINGS_COLUMNS = ["year", "race_id", "constructor_results_id", "constructor_id",
                          "constructor_name", "cumulative_points", "ranking", "color"]


def standings_table(spark: SparkSession, path: str, key: str = "result_id",
                    columns: list[str] = STANDINGS_COLUMNS) -> FeedTable:
    """Standings rows keyed by entry, as of the latest batch that recomputed their season.

    Every entry of a recomputed season gets a row; ``shown`` is false for an entry whose team
    has no colour, so an entry that loses its colour disappears from the table on read.
    """
    return FeedTable(spark, path, [key], "_batch", [*columns, "shown", "_batch"],
                     bucket_by="race_id")


def _coloured(a: Archive, rows: DataFrame, columns: list[str]) -> DataFrame:
    rows = rows.join(a.team_colors(), "constructor_id", "left")
    return rows.select(*columns, F.col("color").isNotNull().alias("shown"))


def live_driver_standings(a: Archive, entries: DataFrame) -> DataFrame:
    """Standings rows of every season present in ``entries``, uncoloured entries flagged."""
    rows = ranked_entries(a.with_table("results", entries.drop("_batch")))
    return _coloured(a, rows, STANDINGS_COLUMNS)


def live_constructor_standings(a: Archive, points: DataFrame) -> DataFrame:
    """Team standings rows of every season present in ``points``, uncoloured teams flagged."""
    rows = ranked_team_entries(a.with_table("constructor_results", points.drop("_batch")))
    return _coloured(a, rows, TEAM_STANDINGS_COLUMNS)


def _keep_seasons_current(a: Archive, source: str, raw_table: str, entries: FeedTable,
                          standings: FeedTable, recompute, checkpoint: str,
                          max_files_per_trigger: int | None, compact_every: int | None) -> None:
    """Merge each micro-batch of ``raw_table`` rows, then recompute the seasons it touched."""
    spark = a.table("races").sparkSession
    reader = spark.readStream.schema(ddl(raw_table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    races = a.races().select("race_id", "year")
    # Batch numbers start again with a new checkpoint; the order must go on rising.
    first = max(entries.next_order(), standings.next_order())

    def apply(batch: DataFrame, batch_id: int) -> None:
        stamp = F.lit(first + batch_id).cast("bigint")
        entries.merge(batch.withColumn("_batch", stamp), batch_id)
        years = batch.select("race_id").distinct().join(races, "race_id").select("year")
        season_races = races.join(years.distinct(), "year", "left_semi").select("race_id")
        rows = recompute(entries.read(season_races))
        standings.merge(rows.withColumn("_batch", stamp), batch_id)
        if compact_due(batch_id, compact_every):
            entries.compact()
            standings.compact()

    query = (reader.parquet(source).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_driver_standings(a: Archive, source: str, results_path: str, standings_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            compact_every: int | None = COMPACT_EVERY):
    """Keep every season's driver standings current from a stream of results.

    Each micro-batch is merged into the entries table; then only the seasons it touched are
    recomputed from their full set of entries and upserted into the standings table, keyed by
    entry. A late result for an earlier race therefore re-ranks the rest of its season, and a
    replayed batch writes the same rows again, which changes nothing.
    """
    spark = a.table("races").sparkSession
    _keep_seasons_current(a, source, "results", results_table(spark, results_path),
                          standings_table(spark, standings_path),
                          lambda entries: live_driver_standings(a, entries), checkpoint,
                          max_files_per_trigger, compact_every)
    return standings_table(spark, standings_path).read().where("shown").select(*STANDINGS_COLUMNS)


def stream_constructor_standings(a: Archive, source: str, points_path: str,
                                 standings_path: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 compact_every: int | None = COMPACT_EVERY):
    """Keep every season's team standings current from a stream of delivered team points."""
    spark = a.table("races").sparkSession
    table = standings_table(spark, standings_path, "constructor_results_id",
                            TEAM_STANDINGS_COLUMNS)
    _keep_seasons_current(a, source, "constructor_results", team_points_table(spark, points_path),
                          table, lambda points: live_constructor_standings(a, points),
                          checkpoint, max_files_per_trigger, compact_every)
    table = standings_table(spark, standings_path, "constructor_results_id",
                            TEAM_STANDINGS_COLUMNS)
    return table.read().where("shown").select(*TEAM_STANDINGS_COLUMNS)


# Reference SQL (DuckDB) for the final state after the whole feed.
STREAM_FASTEST_LAP_SQL = """
WITH vl AS (SELECT race_id, driver_id, lap, milliseconds AS lap_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at DESC) AS rn
  FROM lap_times) t WHERE rn = 1 AND milliseconds > 0)
SELECT * FROM vl WHERE lap_ms = (SELECT min(lap_ms) FROM vl v2 WHERE v2.race_id = vl.race_id)"""

STREAM_DRIVER_STANDINGS_SQL = """
WITH dr AS (
  SELECT r.result_id, r.race_id, ra.year, r.driver_id, d.forename || ' ' || d.surname AS driver_name,
         r.constructor_id, r.points
  FROM results r JOIN races ra ON r.race_id = ra.race_id JOIN drivers d ON r.driver_id = d.driver_id),
s AS (SELECT *, sum(points) OVER (PARTITION BY year, driver_id ORDER BY race_id, result_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points FROM dr),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, race_id
        ORDER BY cumulative_points DESC, driver_id, result_id) AS BIGINT) AS ranking FROM s)
SELECT r.year, r.race_id, r.result_id, r.driver_id, r.driver_name, r.cumulative_points, r.ranking,
       tc.color
FROM r JOIN team_colors tc ON r.constructor_id = tc.constructor_id"""

STREAM_CONSTRUCTOR_STANDINGS_SQL = """
WITH cr AS (
  SELECT c.constructor_results_id, c.race_id, ra.year, c.constructor_id, t.name AS constructor_name,
         c.points
  FROM constructor_results c JOIN races ra ON c.race_id = ra.race_id
  JOIN constructors t ON c.constructor_id = t.constructor_id),
s AS (SELECT *, sum(points) OVER (PARTITION BY year, constructor_id
        ORDER BY race_id, constructor_results_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points FROM cr),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, race_id
        ORDER BY cumulative_points DESC, constructor_id, constructor_results_id) AS BIGINT) AS ranking
      FROM s)
SELECT r.year, r.race_id, r.constructor_results_id, r.constructor_id, r.constructor_name,
       r.cumulative_points, r.ranking, tc.color
FROM r JOIN team_colors tc ON r.constructor_id = tc.constructor_id"""
