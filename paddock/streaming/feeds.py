"""Stream the timing feeds into their keyed tables.

A file stream source picks up new feed files; each micro-batch is merged into the table with
``foreachBatch`` under its batch id. Progress (source offsets and committed batch ids) is
recorded in a checkpoint folder, so a stopped job resumes where it left off; a batch that is
replayed after a failure rewrites the same delivery partition, so nothing is lost or doubled.
Nothing is dropped for lateness: the latest arrival of a key wins whenever it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.feeds import STREAM_STOP_COLUMNS, lap_table, stop_table
from paddock.sources.archive import ddl
from paddock.sources.feed_table import FeedTable


def table_glob(folder: str, table: str) -> str:
    """A path pattern matching one table of an archive folder, as a file source wants.

    The file stream source watches a folder or a glob; matching the table by a one-name glob
    works whether it is stored as a single file or as a folder of parts.
    """
    return f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"


def read_feed_stream(spark: SparkSession, source: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded DataFrame over the files of a feed table (declared schema)."""
    reader = spark.readStream.schema(ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


COMPACT_EVERY = 100


def compact_due(batch_id: int, every: int | None) -> bool:
    """Whether the tables a stream maintains are compacted after this micro-batch."""
    return bool(every) and (batch_id + 1) % every == 0


def run_into_table(stream: DataFrame, table: FeedTable, checkpoint: str,
                   available_now: bool = True, timeout: float | None = None,
                   compact_every: int | None = COMPACT_EVERY):
    """Merge every micro-batch of ``stream`` into ``table``; returns the streaming query.

    With ``available_now`` the query processes what is there (in as many batches as the
    source's limits make) and stops; otherwise it keeps running until stopped. Every
    ``compact_every`` batches the table's deliveries are folded into a new generation.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, batch.count())
        if compact_due(batch_id, compact_every):
            table.compact()

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def lap_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    """The lap feed stream under the laps table's column names."""
    raw = read_feed_stream(spark, source, "lap_times", max_files_per_trigger)
    return raw.select("race_id", "driver_id", "lap", "position",
                      F.col("milliseconds").alias("lap_ms"), "received_at")


def stop_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    """The pit-stop feed stream under the stops table's column names."""
    raw = read_feed_stream(spark, source, "pit_stops", max_files_per_trigger)
    return raw.select("race_id", "driver_id", "stop", "lap",
                      F.col("milliseconds").alias("stop_ms"), "received_at")


def ingest_lap_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Bring the laps table at ``table_path`` up to date with the feed files at ``source``."""
    table = lap_table(spark, table_path)
    run_into_table(lap_stream(spark, source, max_files_per_trigger), table, checkpoint,
                   compact_every=compact_every)
    return lap_table(spark, table_path).read()


def ingest_stop_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Bring the stops table at ``table_path`` up to date with the feed files at ``source``."""
    table = stop_table(spark, table_path, STREAM_STOP_COLUMNS)
    run_into_table(stop_stream(spark, source, max_files_per_trigger), table, checkpoint,
                   compact_every=compact_every)
    return stop_table(spark, table_path, STREAM_STOP_COLUMNS).read()
