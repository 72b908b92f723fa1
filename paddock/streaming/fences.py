"""Lap-time quartiles and outlier fences kept current while the lap feed arrives.

Every race has a quantile sketch of its valid laps, a small summary that merges with others. A
micro-batch renews the sketches of the races it touched, from their full set of valid laps, so a
late correction takes the lap's earlier time out again. Merging all sketches gives the archive's
quartiles, without a look at the laps of other races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.quantiles import fences_of
from paddock.plans.feeds import lap_table
from paddock.sources.feed_table import FeedTable
from paddock.streaming.feeds import COMPACT_EVERY, compact_due, lap_stream

# Size of the sketches. At this size a quartile is off by about 0.0002 of all laps, and by
# less than 0.001 in practically every case.
ACCURACY = 32_768
FENCES = ["n", "q1", "q3", "iqr", "lower", "upper"]


def sketch_table(spark: SparkSession, path: str) -> FeedTable:
    """Per race, the number and the sketch of its valid laps as of the latest batch."""
    return FeedTable(spark, path, ["race_id"], "_batch", ["race_id", "laps", "sketch", "_batch"],
                     bucket_by="race_id")


def fence_history(spark: SparkSession, path: str) -> FeedTable:
    """The fences that each batch published, numbered in order."""
    return FeedTable(spark, path, ["published"], "_batch", ["published", *FENCES, "_batch"])


def merged_fences(sketches: DataFrame) -> DataFrame:
    """One row of fences over all laps that ``sketches`` summarise."""
    merged = sketches.agg(F.coalesce(F.sum("laps"), F.lit(0)).alias("n"),
                          F.kll_merge_agg_bigint("sketch", ACCURACY).alias("all"))
    quartile = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint(
        "all", F.lit(p))).cast("double")
    return fences_of(merged.select("n", quartile(0.25).alias("q1"), quartile(0.75).alias("q3")))


def stream_lap_fences(spark: SparkSession, source: str, table_path: str, sketch_path: str,
                      fence_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Process the lap feed files that have arrived and return the latest fences, one row.

    Fences are published after every batch (see :func:`fence_history`). A batch that is replayed
    after a stop writes the same sketches again, and nothing counts twice.
    """
    laps, sketches = lap_table(spark, table_path), sketch_table(spark, sketch_path)
    history = fence_history(spark, fence_path)
    # Batch numbers start again with a new checkpoint; the order must go on rising.
    first = max(sketches.next_order(), history.next_order())

    def apply(batch: DataFrame, batch_id: int) -> None:
        stamp = F.lit(first + batch_id).cast("bigint").alias("_batch")
        laps.merge(batch, batch_id, batch.count())
        touched = laps.read(batch.select("race_id").distinct())
        sketches.merge(touched.groupBy("race_id").agg(
            F.count("lap_ms").alias("laps"),
            F.kll_sketch_agg_bigint("lap_ms", ACCURACY).alias("sketch")).select("*", stamp), batch_id)
        history.merge(merged_fences(sketches.read()).select("*", stamp.alias("published"), stamp),
                      batch_id)
        if compact_due(batch_id, compact_every):
            for table in (laps, sketches, history):
                table.compact()

    query = (lap_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return merged_fences(sketch_table(spark, sketch_path).read())
