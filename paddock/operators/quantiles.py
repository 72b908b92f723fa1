"""Exact quantiles, outlier fences and box statistics.

Quantiles interpolate linearly between order statistics: for sorted x1..xn and probability p,
h = (n - 1)p and the quantile is x[floor(h)+1] + frac(h) * (x[floor(h)+2] - x[floor(h)+1]).
This is Spark's ``percentile`` (the rule often called type 7).

Whole-table quantiles never gather the values: they are counted in coarse ranges, and only the
ranges that hold a quantile are looked at value by value.

For quantiles per group, values are first reduced to a histogram of (group, value, count) with a
map-side combined hash aggregate. ``percentile`` then runs with the count as its frequency, so the
state of a group holds one entry per distinct value: for integer milliseconds that is bounded by
the range of durations, never by the number of rows, and a hot group (one race holding a large
share of all laps) does not blow up one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rows reduced to ``groups + [value, cnt]``, non-null values only."""
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("cnt"))


def _percentiles(value: str, probs: Sequence[float]):
    return F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]), F.col("cnt"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    width: int = 1000) -> DataFrame:
    """One row: ``n`` and the exact quantiles ``q0, q1, ...`` of ``value`` for ``probs``.

    Values are first counted in ranges of ``width`` units. Running totals over the ranges show
    which of them hold the needed order statistics, at most two for each of ``probs``, and only
    values in those are then counted one by one. So no task holds all distinct values: one sees a
    row per range, and later ones a range's values.
    """
    ranged = df.where(F.col(value).isNotNull()).select(
        value, F.floor(F.col(value) / width).alias("_range"))
    order = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", (F.sum("_rows").over(order) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(order).alias("_upto"), F.sum("_rows").over(Window.partitionBy()).alias("n"))
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ranks = [rank for h in places
             for rank in (F.floor(h) + 1, F.least(F.floor(h) + 2, F.col("n")))]
    wanted = totals.where(F.exists(F.array(*ranks), lambda rank: (rank > F.col("_before"))
                                   & (rank <= F.col("_upto")))).drop("_upto")
    inside = (Window.partitionBy("_range").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The list of wanted ranges has at most two rows for each of ``probs``.
    counted = (ranged.join(F.broadcast(wanted), "_range")
               .groupBy("_range", "_before", "n", value).agg(F.count("*").alias("_rows"))
               .withColumn("_last", F.col("_before") + F.sum("_rows").over(inside)))
    first = F.col("_last") - F.col("_rows")
    picks = [F.max(F.when((first < rank) & (rank <= F.col("_last")), F.col(value))).alias(f"_x{i}")
             for i, rank in enumerate(ranks)]
    found = counted.agg(F.max("n").alias("n"), *picks)
    between = [F.col(f"_x{2 * i}") + (h - F.floor(h)) * (F.col(f"_x{2 * i + 1}") - F.col(f"_x{2 * i}"))
               for i, h in enumerate(places)]
    return found.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                        *[q.cast("double").alias(f"q{i}") for i, q in enumerate(between)])


def iqr_fences(df: DataFrame, value: str) -> DataFrame:
    """One row: ``n, q1, q3, iqr, lower, upper`` over every non-null ``value``.

    ``lower = q1 - 1.5 iqr`` and ``upper = q3 + 1.5 iqr``; callers trim strictly between them.
    """
    return fences_of(exact_quantiles(df, value, [0.25, 0.75]).select(
        "n", F.col("q0").alias("q1"), F.col("q1").alias("q3")))


def fences_of(quartiles: DataFrame) -> DataFrame:
    """Rows of ``n, q1, q3`` with the range between the quartiles and both fences."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select("n", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - 1.5 * iqr)
                            .alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"))


def fence_scalar(fences: DataFrame):
    """The one-row fences as a single scalar subquery (a struct column).

    Every reference to the returned column is the same subquery, which Spark evaluates once
    and reuses; no join or cross product with the fact table is needed.
    """
    return fences.select(F.struct(*fences.columns).alias("f")).scalar()


def fence_counts(df: DataFrame, value: str, fences: DataFrame) -> DataFrame:
    """``iqr_fences`` plus ``below`` (value <= lower) and ``above`` (value >= upper)."""
    f = fence_scalar(fences)
    v = F.col(value)
    counts = df.agg(F.count_if(v <= f["lower"]).alias("below"),
                    F.count_if(v >= f["upper"]).alias("above"))
    return counts.select(*[f[c].alias(c) for c in fences.columns], "below", "above")


def trim_strictly(df: DataFrame, value: str, fences: DataFrame) -> DataFrame:
    """Rows with ``lower < value < upper``; the fences enter as one scalar subquery."""
    f = fence_scalar(fences)
    return df.where((F.col(value) > f["lower"]) & (F.col(value) < f["upper"]))


def box_statistics(df: DataFrame, groups: Sequence[str], value: str,
                   first_key: Sequence[str], first_value: str) -> DataFrame:
    """Box statistics of ``value`` per group.

    Output: ``groups``, ``first_value`` (from the group's row with the smallest
    ``first_key``), ``n, min_ms, q1_ms, median_ms, q3_ms, max_ms, whisker_low_ms,
    whisker_high_ms, outliers``. Whiskers end at the furthest values within 1.5 IQR of the
    quartiles, inclusive; outliers counts the rows beyond them.

    ``first_value`` must be determined by ``first_key`` (a colour by its entry): then the
    smallest key is found among the distinct (group, key, value) combinations, a small hash
    aggregate, and no aggregate over the rows needs a sort.

    Plan: a histogram per (group, value) with map-side combine; the group's quartiles as a
    window aggregate over that histogram; then the remaining statistics on the same partitioning.
    """
    hist = value_histogram(df, value, groups)
    w = Window.partitionBy(*groups)
    hist = hist.withColumn("_q", _percentiles(value, [0.25, 0.5, 0.75]).over(w))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo = q1 - 1.5 * (q3 - q1)
    hi = q3 + 1.5 * (q3 - q1)
    v = F.col(value)
    stats = hist.groupBy(*groups).agg(
        F.sum("cnt").cast("bigint").alias("n"),
        F.min(v).alias("min_ms"),
        F.first(q1).alias("q1_ms"),
        F.first(F.col("_q")[1]).alias("median_ms"),
        F.first(q3).alias("q3_ms"),
        F.max(v).alias("max_ms"),
        F.min(F.when(v >= lo, v)).alias("whisker_low_ms"),
        F.max(F.when(v <= hi, v)).alias("whisker_high_ms"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("cnt"))), F.lit(0)).cast("bigint")
        .alias("outliers"),
    )
    firsts = (df.select(*groups, *first_key, first_value).distinct()
              .groupBy(*groups).agg(F.min(F.struct(*first_key, first_value)).alias("_first")))
    return stats.join(firsts, list(groups)).select(
        *groups, F.col(f"_first.{first_value}").alias(first_value), "n", "min_ms", "q1_ms",
        "median_ms", "q3_ms", "max_ms", "whisker_low_ms", "whisker_high_ms", "outliers")
