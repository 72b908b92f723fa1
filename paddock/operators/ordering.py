"""Running totals, ordinal ranks and category orders.

Every window has a total order (ids as the last tie-break), so results do not depend on row
order in files or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[str],
                  value: str, out: str) -> DataFrame:
    """Sum of ``value`` over the partition's rows up to and including this one (ROWS frame)."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w))


def ordinal_rank(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str],
                 out: str) -> DataFrame:
    """Numbers rows 1..n within the partition; ranks are never shared."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("bigint"))


def first_seen_order(df: DataFrame, partition: Sequence[str], label: str, order_col: str,
                     out: str) -> DataFrame:
    """Orders labels by their smallest ``order_col`` within each partition, dense from 1.

    The window runs over the small (partition, label) aggregate, not the rows, and the order
    is joined back on the label; the planner broadcasts that aggregate when its measured size
    is under the broadcast threshold.
    """
    firsts = df.groupBy(*partition, label).agg(F.min(order_col).alias("_first"))
    w = Window.partitionBy(*partition).orderBy("_first")
    firsts = firsts.select(*partition, label, F.dense_rank().over(w).cast("int").alias(out))
    return df.join(firsts, [*partition, label], "inner")


def rows_at_group_extreme(df: DataFrame, groups: Sequence[str], value: str,
                          largest: bool = False) -> DataFrame:
    """Every row tied at its group's minimum (or maximum) of ``value``.

    The extreme is a map-side combined aggregate (one row per group) joined back on
    (group, value), so a hot group's rows are spread over the join's partitions by value
    instead of landing in one window task.
    """
    agg = F.max(value) if largest else F.min(value)
    ext = df.groupBy(*groups).agg(agg.alias(value))
    return df.join(ext, [*groups, value], "left_semi")


def top_k(df: DataFrame, key: str, measure: str, k: int, out: str = "display_order") -> DataFrame:
    """The ``k`` keys with the largest measure, ties to the smaller key, numbered 1..k.

    Planned as a take-ordered (each partition keeps its best k, one task merges them); the
    numbering window then sees k rows only.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.withColumn(out, F.row_number().over(w).cast("int"))


def ordered_series(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   fields: Sequence[str], out: str = "series") -> DataFrame:
    """One array per key of ``fields`` structs sorted by ``order``.

    For chart series: a key's rows (one driver's or team's season) are bounded in size.
    """
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    F.struct(*fields).alias("_v"))
    collected = df.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("_s"))
    return collected.select(*keys, F.transform("_s", lambda x: x["_v"]).alias(out))


def order_levels(value: Column, levels: Sequence[str]) -> Column:
    """Position of ``value`` in ``levels`` (1-based); null when it is not listed."""
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in levels]), value),
                    F.lit(0)).cast("int")
