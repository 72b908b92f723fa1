"""Latest row per key: the upsert rule of the timing feeds.

A feed may re-send a row identically or later with corrected values, and rows arrive out of
order. The valid row of a key is the one with the greatest arrival time; rows equal in key and
arrival time are copies. ``max_by`` over fixed-width columns keeps this a hash aggregate with a
map-side partial step, so re-sends inside one input split collapse before the shuffle and no
sort is needed. The rule is commutative, associative and idempotent: splitting the feed into
deliveries in any order and applying a delivery twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str,
                  values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: every value taken from the row with the greatest ``order_col``."""
    carried = [v for v in values if v not in keys and v != order_col]
    aggs = [F.max_by(v, order_col).alias(v) for v in carried]
    aggs.append(F.max(order_col).alias(order_col))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[v for v in values if v not in keys])


def newest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The whole row with the greatest ``order_col`` for each of ``keys``, by one sort.

    For rows that already lie together by ``keys`` or some of them, and for tables in which few keys
    repeat: rows then move as they are, and a task holds one sorted run, which it can spill.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").drop("_nth")
