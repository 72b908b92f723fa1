"""Keep the rows that a list names, however many of them share one value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = "_slice"
SLICES = 32


def rows_named_in(df: DataFrame, wanted: DataFrame, spread_by: Sequence[str],
                  tasks: int | None = None) -> DataFrame:
    """Rows of ``df`` whose values are in ``wanted``, with the slice they were looked up in.

    A join by race alone would bring all rows of a race together, and one race can hold a large
    share of all laps. Each of the wanted values is therefore repeated for every slice, and rows are
    dealt to the slices by ``spread_by``. Grouping by the slice as well then needs no other shuffle.
    ``tasks`` sets their number for tables too large for the session's.
    """
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    rows = df.withColumn(SLICE, F.pmod(F.xxhash64(*spread_by), F.lit(SLICES)).cast("int"))
    if tasks:
        rows = rows.repartition(tasks, *wanted.columns, SLICE)
    return rows.join(wanted.distinct().withColumn(SLICE, slices), [*wanted.columns, SLICE], "left_semi")
