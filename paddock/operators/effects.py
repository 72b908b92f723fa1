"""Additive effects of two factors on a measured value, by regularised least squares.

A measured value is explained as the sum of one effect per member (a driver) and one per group (a
team's season). The effects minimise the squared errors plus the squares of all effects, so each is
drawn towards zero unless its own measurements say otherwise, and the answer is always unique.

Members may be many and stay distributed: their effects follow from the groups' effects and are
eliminated. What is left has one unknown per group and is solved by conjugate gradients. Each step
is one Spark job over a stored table with a row per member; the driver program holds only vectors
with one number per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def _members(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Per (member, group) pair: the member's place in the batch, the group and the row count."""
    sizes = batch["groups"].value_lengths().to_numpy(zero_copy_only=False)
    return (np.repeat(np.arange(len(sizes)), sizes), batch["groups"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy())


def _effects(batch: pa.RecordBatch, groups: np.ndarray, share: float = 1.0) -> np.ndarray:
    """The best effect of each member for given group effects and that share of its values."""
    owner, group, count = _members(batch)
    explained = np.bincount(owner, count * groups[group], batch.num_rows)
    return (share * batch["total"].to_numpy() - explained) / (batch["observations"].to_numpy() + 1)


def _group_sums(members: DataFrame, groups: np.ndarray, share: float) -> np.ndarray:
    """Per group, the sum of its members' effects over the rows they share."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(groups))
        for batch in batches:
            owner, group, count = _members(batch)
            effects = _effects(batch, groups, share)
            total += np.bincount(group, count * effects[owner], len(groups))
        yield pa.record_batch({"group": np.arange(len(groups)), "value": total})

    sums = (members.mapInArrow(add, "group long, value double").groupBy("group")
            .agg(F.sum("value").alias("value")).collect())
    result = np.zeros(len(groups))
    for group, value in sums:
        result[group] = value
    return result


def additive_effects(rows: DataFrame, member: str, groups: Sequence[str], value: str, path: str,
                     error: float = 1e-6) -> DataFrame:
    """``member, observations, effect`` for every member in ``rows``.

    ``groups`` are the columns that name a group. Effects are right to within ``error``, in the
    unit of ``value``: no equation's error can be magnified, since every effect is also drawn
    towards zero. Nulls count as a member or a group of their own, and rows with a null ``value``
    are left out. Working tables are written under ``path``. There must be few enough groups for
    the driver program to hold some vectors of them; members and rows may be as many as they like.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(value).isNotNull())
    cells = rows.groupBy(member, *groups).agg(F.count("*").alias("count"),
                                              F.sum(value).alias("total"))
    cells.write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    numbered = cells.groupBy(*groups).agg(F.sum("count").alias("count"), F.sum("total")
                                          .alias("total"))
    order = Window.orderBy(*groups)
    numbered.withColumn("group", F.row_number().over(order) - 1).write.parquet(f"{path}/groups")
    numbered = spark.read.parquet(f"{path}/groups")
    same = [cells[c].eqNullSafe(numbered[c]) for c in groups]
    (cells.join(numbered.select("group", *groups), same)
     .groupBy(member).agg(F.sum(cells["count"]).alias("observations"),
                          F.sum(cells["total"]).alias("total"),
                          F.collect_list(F.struct("group", cells["count"])).alias("cells"))
     .select(member, "observations", "total", F.col("cells.group").alias("groups"),
             F.col("cells.count").alias("counts"))
     .write.parquet(f"{path}/members"))
    members = spark.read.parquet(f"{path}/members")
    known = numbered.orderBy("group").select("count", "total").toPandas()
    own = known["count"].to_numpy() + 1.0
    found = np.zeros(len(own))
    residual = known["total"].to_numpy() - _group_sums(members, found, 1.0)
    ahead = residual / own
    steepness = residual @ ahead
    # The reduced equations magnify no vector's error, so a short residual means a small error.
    while np.linalg.norm(residual) > error:
        changed = own * ahead + _group_sums(members, ahead, 0.0)
        step = steepness / (ahead @ changed)
        found += step * ahead
        residual -= step * changed
        scaled = residual / own
        before, steepness = steepness, residual @ scaled
        ahead = scaled + steepness / before * ahead

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({member: batch[member], "observations": batch["observations"],
                                   "effect": _effects(batch, found)})

    return members.mapInArrow(rate, StructType([
        members.schema[member], StructField("observations", LongType()),
        StructField("effect", DoubleType())]))
