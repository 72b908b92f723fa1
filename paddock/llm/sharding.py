"""Dealing documents into a fixed number of shards of near-equal bytes, equal texts together."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored

# Node of a balanced search tree: (priority, (room, shard), left, right).
_Node = tuple


def _split(node: _Node | None, key: tuple) -> tuple[_Node | None, _Node | None]:
    """The nodes below ``key`` and the others."""
    if node is None:
        return None, None
    priority, own, left, right = node
    if own < key:
        low, high = _split(right, key)
        return (priority, own, left, low), high
    low, high = _split(left, key)
    return low, (priority, own, high, right)


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low[0] > high[0]:
        return (*low[:3], _merge(low[3], high))
    return (*high[:2], _merge(low, high[2]), high[3])


def best_fit(sizes: Iterable[tuple[int, int]], capacity: int,
             shards: int) -> list[list[tuple[int, int]]] | None:
    """Shards for ``sizes``, pairs of a size and how many have it (largest first).

    Each gives runs ``(shard, how many)``; the result is None if they don't fit ``capacity``. One
    after the other enters the shard with the least room that still takes it. That shard then has
    even less room, so it stays the tightest until it is full, and a run of equal sizes is placed at
    once. The rooms are kept in a randomly balanced search tree.
    """
    draw = random.Random(0).random
    tree: _Node | None = None
    for shard in range(shards):
        tree = _merge(tree, (draw(), (capacity, shard), None, None))
    placed = []
    for size, count in sizes:
        runs = []
        while count:
            low, high = _split(tree, (size, -1))
            if high is None:
                return None
            node = high
            while node[2] is not None:
                node = node[2]
            room, shard = node[1]
            taken = min(count, room // size)
            _, high = _split(high, (room, shard + 1))
            left = (room - taken * size, shard)
            low, above = _split(_merge(low, high), left)
            tree = _merge(_merge(low, (draw(), left, None, None)), above)
            runs.append((shard, taken))
            count -= taken
        placed.append(runs)
    return placed


def even_shards(sizes: list[tuple[int, int]], shards: int) -> list[list[tuple[int, int]]]:
    """Best-fit decreasing under the smallest shard capacity found that takes everything.

    ``sizes`` and the result are those of ``best_fit``. A size that exceeds an even share fills a
    shard of its own, and the others share the remaining shards.
    """
    placed: list[list[tuple[int, int]]] = [[] for _ in sizes]
    first, used, rest = 0, 0, sum(size * count for size, count in sizes)
    while used < shards - 1 and first < len(sizes) and sizes[first][0] * (shards - used) >= rest:
        placed[first].append((used, 1))
        used, rest = used + 1, rest - sizes[first][0]
        first += len(placed[first]) == sizes[first][1]
    others = [(size, count - len(own)) for (size, count), own in zip(sizes, placed)][first:]
    open_shards = shards - used
    low = max([-(-rest // open_shards), *(size for size, _ in others[:1])])
    high, step, found = low, 1, best_fit(others, low, open_shards)
    while found is None:
        low, high, step = high + 1, high + step, step * 2
        found = best_fit(others, high, open_shards)
    while low < high:
        middle = (low + high) // 2
        fits = best_fit(others, middle, open_shards)
        if fits is None:
            low = middle + 1
        else:
            high, found = middle, fits
    for own, runs in zip(placed[first:], found, strict=True):
        own += [(used + shard, count) for shard, count in runs]
    return placed


def _numbered(rows: DataFrame, within: str, by: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, which counts the rows of each ``within`` from 0 without gaps.

    The last column of ``by`` has to differ from row to row. Rows are numbered inside small blocks,
    and each block starts after the rows of those before it, so a group of any size is spread.
    """
    blocks = max(64, -(-rows.count() // 50_000))
    cut = rows.withColumn("block", F.pmod(F.xxhash64(by[-1]), F.lit(blocks)))
    before = Window.partitionBy(within).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(within, "block").count().select(
        within, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(within, "block").orderBy(*by))
    return (cut.withColumn("place", place).join(starts, [within, "block"])
            .withColumn(name, F.col("before") + F.col("place") - 1).drop("block", "before", "place"))


def shard_documents(documents: DataFrame, shards: int = 16, hot_share: int = 8192) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus 1; null text counts as empty. Equal texts always share
    a shard, and every group of equal texts is placed by its own size. One task places them, but it
    sees only the distinct sizes and how many groups have each: groups of D distinct sizes hold at
    least D * D / 2 bytes, so there are few sizes even in a very large table. Slots count each
    shard's rows from 0 without gaps. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    groups = stored(rows.groupBy("same").agg(F.sum("size").alias("bytes"),
                                             F.count("*").alias("copies")), "groups")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := [frame for frame in frames if len(frame)]:
            ordered = pd.concat(found).sort_values("bytes", ascending=False)
            placed = even_shards(list(zip(ordered["bytes"].tolist(), ordered["count"].tolist(),
                                          strict=True)), shards)
            ends = [accumulate(count for _, count in runs) for runs in placed]
            yield pd.DataFrame({"bytes": ordered["bytes"].to_numpy(), "runs": [
                [{"end": end, "shard": shard} for end, (shard, _) in zip(own, runs, strict=True)]
                for own, runs in zip(ends, placed, strict=True)]})

    placed = stored(groups.groupBy("bytes").count().repartition(1).mapInPandas(
        place, "bytes long, runs array<struct<end:long,shard:int>>"), "shards")
    own_run = F.filter("runs", lambda run: run["end"] > F.col("nth"))[0]
    of_group = stored(_numbered(groups, "bytes", ["same"], "nth").join(placed, "bytes").select(
        "same", "copies", own_run["shard"].alias("shard")), "placed-groups")
    # Groups with a large share of all rows, at most ``hot_share`` of them, are looked up without
    # moving their rows.
    hot = of_group.where(F.col("copies") * hot_share >= rows.count()).select(
        "same", F.col("shard").alias("hot_shard"))
    looked_up = rows.join(F.broadcast(hot), "same", "left")
    columns = ["doc_id", "size", "text_crc32", "row", "shard"]
    dealt = stored(looked_up.where("hot_shard is not null").withColumnRenamed("hot_shard", "shard")
                   .select(columns).union(looked_up.where("hot_shard is null")
                                          .join(of_group, "same").select(columns)), "dealt")
    return _numbered(dealt, "shard", ["doc_id", "row"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
