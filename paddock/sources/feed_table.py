"""A keyed table maintained from deliveries of a timing feed, latest arrival wins.

Each delivery is written as its own partition (``delivery=<id>``) of a Parquet folder, and
the table's current state is resolved on read with the latest-by-key rule. Because that rule
is commutative, associative and idempotent:

* the state does not depend on how the feed was cut into deliveries or on their order;
* re-applying a delivery (a micro-batch replayed after a failure, a file sent twice) appends
  an identical copy, which collapses with the first on read;
* an older arrival never replaces a newer one, whenever it comes.

Writes only ever append new files (each write job commits atomically), so no file written
earlier is replaced or removed.

Writing a delivery costs only the delivery. Within a delivery, rows can be laid out by a hash
bucket of one key column (``bucket_by``, the race for the timing feeds), so a reader restricted
to some races lists and scans only their buckets. Writing and reading each move the rows once, as
they are, and find the latest of every key by one sort. Every write has a folder of its own, in which
no key repeats, so a table that one write made (a first load, or a compaction) is read as it is.

Deliveries accumulate, so :meth:`FeedTable.compact` folds them: it writes the current state
as the base of the next generation (``generation=<n>``) and then records the generation as
complete; readers and writers use the newest complete generation only. A compaction that
fails before its record leaves the previous generation current, and one repeated only adds
copies that collapse on read. Earlier generations stay on storage for an operator to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.latest import newest_rows
from paddock.operators.lookup import SLICE, rows_named_in

DELIVERY = "delivery"
WRITE = "~write-"
ROWS_A_TASK = 1_000_000
BUCKET = "bucket"
GENERATIONS = "_generations"
LAYOUT = "_layout"


class FeedTable:
    """Upsert target keyed by ``keys``; rows with the greatest ``order_col`` win."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order_col: str,
                 columns: Sequence[str], bucket_by: str | None = None, buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_col = order_col
        self.columns = list(columns)
        self.bucket_by = bucket_by
        self.new_buckets = buckets
        self._buckets: int | None = None
        self._generation: int | None = None

    def generation(self) -> int:
        """The newest complete generation (0 until the first compaction)."""
        if self._generation is None:
            # One row per completed compaction.
            self._generation = self._largest(GENERATIONS, "generation") or 0
        return self._generation

    def _largest(self, folder: str, column: str) -> int | None:
        """The largest value of ``column`` under ``folder``; None if nothing was written yet."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows.agg(F.max(column)).first()[0]

    def next_order(self) -> int:
        """A number above every ``order_col`` in the table, for tables ordered by a counter."""
        newest = self._largest(f"generation={self.generation()}", self.order_col)
        return 0 if newest is None else newest + 1

    @property
    def buckets(self) -> int:
        """The number of buckets that the table was made with; ``new_buckets`` for a new one."""
        if self._buckets is None:
            self._buckets = self._largest(LAYOUT, "buckets")
            if self._buckets is None:
                self._buckets = self.new_buckets
                self.spark.createDataFrame([(self._buckets,)], "buckets int").write \
                    .mode("append").parquet(f"{self.path}/{LAYOUT}")
        return self._buckets

    def _data(self, generation: int | None = None) -> str:
        return f"{self.path}/generation={self.generation() if generation is None else generation}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.bucket_by)), F.lit(self.buckets)).cast("int")

    def _tasks(self, rows: int) -> list[int]:
        """How many tasks so many rows need, if the session's number would give each too many to sort."""
        tasks = -(-rows // ROWS_A_TASK)
        return [tasks] if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else []

    def merge(self, delivery: DataFrame, delivery_id, rows: int = 0) -> None:
        """Merge one delivery; applying it again adds a copy that changes nothing.

        ``rows`` is how many it has, where that is cheap to know: a large one is dealt to more tasks.
        """
        self._write(delivery.select(*self.columns), str(delivery_id), rows)

    def _write(self, rows: DataFrame, delivery: str, number: int,
               generation: int | None = None) -> None:
        parts = [BUCKET] if self.bucket_by else []
        if self.bucket_by:
            rows = rows.withColumn(BUCKET, self._bucket())
        # Dealing by ranges gives each folder a few files of a good size, however its rows are spread.
        # Copies of a key come together, so a re-sent row is stored once.
        rows = rows.repartitionByRange(*self._tasks(number), *parts, *self.keys)
        (newest_rows(rows, [*parts, *self.keys], self.order_col).write.mode("append")
         .partitionBy(*parts)
         .parquet(f"{self._data(generation)}/{DELIVERY}={quote(delivery, safe='')}"
                  f"{WRITE}{uuid.uuid4().hex}"))

    @staticmethod
    def _written_once(rows: DataFrame) -> bool:
        """Whether a single write made all files of a table, so that each key is there once."""
        folders = {file.rsplit(f"/{DELIVERY}=", 1)[1].split("/")[0] for file in rows.inputFiles()}
        return len(folders) == 1 and WRITE in folders.pop()

    def read(self, restrict_to: DataFrame | None = None,
             together: Sequence[str] | None = None) -> DataFrame:
        """The current state: one row per key, from its latest arrival.

        ``restrict_to`` (for example a set of race ids) keeps only rows matching it on its
        columns, applied before the resolution; those columns must not change between
        arrivals of a key (a race id is part of a lap's key). Each of its values is looked up in
        slices, so one that holds a large share of the table is spread over many tasks.

        ``together`` names those of the keys by which the caller goes on grouping; if rows have to
        be moved at all, those equal in them then lie in one task already.
        """
        rows = self.spark.read.parquet(self._data())
        resolved = self._written_once(rows)
        if restrict_to is not None:
            if self.bucket_by in restrict_to.columns:
                # At most ``buckets`` small integers: the folders to list and scan.
                wanted = [r[0] for r in restrict_to.select(self._bucket()).distinct().collect()]
                rows = rows.where(F.col(BUCKET).isin(wanted))
            rows = rows_named_in(rows.select(*self.columns), restrict_to, self.keys,
                                 *self._tasks(rows.count()))
            if resolved:
                return rows.select(*self.columns)
            return newest_rows(rows, [*self.keys, SLICE], self.order_col).select(*self.columns)
        if resolved:
            return rows.select(*self.columns)
        rows = rows.select(*self.columns).repartition(*self._tasks(rows.count()),
                                                      *(together or self.keys))
        return newest_rows(rows, self.keys, self.order_col)

    def compact(self) -> None:
        """Fold every delivery of the current generation into the base of the next one."""
        state = self.read()
        following = self.generation() + 1
        self._write(state, "base", self.spark.read.parquet(self._data()).count(), following)
        self.spark.createDataFrame([(following,)], "generation int").write.mode("append") \
            .parquet(f"{self.path}/{GENERATIONS}")
        self._generation = following
