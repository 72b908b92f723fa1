"""Drawing the documents that look most like a target collection, each with its exact rank.

Words and word runs are counted in hashed buckets, over all documents and over the target. A
document's weight is the mean gain of its features under those two counts; with a reproducible
random term added (Gumbel noise), taking the highest scores is a draw without replacement in
proportion to the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored

# Bytes of words are the digits, the letters in lower case and all beyond ASCII; others part them.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)
                    ) + bytes(range(128, 256))


def word_runs(text: bytes, longest: int) -> tuple[int, np.ndarray]:
    """The number of words in a UTF-8 text and the CRC-32 of each run of up to ``longest`` words.

    A run's checksum is carried on from the one of the run that is a word shorter.
    """
    words = text.translate(_WORD_BYTES).split()
    runs = [*map(crc32, words)]
    found = [*runs]
    for more in range(1, longest):
        runs = [*map(crc32, words[more:], map(crc32, repeat(b" "), runs))]
        found += runs
    return len(words), np.fromiter(found, np.int64, len(found))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                total += np.bincount(word_runs(text or b"", longest)[1] % buckets,
                                     minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "features": total[used]})

    counted = (texts.select(F.col("text").cast("binary").alias("text"))
               .mapInArrow(count, "bucket long, features long")
               .groupBy("bucket").agg(F.sum("features").alias("features")))
    result = np.zeros(buckets, np.int64)
    for row in counted.collect():  # a row per bucket at most
        result[row.bucket] = row.features
    return result


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more often the target holds it, rounded down."""
    buckets = len(corpus)
    of_corpus, of_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(name: str) -> int:
    """A draw from the Gumbel distribution that depends on ``name`` alone, in thousandths."""
    drawn = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Strings of bytes that sort as the rows do: high scores, then small ids (null last)."""
    score, doc_id, row = (rows[c].fill_null(2 ** 63 - 1).to_numpy() if c == "doc_id" else
                          rows[c].to_numpy() for c in ("score", "doc_id", "row"))
    signed = np.stack([-score, doc_id, row], axis=1)
    return (signed.view("u8") ^ np.uint64(1 << 63)).astype(">u8").reshape(-1).view("S24")


def ranked(runs: DataFrame, drawn: int, segments: int) -> DataFrame:
    """Add ``rank`` to the rows with the ``drawn`` highest scores, null to all others.

    Parallel sorting by regular sampling. ``runs`` is a stored table whose parts are sorted by
    score (falling), ``doc_id`` and ``row``, which tells rows apart. Every so many rows of each
    run, one is taken as a sample; from the sorted samples come evenly spaced splitters, so each of
    the ``segments`` holds at most about twice an even share, whatever scores or ids repeat. Rows
    move to their segment and merge there, and the rows of the segments before give exact ranks.
    Segments past the last drawn row are not moved at all.
    """
    sizes = runs.groupBy(F.spark_partition_id()).count().select("count").collect()
    total = sum(size for size, in sizes)
    step = max(1, total // (segments * max(1, len(sizes))))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    samples = runs.select("score", "doc_id", "row", (place % step).alias("place")).where(
        F.col("place") == step // 2).drop("place").toArrow()  # segments * runs rows
    keys = np.sort(_keys(samples))
    splitters = keys[[len(keys) * n // segments for n in range(1, segments)]] if len(keys) else keys

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("segment", pa.array(
                np.searchsorted(splitters, _keys(batch), side="right"), pa.int32()))

    dealt = runs.mapInArrow(deal, runs.schema.simpleString()[7:-1] + ",segment:int")
    held = dict(dealt.groupBy("segment").count().collect())  # a row per segment
    before = np.cumsum([0, *(held.get(n, 0) for n in range(segments))])
    first = F.get(F.lit(before), F.col("segment"))
    order = Window.partitionBy("segment").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    rank = (first + F.row_number().over(order)).cast("long")
    near = dealt.where(first < drawn).withColumn("rank", F.when(rank <= drawn, rank))
    far = dealt.where(first >= drawn).withColumn("rank", F.lit(None).cast("long"))
    return near.unionByName(far).drop("segment")


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7,
                   least_words: int = 20, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``documents(doc_id, text)``.

    Of the documents with at least ``least_words`` words, ``percent`` % are drawn: those with the
    highest scores, ranked from 1; ties go to the smaller ``doc_id``. All others have no rank.
    Features are runs of 1 to ``longest`` words. Null text counts as empty and has weight 0. Rows
    that repeat a ``doc_id`` are documents of their own; rows without one share their random term
    and come last among ties. Empty tables give an empty result, and an empty ``target`` makes
    rare features count most.
    """
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text"))):
                words, runs = word_runs(text or b"", longest)
                weight = int(gain[runs % buckets].sum()) // max(1, len(runs))
                name = f"{seed}:{'' if doc_id is None else doc_id}"
                found.append((words, len(runs), weight, weight + noise(name)))
            columns = zip(*found) if found else [[]] * 4
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "row": batch["row"],
                **{name: pa.array(values, pa.int64()) for name, values in
                   zip(("n_words", "n_features", "weight", "score"), columns)}})

    runs = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text").cast("binary").alias("text"),
                         F.monotonically_increasing_id().alias("row"))
        .mapInArrow(score, "doc_id long, row long, n_words long, n_features long, weight long, "
                    "score long")
        .sortWithinPartitions(F.desc("score"), F.asc_nulls_last("doc_id"), "row"), "scored")
    long_enough = runs.where(F.col("n_words") >= least_words)
    segments = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = ranked(long_enough, long_enough.count() * percent // 100, segments)
    others = runs.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return chosen.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
