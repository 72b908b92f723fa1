"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.llm.tokens import WordBpe

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, tokens binary"


class OpenBins:
    """Bins by remaining capacity, under a segment tree that counts them.

    ``place`` finds the tightest bin that still takes an item by walking up from the leaf of the
    item's size and down again: logarithmic in the capacity, whatever the number of bins.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _count(self, room: int, change: int) -> None:
        i = room + self.leaves
        while i:
            self.tree[i] += change
            i >>= 1

    def _tightest(self, size: int) -> int | None:
        tree, i = self.tree, size + self.leaves
        if not tree[i]:
            while i > 1 and (i & 1 or not tree[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if tree[2 * i] else 2 * i + 1
        return i - self.leaves

    def place(self, size: int) -> tuple[int, int]:
        """The bin that takes an item of ``size``, and the item's offset in it."""
        room = self._tightest(size)
        if room is None:
            number, room = self.opened, self.capacity
            self.opened += 1
        else:
            number = self.bins[room].pop()
            self._count(room, -1)
        if left := room - size:
            self.bins[left].append(number)
            self._count(left, 1)
        return number, self.capacity - room


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut at ``capacity`` where they are longer.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers and ``start`` counts the
    document's ids before the piece. Null text counts as empty and gives the end id alone.
    ``vocabulary`` is the path of a word-level BPE file present on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers outlive their tasks; an encoder of the task's own is freed with it.
        encoder = WordBpe(vocabulary)
        # Long texts make large batches, so their ids are handed over in parts.
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            ids, pieces, starts, tokens = [], [], [], []
            encoded = encoder.encode_all([text or "" for text in batch["text"].to_pylist()])
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                data = own.tobytes() + end
                for n, at in enumerate(range(0, len(data), 4 * capacity)):
                    ids.append(doc_id)
                    pieces.append(n)
                    starts.append(at // 4)
                    tokens.append(data[at:at + 4 * capacity])
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(t) // 4 for t in tokens], pa.int64()),
                "tokens": pa.array(tokens, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack(pieces: DataFrame, items: int, capacity: int = 2048,
         block_items: int = 25_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Best-fit decreasing: the longest rows are placed first, each into the fullest sequence that
    still takes it. Rows are dealt evenly over blocks of about ``block_items`` that are packed on
    their own, so memory stays bounded; with that many rows a block wastes no more than a few
    sequences. ``items`` is the expected number of rows. All columns but the two added ones pass
    through, so narrow the rows first where their other columns are wide.
    """
    names = [c for c in ("doc_id", "piece") if c in pieces.columns]
    dealt = (pieces.drop("sequence_id", "offset")
             .repartition(max(1, -(-items // block_items)), *names)
             .sortWithinPartitions(F.desc("length"), *names))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            spots = [bins.place(size) for size in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in spots], pa.int64()),
                 pa.array([o for _, o in spots], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return dealt.mapInArrow(place, StructType([*dealt.schema.fields, *added]))
