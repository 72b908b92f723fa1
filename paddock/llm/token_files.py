"""Files of token ids that take about a byte and a half an id and open at any document.

A file renumbers ids by how often it uses them, so that the commonest take one byte; its head lists
the ids by rank. A document's record holds first its control bytes, each with the lengths of four
numbers, then the numbers' bytes one after another.
"""

from __future__ import annotations

import functools
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.tables import stored
from paddock.llm.tokens import BREAK, Known, Spellings, cut_at_spaces, joined, numbered, plain
from paddock.session import new_run_dir

# For each control byte, which of the 16 bytes of four little-endian numbers are kept.
KEPT = np.array([[byte <= (control >> 2 * number & 3) for number in range(4) for byte in range(4)]
                 for control in range(256)])

# Pieces that byte-level vocabularies encode on their own, in text that is ``plain``.
_LETTERS = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
_PIECE = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\\s\\x000-9{_LETTERS}]+"
                    "|\\s+(?![^\\s\\x00])|\\s+|\\x00")
# Only where a space follows other white space does a piece reach over it.
_WIDE_GAPS = ["  ", "\t ", "\n ", "\r "]


def coded(ranks: np.ndarray) -> bytes:
    """Numbers below 2**32 as control bytes and then one to four bytes each."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    sizes = (padded > 0xFF).astype("u1") + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    four = sizes.view("<u4")  # each a byte, of which two bits are used
    control = (four | four >> 6 | four >> 12 | four >> 18).astype("u1")
    return control.tobytes() + padded.view("u1")[KEPT.take(control, axis=0).ravel()].tobytes()


def decoded(record: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers of a record that ``coded`` made."""
    data = np.frombuffer(record, "u1")
    groups = -(-count // 4)
    numbers = np.zeros((groups, 16), "u1")
    numbers[KEPT[data[:groups]]] = data[groups:]
    return numbers.view("<u4").reshape(-1)[:count]


class ByteBpe:
    """Encodes texts to the same ids as the tokenizer of a byte-level vocabulary file.

    Such a tokenizer encodes each piece of a text on its own, and a space starts a new piece. So texts
    are encoded many at a time and each distinct word, with the space before it, once.
    """

    def __init__(self, path: str, cached: int = 600_000):
        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.pieces = Known(self._piece, cached)

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            return self.encode(piece).tobytes()
        # The vocabulary writes visible ASCII as it is and a space as this letter.
        ids = [token.id for token in self.model.tokenize(piece.replace(" ", "\u0120"))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        simple = [plain(text) for text in texts]
        narrow = [text if own and not any(gap in text for gap in _WIDE_GAPS) else None
                  for text, own in zip(texts, simple, strict=True)]
        numbers, words = numbered(cut_at_spaces([text or "" for text in narrow]))
        # A text's first word has no space before it, so the first words are listed on their own.
        first = [(text or "").partition(" ")[0] for text in narrow]
        known = Spellings(self.pieces.ids(_PIECE.findall(
            BREAK.join([*first, " " + joined(words, BREAK + " ")]))))

        def ids(n: int) -> np.ndarray:
            if narrow[n] is not None:
                own = numbers[n] + len(texts)
                own[0] = n
                return known.of(own)
            return self.pieces.ids(_PIECE.findall(texts[n])) if simple[n] else self.encode(texts[n])

        return [ids(n) for n in range(len(texts))]


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per vocabulary file and Python worker."""
    return ByteBpe(path)


def file_of(documents: list[np.ndarray]) -> tuple[bytes, list[bytes]]:
    """A file's head, which lists its ids by how often they occur, and a record per document."""
    uses = np.bincount(np.concatenate(documents))
    by_rank = np.argsort(-uses, kind="stable")[:np.count_nonzero(uses)].astype("<u4")
    rank = np.zeros(len(uses), "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    head = struct.pack("<I", len(by_rank)) + by_rank.tobytes()
    return head, [coded(rank[ids]) for ids in documents]


def write_token_files(documents: DataFrame, vocabulary: str, end_id: int,
                      file_ids: int = 1 << 23) -> DataFrame:
    """Encode ``documents(doc_id, text)``, write the files and return their index.

    The index has a row per document: ``doc_id, start, n_tokens, file, offset, length``. Files
    follow each other in ascending ``doc_id`` order (null first; rows that repeat an id in any
    order), and ``start`` counts the ids of all documents before. Every document ends with
    ``end_id``; null text counts as empty. ``vocabulary`` is the path of a byte-level BPE file
    present on every executor. Files go to the shared folder; each is closed once it holds
    ``file_ids`` ids. What a lost task had written is never indexed.
    """
    folder, end = new_run_dir(documents.sparkSession, "token-files"), np.array([end_id], "<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = byte_bpe(vocabulary)
        for batch in (b.slice(at, 4000) for b in batches for at in range(0, b.num_rows, 4000)):
            texts = [text or "" for text in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(texts)):
                yield doc_id, np.concatenate([ids, end])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        part, before, rows = TaskContext.get().partitionId(), 0, encoded(batches)
        while some := list(_enough(rows, file_ids)):
            doc_ids, ids = zip(*some)
            head, records = file_of(ids)
            name = uuid.uuid4().hex
            with store.open_output_stream(f"{base}/{name}", compression=None) as file:
                file.write(head)
                for record in records:
                    file.write(record)
            sizes, lengths = ([*map(len, x)] for x in (ids, records))
            starts = np.cumsum([before, *sizes])
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()), "part": np.full(len(ids), part, "i8"),
                "before": starts[:-1], "n_tokens": pa.array(sizes, pa.int64()),
                "file": pa.array([f"{folder}/{name}"] * len(ids)),
                "offset": np.cumsum([len(head), *lengths])[:-1],
                "length": pa.array(lengths, pa.int64())})
            before = int(starts[-1])

    ordered = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.monotonically_increasing_id().alias("row")  # parts rows that share an id
    ).repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    index = stored(ordered.mapInArrow(write, "doc_id long, part long, before long, n_tokens long, "
                                      "file string, offset long, length long"), "token-index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first"))  # a row per task
    return index.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "file", "offset",
        "length")


def _enough(rows: Iterator[tuple[int | None, np.ndarray]], ids: int) -> Iterator[tuple]:
    """The next rows, up to the one with which they hold ``ids`` ids."""
    for row in rows:
        yield row
        ids -= len(row[1])
        if ids <= 0:
            return


def read_token_files(index: DataFrame) -> DataFrame:
    """``doc_id, start, tokens`` of the documents that the rows of ``index`` name.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. Each file is read once, in
    order; records between the selected ones are skipped.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, own in groupby(rows, lambda row: row["file"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None, buffer_size=1 << 22) as file:
                by_rank = np.frombuffer(file.read(4 * struct.unpack("<I", file.read(4))[0]), "<u4")
                at = 4 + by_rank.nbytes
                for row in own:
                    file.read(row["offset"] - at)
                    record, at = file.read(row["length"]), row["offset"] + row["length"]
                    yield {"doc_id": row["doc_id"], "start": row["start"],
                           "tokens": by_rank[decoded(record, row["n_tokens"])].tobytes()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = documents(batches)
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary())])
    return (index.repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "doc_id long, start long, tokens binary"))
