"""Finding passages of benchmark items inside documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shingles import WIDTH, in_groups, shingles, word_hashes

# Window lengths in words; each item uses the longest that fits four times into it.
LENGTHS = [5, 7, 10, 14, 20]
_SPREAD = np.array([sum((n >> i & 1) << 8 * i for i in range(8)) for n in range(256)], np.uint64)
_LOW_BITS, _GATHER = np.uint64(0x0101010101010101), np.uint64(0x0102040810204080)


def _running(words: np.ndarray) -> np.ndarray:
    """Running totals of each hash bit over the words, eight bits' totals packed per integer.

    The totals wrap around, but the difference of two of them is exact for up to 255 words.
    """
    parts = _SPREAD[words.view(np.uint8).reshape(-1, 8)].T
    return np.concatenate([np.zeros((8, 1), np.uint64), np.cumsum(parts, axis=1)], axis=1)


def simhashes(running: np.ndarray, length: int) -> np.ndarray:
    """64-bit SimHash of every window of ``length`` words: the majority of each hash bit."""
    carry = np.uint64(127 - length // 2) * _LOW_BITS
    result = np.zeros(max(running.shape[1] - length, 0), np.uint64)
    for k, total in enumerate(running if len(result) else []):
        majority = (total[length:] - total[:-length] + carry) >> np.uint64(7) & _LOW_BITS
        result |= (majority * _GATHER >> np.uint64(56)) << np.uint64(8 * k)
    return result


class HammingIndex:
    """Fingerprints that can be found from others up to three bits apart.

    Three changed bits leave one of the four 16-bit blocks as it was, so looking up each block
    finds every fingerprint within that distance.
    """

    RADIUS = 3

    def __init__(self, prints: np.ndarray):
        self.prints, self.blocks = prints, []
        for shift in range(0, 64, 16):
            block = (prints >> np.uint64(shift) & np.uint64(0xFFFF)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            count = np.bincount(block, minlength=1 << 16)
            self.blocks.append((np.uint64(shift), order, count, np.cumsum(count) - count))

    def near(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a place in ``prints`` and one in the index, at most three bits apart."""
        found = set()
        for shift, order, count, first in self.blocks:
            block = (prints >> shift & np.uint64(0xFFFF)).astype(np.int64)
            at = np.flatnonzero(count[block])
            hits = count[block[at]]
            place = np.repeat(at, hits)
            nth = np.arange(len(place)) - np.repeat(np.cumsum(hits) - hits, hits)
            own = order[first[block[place]] + nth]
            close = np.bitwise_count(prints[place] ^ self.prints[own]) <= self.RADIUS
            found.update(zip(place[close].tolist(), own[close].tolist(), strict=True))
        return found


def _joined(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` word hashes."""
    runs = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for n in range(length if len(runs) else 0):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[n:n + len(runs)]
    return runs


class Benchmark:
    """Fingerprints and weighted shingles of benchmark items.

    Items of fewer than five words have no shingle; they are found word for word.
    """

    def __init__(self, items: list[tuple[int, str]]):
        words, ends = word_hashes([text for _, text in items])
        self.items = []
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.found: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
        for (item_id, _), start, end in zip(items, [0, *ends], ends):
            own = words[start:end]
            if 0 < len(own) < WIDTH:
                self.short[len(own)][int(_joined(own, len(own))[0])].append(item_id)
            elif len(own):
                self.items.append((item_id, len(own), Counter(self._shingles(own))))
                # An edit inside costs about five shingles and one at an end a single shingle, so
                # a passage that is still similar has fewer edits than windows: one stays whole.
                size = max(n for n in LENGTHS if n <= max(WIDTH, len(own) // 4))
                self._add(own, size)
        self.index = {size: (HammingIndex(np.array(prints, np.uint64)), places)
                      for size, (prints, places) in self.found.items()}
        del self.found
        self.short = {size: dict(items) for size, items in self.short.items()}
        # A shingle that many items share says less about any of them.
        self.weight = {s: 1 / n for s, n in Counter(
            s for _, _, own in self.items for s in own).items()}

    def _add(self, own: np.ndarray, size: int) -> None:
        prints, places = self.found[size]
        hashes = simhashes(_running(own), size)
        for start in sorted({*range(0, len(own) - size + 1, size), len(own) - size}):
            prints.append(hashes[start])
            places.append((len(self.items) - 1, start))

    @staticmethod
    def _shingles(words: np.ndarray) -> list[int]:
        return shingles(words, np.array([len(words)]))[0].tolist()

    def similarity(self, item: int, words: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's shingles and those of ``words``."""
        own, other = self.items[item][2], Counter(self._shingles(words))
        both = sum(self.weight[s] * min(n, other[s]) for s, n in own.items())
        either = sum(self.weight.get(s, 1) * max(own[s], other[s]) for s in own.keys() | other)
        return both / either

    def leaks(self, texts: list[str], least: float) -> list[list[tuple[int, int, float]]]:
        """For each text its leaked items: item_id, first word of the passage, similarity."""
        words, ends = word_hashes(texts)
        running, starts = _running(words), np.concatenate([[0], ends[:-1]])
        best: list[dict] = [{} for _ in texts]
        tried = set()
        for size, (index, places) in self.index.items():
            for at, own in index.near(simhashes(running, size)):
                item, offset = places[own]
                text = int(np.searchsorted(ends, at, "right"))
                start = max(at - offset, int(starts[text]))
                if at + size > ends[text] or (item, start) in tried:
                    continue
                tried.add((item, start))
                item_id, length, _ = self.items[item]
                alike = self.similarity(item, words[start:min(start + length, ends[text])])
                if alike >= least and alike > best[text].get(item_id, (0, 0))[1]:
                    best[text][item_id] = (start - int(starts[text]), alike)
        for size, items in self.short.items():
            runs = _joined(words, size)
            for at in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))).tolist():
                text = int(np.searchsorted(ends, at, "right"))
                if at + size <= ends[text]:
                    for item_id in items[int(runs[at])]:
                        best[text].setdefault(item_id, (at - int(starts[text]), 1.0))
        return [[(i, s, a) for i, (s, a) in sorted(found.items(), key=str)] for found in best]


def _blocks(benchmark: DataFrame, items: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``items``, so that what each task holds is bounded."""
    named = benchmark.select("item_id", "text").where("text is not null")
    count = max(1, -(-named.count() // items))
    for block in range(count):
        own = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        yield Benchmark([tuple(row) for row in own])


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.8,
               block_items: int = 20_000) -> DataFrame:
    """``doc_id, item_id, first_word, similarity`` for each benchmark item found in a document.

    A passage counts if its five-word shingles and the item's have a weighted Jaccard similarity of
    ``least`` or more; the best passage per item is returned. Items of fewer than five words count
    where they stand word for word. Null texts hold nothing, and items without a word are in none.
    """
    schema = "doc_id long, item_id long, first_word long, similarity double"

    def finder(items: Benchmark):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, rows, ids = (t.as_py() for t in batch["text"]), [], batch["doc_id"]
                found = (x for group in in_groups(texts, 200_000) for x in items.leaks(group, least))
                for doc_id, leaks in zip(ids.to_pylist(), found, strict=True):
                    rows += [(doc_id, *leak) for leak in leaks]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                kinds = [pa.int64()] * 3 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "item_id", "first_word", "similarity"])
        return find

    result = None
    for items in _blocks(benchmark, block_items):
        part = documents.select("doc_id", "text").mapInArrow(finder(items), schema)
        result = part if result is None else result.union(part)
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.8,
                  block_items: int = 20_000) -> DataFrame:
    """The rows of ``documents``, columns as they are, whose text holds no benchmark item."""
    def keeper(items: Benchmark):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = (t.as_py() for t in batch["text"])
                yield batch.filter(pa.array(
                    [not x for group in in_groups(texts, 200_000)
                     for x in items.leaks(group, least)], pa.bool_()))
        return keep

    for items in _blocks(benchmark, block_items):
        documents = documents.mapInArrow(keeper(items), documents.schema)
    return documents
