"""Word hashes and word shingles of many texts at once, as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

WIDTH = 5  # words in a shingle
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_groups(texts: Iterable[str | None], characters: int) -> Iterator[list[str]]:
    """Runs of whole texts of about ``characters`` together, so that arrays stay small."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words in order, and where each text's words end.

    Words are what stands between white space. Hashes agree on every machine.
    """
    words: list[str] = []
    ends = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        words += text.lower().split()
        ends[i] = len(words)
    if not words:
        return np.empty(0, np.uint64), ends
    return pd.util.hash_array(np.array(words, object), categorize=True), ends


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of WIDTH words; a shorter text is one run of its own."""
    starts = np.concatenate([[0], ends[:-1]])
    counts = np.where(ends > starts, np.maximum(ends - starts - WIDTH + 1, 1), 0)
    owner = np.repeat(np.arange(len(ends)), counts)
    first = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    first += np.arange(len(owner))
    value = np.zeros(len(owner), np.uint64)
    for k in range(WIDTH):
        at = first + k
        inside = at < ends[owner]
        value = value * _FACTOR + np.where(inside, words[np.minimum(at, len(words) - 1)], 0
                                           ).astype(np.uint64)
    return mix(value), owner


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text: hash, text number and how often the text has it."""
    value, owner = shingles(*word_hashes(texts))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return value[at], owner[at], np.diff(np.append(at, len(value)))


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' shingles: shared over joint occurrences."""
    value, _, count = weighted_shingles([a, b])
    total = count.sum()
    if not total:
        return 1.0
    order = np.argsort(value, kind="stable")
    value, count = value[order], count[order]
    pairs = np.flatnonzero(value[1:] == value[:-1])
    shared = np.minimum(count[pairs], count[pairs + 1]).sum()
    return float(shared / (total - shared))


def similarities(left: list[str], right: list[str], columns: int = 4096) -> np.ndarray:
    """``similarity`` of every text of ``left`` with every one of ``right``, all at once.

    The nth occurrence of a shingle is an element of its own, so what two texts share is a product
    of two 0/1 tables. Their columns are the elements that several texts have, some at a time.
    """
    value, owner, count = weighted_shingles(left + right)
    row = np.repeat(np.arange(len(value)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    owner = owner[row]
    size = np.bincount(owner, minlength=len(left) + len(right))
    _, element, texts = np.unique(mix(value[row] + nth.astype(np.uint64) * _FACTOR),
                                  return_inverse=True, return_counts=True)
    common = texts[element] > 1
    column, owner = (np.cumsum(texts > 1) - 1)[element[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(left), len(right)))
    for first in range(0, int((texts > 1).sum()), columns):
        own = slice(*np.searchsorted(column, [first, first + columns]))
        table = np.zeros((len(size), columns), np.float32)
        table[owner[own], column[own] - first] = 1
        shared += table[:len(left)] @ table[len(left):].T
    total = size[:len(left), None] + size[len(left):]
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 1.0)
