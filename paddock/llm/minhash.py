"""BagMinHash signatures: weighted MinHash from hierarchical Poisson processes."""

from __future__ import annotations

import numpy as np

from paddock.llm.shingles import mix, weighted_shingles

_STEP = np.uint64(0xD1342543DE82EF95)
_TAG = np.uint64(0xFFFF)


def signatures(texts: list[str], size: int) -> np.ndarray:
    """One row of ``size`` 16-bit registers per text; equal shares estimate weighted Jaccard.

    A shingle that occurs w times is the weight range (0, w], cut into levels (0, 1], (1, 2],
    (2, 4], (4, 8] and so on. Each level is one Poisson process whose rate is the level's width,
    so high counts cost a logarithmic number of processes. Its points have a time, a register
    and a height in the level; those above w are skipped. Each register keeps its earliest point.
    Processes run only until they are later than every register of their text.
    Texts without words keep empty registers.
    """
    value, owner, count = weighted_shingles(texts)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(value)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(low, 1.0)
    share = np.minimum((count[row] - low) / rate, 1.0)  # of the level that lies below w
    seed, owner = mix(value[row] + level.astype(np.uint64) * _STEP), owner[row]

    registers = np.full(len(texts) * size, np.inf).view(np.uint64)
    time = np.zeros(len(seed))
    while len(seed):
        seed = seed + _STEP
        point = mix(seed)
        time = time - np.log1p((point >> np.uint64(11)) * -(2.0 ** -53)) / rate
        where = mix(point ^ _STEP)
        # The low bits of the time name the point, so that signatures do not depend on how a
        # processor rounds logarithms.
        stamp = (time.view(np.uint64) & ~_TAG) | (where & _TAG)
        register = owner * size + ((where >> np.uint64(40)) * np.uint64(size)
                                   >> np.uint64(24)).astype(np.int64)
        whole = share == 1.0
        if whole.all():
            np.minimum.at(registers, register, stamp)
        else:
            height = (mix(where) >> np.uint64(11)) * 2.0 ** -53
            kept = whole | (height < share)
            np.minimum.at(registers, register[kept], stamp[kept])
        latest = registers.reshape(len(texts), size).max(axis=1).view(np.float64)
        on = time < latest[owner]
        seed, owner, rate, share, time = (x[on] for x in (seed, owner, rate, share, time))
    return (registers & _TAG).astype(np.uint16).reshape(len(texts), size)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers, different between bands."""
    bands = registers.shape[1] // rows
    parts = registers[:, :bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys * _STEP + parts[:, :, k])
    return keys
