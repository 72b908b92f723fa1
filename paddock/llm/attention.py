"""A small causal self-attention language model over subword ids, in numpy.

The next id is predicted in two steps: its class, by the network, and the id within its class, by how
often the corpus has it. Classes hold about equal shares of the corpus, so frequent ids have classes
of their own.
"""

from __future__ import annotations

import numpy as np

START, END = 49406, 49407  # ids that stand before and after every document
STRIDE = 16                # ids that each window scores; it sees as many before them
WINDOW = 2 * STRIDE
_PAD = -1
_MASK = np.where(np.arange(WINDOW) > np.arange(STRIDE)[:, None] + STRIDE, -1e9, 0).astype("f4")


class Classes:
    """Input row, class and share within the class of every id, from the ids' counts."""

    def __init__(self, counts: np.ndarray, classes: int = 128, own_rows: int = 4096,
                 shared_rows: int = 1024):
        weight = counts + 1.0
        order = np.argsort(-weight, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.rows = np.where(rank < own_rows, rank, own_rows + rank % shared_rows).astype(np.int32)
        middle = np.cumsum(weight[order]) - weight[order] / 2
        own = np.empty(len(order), np.int64)
        own[order] = (middle / weight.sum() * classes).astype(np.int64)
        self.of = np.unique(own, return_inverse=True)[1].astype(np.int32)
        self.within = np.log(weight / np.bincount(self.of, weight)[self.of])
        self.classes, self.inputs = int(self.of.max()) + 1, own_rows + shared_rows


def fresh(classes: Classes, width: int = 16) -> dict[str, np.ndarray]:
    """Starting weights, the same every time."""
    draw = np.random.default_rng(0)
    shapes = {"embed": (classes.inputs + 1, width), "place": (WINDOW, width),
              **dict.fromkeys(("q", "k", "v", "o"), (width, width)), "up": (width, 2 * width),
              "down": (2 * width, width), "out": (width, classes.classes)}
    weights = {n: draw.normal(0, 0.3 if n == "embed" else s[0] ** -0.5, s).astype("f4")
               for n, s in shapes.items()}
    return weights | {"bias": np.zeros(classes.classes, "f4")}


def windows(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of input ids, the ids to predict, and each window's document.

    A document's first window starts with padding, and its last predictions are filled up with it.
    Every id, and the end, is predicted exactly once.
    """
    inputs, targets, owner = [], [], []
    for n, ids in enumerate(documents):
        blocks = -(-(len(ids) + 1) // STRIDE)
        padded = np.full((blocks + 1) * STRIDE, _PAD, np.int32)
        padded[STRIDE] = START
        padded[STRIDE + 1:STRIDE + 1 + len(ids)] = ids
        inputs.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        wanted = np.full(blocks * STRIDE, _PAD, np.int32)
        wanted[:len(ids)], wanted[len(ids)] = ids, END
        targets.append(wanted.reshape(blocks, STRIDE))
        owner.append(np.full(blocks, n))
    return np.concatenate(inputs), np.concatenate(targets), np.concatenate(owner)


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(x - x.max(axis=-1, keepdims=True), out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _bounded(x: np.ndarray, most: float = 60) -> np.ndarray:
    """Keep exponentials inside single precision, which is faster than subtracting each maximum."""
    return np.clip(x, -most, most, out=x)


def _masked(scores: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Attention scores with later inputs and padding out of sight; changes ``scores``."""
    scores += _MASK
    if (padded := (inputs[:, 0] == _PAD)).any():
        scores[padded] += np.where(inputs[padded] == _PAD, np.float32(-1e9), 0)[:, None]
    return scores


def gradients(w: dict, classes: Classes, inputs: np.ndarray, targets: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy of the classes."""
    width = w["q"].shape[0]
    scale = np.float32(width ** -0.5)
    flat = lambda x: x.reshape(-1, x.shape[-1])
    rows = np.where(inputs == _PAD, classes.inputs, classes.rows[inputs])
    x = w["embed"].take(rows, axis=0)
    x += w["place"]
    late = np.ascontiguousarray(x[:, STRIDE:])
    kv = flat(x) @ np.hstack([w["k"], w["v"]])
    k, v = (np.ascontiguousarray(part).reshape(x.shape) for part in np.hsplit(kv, 2))
    q = (flat(late) @ (w["q"] * scale)).reshape(late.shape)
    a = np.exp(_masked(_bounded(q @ k.transpose(0, 2, 1)), inputs))
    a /= a.sum(axis=-1, keepdims=True)
    seen = flat(a @ v)
    h = flat(late) + seen @ w["o"]
    up = np.maximum(h @ w["up"], 0)
    y = h + up @ w["down"]
    error = y @ w["out"]
    error += w["bias"]
    np.exp(_bounded(error), out=error)
    ids = targets.ravel()
    real = (ids != _PAD) / np.float32((ids != _PAD).sum())
    error *= (real / (error @ np.ones(classes.classes, "f4")))[:, None]
    error[np.arange(len(ids)), classes.of[ids]] -= real
    g = {"out": y.T @ error, "bias": np.ones(len(y), "f4") @ error}
    dy = error @ w["out"].T
    dup = dy @ w["down"].T
    dup *= up > 0
    dh = dy + dup @ w["up"].T
    g |= {"down": up.T @ dy, "up": h.T @ dup, "o": seen.T @ dh}
    dseen = (dh @ w["o"].T).reshape(late.shape)
    ds = dseen @ v.transpose(0, 2, 1)
    ds -= np.einsum("nij,nij->ni", ds, a)[..., None]
    ds *= a
    dq = flat(ds @ k) * scale
    dkv = np.hstack([flat(ds.transpose(0, 2, 1) @ q), flat(a.transpose(0, 2, 1) @ dseen)])
    g["q"] = flat(late).T @ dq
    g["k"], g["v"] = np.hsplit(flat(x).T @ dkv, 2)
    dx = (dkv @ np.vstack([w["k"].T, w["v"].T])).reshape(x.shape)
    dx[:, STRIDE:] += (dh + dq @ w["q"].T).reshape(late.shape)
    # Inputs with the same row stand together once sorted, and their gradients add up.
    order = np.argsort(rows, axis=None, kind="stable")
    own, starts = np.unique(rows.ravel()[order], return_index=True)
    g["embed"] = np.zeros_like(w["embed"])
    g["embed"][own] = np.add.reduceat(flat(dx)[order], starts)
    return g | {"place": dx.sum(0)}


def train(weights: dict, classes: Classes, documents: list[np.ndarray], moments: dict,
          rate: float = 0.01, batch: int = 256) -> None:
    """One pass of Adam over the documents' windows; changes ``weights`` and ``moments``."""
    inputs, targets, _ = windows(documents)
    order = np.random.default_rng(len(inputs)).permutation(len(inputs))
    for start in range(0, len(order), batch):
        own = order[start:start + batch]
        moments["steps"] = steps = moments.get("steps", 0) + 1
        step = np.float32(rate * (1 - 0.99 ** steps) ** 0.5 / (1 - 0.9 ** steps))
        for name, g in gradients(weights, classes, inputs[own], targets[own]).items():
            if name not in moments:
                moments[name] = np.zeros_like(g), np.zeros_like(g)
            mean, square = moments[name]
            mean += np.float32(0.1) * (g - mean)
            square += np.float32(0.01) * (g * g - square)
            weights[name] -= step * mean / (np.sqrt(square) + np.float32(1e-6))


class Scorer:
    """Scores documents with trained weights.

    Keys, values and queries depend on an input's row and its place alone, so those of all rows
    are worked out once. Large arrays are written to the same memory in every batch. Logits are in
    bits, because powers of two are faster to compute than those of e.
    """

    def __init__(self, weights: dict, classes: Classes, batch: int = 128):
        self.w, self.classes, self.batch = weights, classes, batch
        kind = weights["q"].dtype
        bits = kind.type(1 / np.log(2))
        scale = kind.type(weights["q"].shape[0] ** -0.5)
        # A value's last column is 1, which makes the attention's total one of its outputs.
        table = lambda x, last: np.hstack(
            [x @ weights["k"], x @ weights["v"], np.full((len(x), 1), last, kind)])
        ask = lambda x: np.hstack([x @ weights["q"] * scale, x])
        embed, place = weights["embed"], weights["place"]
        self.given = table(embed, 1), table(place, 0)
        self.asked = ask(embed), ask(place[STRIDE:])
        self.out = np.vstack([weights["out"], weights["bias"]]) * bits
        self.most = 60 * float(bits)
        self.steepest = np.linalg.norm(self.out, axis=0).max()
        self.scores = np.empty((batch, STRIDE, WINDOW), kind)
        self.logits = np.empty((batch * STRIDE, classes.classes), kind)
        self.ones = np.ones(max(classes.classes, len(self.out)), kind)

    def __call__(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each document's ids and its end."""
        inputs, targets, owner = windows(documents)
        rows = np.where(inputs == _PAD, self.classes.inputs, self.classes.rows[inputs])
        total = np.empty(len(inputs))
        for start in range(0, len(inputs), self.batch):
            part = slice(start, start + self.batch)
            total[part] = self._windows(inputs[part], rows[part], targets[part])
        return np.bincount(owner, total, len(documents))

    def _windows(self, inputs: np.ndarray, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        w, width = self.w, len(self.w["q"])
        asked = self.asked[0].take(rows[:, STRIDE:], axis=0)
        asked += self.asked[1]
        given = self.given[0].take(rows, axis=0)
        given += self.given[1]
        q, k = asked[..., :width], np.ascontiguousarray(given[..., :width].transpose(0, 2, 1))
        a = _masked(_bounded(np.matmul(q, k, out=self.scores[:len(rows)])), inputs)
        seen = np.exp(a, out=a) @ given[..., width:]
        seen = seen[..., :-1] / seen[..., -1:]
        h = asked[..., width:].reshape(-1, width)
        h += seen.reshape(-1, width) @ w["o"]
        up = h @ w["up"]
        y = np.ones((len(h), width + 1), h.dtype)
        np.add(h, np.maximum(up, 0, out=up) @ w["down"], out=y[:, :-1])
        logits = np.matmul(y, self.out, out=self.logits[:len(y)])
        # No logit exceeds the product of the two lengths, so most batches need no clipping.
        if np.sqrt((y * y @ self.ones[:width + 1]).max()) * self.steepest > self.most:
            _bounded(logits, self.most)
        ids = targets.ravel()
        chosen = logits[np.arange(len(ids)), self.classes.of[ids]]
        total = np.exp2(logits, out=logits) @ self.ones[:logits.shape[1]]
        scores = (chosen - np.log2(total)) * np.log(2) + self.classes.within[ids]
        return np.where(ids == _PAD, 0, scores).reshape(targets.shape).sum(axis=1)
