"""The language model's scores and gradients against a plain computation, one prediction at a time."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.llm import attention
from paddock.llm.attention import END, START, STRIDE


def class_score(w: dict, classes: attention.Classes, ids: list[int], place: int) -> float:
    """Natural log probability of the class of the id at ``place``, the last one being the end."""
    first = (place // STRIDE - 1) * STRIDE
    seen = range(max(0, first), place + 1)
    given = [START, *ids]
    x = np.array([w["embed"][classes.rows[given[n]]] + w["place"][n - first] for n in seen])
    attended = np.exp((x @ w["k"]) @ (x[-1] @ w["q"]) / np.sqrt(x.shape[1]))
    h = x[-1] + (attended / attended.sum()) @ (x @ w["v"]) @ w["o"]
    y = h + np.maximum(h @ w["up"], 0) @ w["down"]
    logits = y @ w["out"] + w["bias"]
    return logits[classes.of[[*ids, END][place]]] - np.log(np.exp(logits).sum())


@pytest.fixture(scope="module")
def model():
    draw = np.random.default_rng(5)
    texts = [draw.integers(0, 300, n).astype(np.int32) for n in (0, 1, 15, 16, 17, 70)]
    classes = attention.Classes(np.bincount([*np.concatenate(texts), END], minlength=END + 1), 8, 200, 50)
    return texts, classes, {n: v.astype(float) for n, v in attention.fresh(classes, 6).items()}


def test_scores_match_a_plain_computation(model):
    texts, classes, w = model
    expected = [sum(class_score(w, classes, list(ids), n) + classes.within[[*ids, END][n]]
                    for n in range(len(ids) + 1)) for ids in texts]
    assert attention.Scorer(w, classes, batch=3)(texts) == pytest.approx(expected, rel=1e-6)


def test_gradients_match_small_changes_of_the_loss(model):
    texts, classes, w = model
    loss = lambda: -np.mean([class_score(w, classes, list(ids), n)
                             for ids in texts for n in range(len(ids) + 1)])
    inputs, targets, _ = attention.windows(texts)
    found = attention.gradients(w, classes, inputs, targets)
    assert set(found) == set(w)
    for name, gradient in found.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = w[name][at], []
        for change in (1e-4, -1e-4):
            w[name][at] = kept + change
            losses.append(loss())
        w[name][at] = kept
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3), name
