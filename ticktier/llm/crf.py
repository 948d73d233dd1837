"""A linear-chain conditional random field with two labels, fitted by gradient ascent."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

Features = Iterable[str]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class ChainModel:
    """Scores of each feature for labels 0 and 1, and of each label after each other."""

    weights: dict[str, tuple[float, float]]
    steps: np.ndarray

    def decode(self, chain: Sequence[Features]) -> list[int]:
        """The most probable labels of a chain (Viterbi); features that training never met count nothing."""
        if not chain:
            return []
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        best0 = best1 = 0.0
        back = []
        for i, features in enumerate(chain):
            known = [w for f in features if (w := self.weights.get(f))]
            here0, here1 = sum(w[0] for w in known), sum(w[1] for w in known)
            if i:
                back.append((int(best1 + to0 > best0 + stay0), int(best1 + stay1 > best0 + to1)))
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
            best0, best1 = best0 + here0, best1 + here1
        labels = [int(best1 > best0)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit(chains: Sequence[Sequence[Features]], labels: Sequence[Sequence[int]],
        turns: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Maximise the conditional likelihood of ``labels``, chain by chain, with adaptive steps."""
    names = sorted({f for chain in chains for features in chain for f in features})
    index = {f: i for i, f in enumerate(names)}
    w, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    w_sum, steps_sum = np.full_like(w, 1e-6), np.full_like(steps, 1e-6)
    data = [
        ([np.array([index[f] for f in sorted(features)], dtype=int) for features in chain], np.array(y))
        for chain, y in zip(chains, labels, strict=True) if len(chain)
    ]
    order = np.random.default_rng(0)
    for _ in range(turns):
        for i in order.permutation(len(data)):
            chain, y = data[i]
            scores = np.array([w[f].sum(axis=0) for f in chain])
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[0] = scores[0]
            for t in range(1, len(y)):
                forward[t] = scores[t] + _log_sum(forward[t - 1][:, None] + steps, 0)
            for t in range(len(y) - 2, -1, -1):
                backward[t] = _log_sum(steps + scores[t + 1] + backward[t + 1], 1)
            total = _log_sum(forward[-1], 0)
            missing = np.eye(2)[y] - np.exp(forward + backward - total)
            gradient = np.zeros_like(w)
            for f, m in zip(chain, missing, strict=True):
                gradient[f] += m
            gradient -= decay * w
            step_gradient = -decay * steps
            for t in range(1, len(y)):
                step_gradient[y[t - 1], y[t]] += 1
                step_gradient -= np.exp(forward[t - 1][:, None] + steps + scores[t] + backward[t] - total)
            w_sum += gradient**2
            steps_sum += step_gradient**2
            w += rate * gradient / np.sqrt(w_sum)
            steps += rate * step_gradient / np.sqrt(steps_sum)
    return ChainModel({f: (float(a), float(b)) for f, (a, b) in zip(names, w, strict=True)}, steps)
