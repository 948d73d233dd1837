"""A small recurrent network that judges windows of words, trained in numpy.

A word enters as its own vector, if it is a known one, and as the mean vector of its
groups of letters, which also describe words never seen before.  Gated recurrent units
read each window forwards and backwards; attention weighs their states, and the
weighted mean gives the window's score as log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Size of a word's own vector and of its letters' vector, and units in each direction.
WORD_SIZE = LETTERS_SIZE = 12
UNITS = 8
#: Letters in a group, and vectors that all groups share.
GRAM = 4
GRAMS = 1 << 15
LEARNING_RATE = 0.01
#: Pull of all weights towards zero, against learning chance words by heart.
DECAY = 3e-5


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of the letter groups of all words, one after the other, and where each word's begin."""
    text = "".join(f"\x02{w}\x03\x03" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) for w in words), dtype=np.int64, count=len(words))
    mixed = np.zeros(max(len(codes) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        mixed = (mixed * np.uint64(0x100000001B3)) ^ codes[i : len(mixed) + i]
    mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    begins = np.cumsum(lengths) - lengths
    inside = np.repeat(3 * np.arange(len(words)), lengths) + np.arange(lengths.sum())
    return (mixed[inside] % np.uint64(GRAMS)).astype(np.int64), begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


#: The directions in which a window is read.
WAYS = ("ahead", "back")


@dataclass
class Network:
    """Weights by name; ``words`` numbers the known words from 1 on, 0 stands for all others."""

    words: dict[str, int]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, words: list[str], seed: int = 0) -> Network:
        rng, size = np.random.default_rng(seed), WORD_SIZE + LETTERS_SIZE

        def some(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        weights = {
            "word": some(len(words) + 1, WORD_SIZE, scale=0.1), "gram": some(GRAMS, LETTERS_SIZE, scale=0.3),
            "attend": some(2 * UNITS, scale=0.1), "out": some(2 * UNITS, scale=0.3), "bias": np.zeros(1, np.float32),
        }
        for way in WAYS:
            weights[f"{way}.in"] = some(size, 3 * UNITS, scale=size**-0.5)
            weights[f"{way}.state"] = some(UNITS, 3 * UNITS, scale=UNITS**-0.5)
            weights[f"{way}.bias"] = np.zeros(3 * UNITS, np.float32)
        return cls({word: i + 1 for i, word in enumerate(words)}, weights)

    def inputs(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """The input vector of each word, and what :meth:`gradients` needs to know of it."""
        known = np.fromiter((self.words.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        grams, begins = letter_grams(words)
        counts = np.diff(np.append(begins, len(grams)))
        letters = np.add.reduceat(self.weights["gram"][grams], begins, axis=0) / counts[:, None].astype(np.float32)
        return np.hstack([self.weights["word"][known], letters]), (known, grams, counts)

    def gates(self, vectors: np.ndarray) -> list[np.ndarray]:
        """What each word adds to the gates of either direction; a column for each word."""
        w = self.weights
        return [np.ascontiguousarray((vectors @ w[f"{way}.in"] + w[f"{way}.bias"]).T) for way in WAYS]

    def score(self, gates: list[np.ndarray], windows: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log-odds of each window, a row of word numbers in ``gates``; -1 fills up short windows at their end.

        Arrays have a column for each window, so that every operation runs over long rows.
        """
        steps = np.ascontiguousarray(windows.T)
        used, full = steps >= 0, (steps >= 0).all(axis=1)
        heads = np.zeros((len(steps), 2, len(windows)), np.float32)  # for each state, how much it counts and what it says
        for side, way in enumerate(WAYS):
            recurrent = np.ascontiguousarray(self.weights[f"{way}.state"].T)
            head = np.stack([self.weights[name][side * UNITS : (side + 1) * UNITS] for name in ("attend", "out")])
            state = np.zeros((UNITS, len(windows)), np.float32)
            for t in range(len(steps)) if way == "ahead" else reversed(range(len(steps))):
                entering, before = gates[side].take(steps[t], axis=1, mode="wrap"), recurrent @ state
                opened = _sigmoid(entering[: 2 * UNITS] + before[: 2 * UNITS])
                keep, reset = opened[:UNITS], opened[UNITS:]
                fresh = np.tanh(entering[2 * UNITS :] + reset * before[2 * UNITS :])
                following = fresh + keep * (state - fresh)
                if not full[t]:  # filled places leave the state as it is
                    following = np.where(used[t], following, state)
                if trace is not None:
                    trace[way, t] = state, keep, reset, fresh, before[2 * UNITS :], following
                state = following
                heads[t] += head @ state
        attention = np.where(used, heads[:, 0], np.float32(-1e9))
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        if trace is not None:
            trace.update(attention=attention, said=heads[:, 1], used=used)
        return (attention * heads[:, 1]).sum(axis=0) + self.weights["bias"]

    def gradients(self, words: list[str], windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss over windows of numbers into ``words``, and its gradient for every weight."""
        w, trace = self.weights, {}
        vectors, (known, grams, counts) = self.inputs(words)
        odds = self.score(self.gates(vectors), windows, trace)
        loss = float(np.mean(np.logaddexp(0, odds) - labels * odds))
        d_odds = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        attention, said, used = trace["attention"], trace["said"], trace["used"]
        d_heads = np.stack([attention * (said - (attention * said).sum(axis=0)) * d_odds, attention * d_odds], axis=1)
        grads = {name: np.zeros_like(x) for name, x in w.items()}
        grads["bias"] = d_odds.sum(keepdims=True)
        d_vectors = np.zeros_like(vectors)
        for side, way in enumerate(WAYS):
            recurrent, own = w[f"{way}.state"], slice(side * UNITS, (side + 1) * UNITS)
            head, d_state = np.stack([w["attend"][own], w["out"][own]]), np.zeros((UNITS, len(windows)), np.float32)
            by_word = np.zeros((len(words), 3 * UNITS), np.float32)
            for t in reversed(range(len(used))) if way == "ahead" else range(len(used)):
                state, keep, reset, fresh, before, following = trace[way, t]
                d_head = d_heads[t] @ following.T
                grads["attend"][own] += d_head[0]
                grads["out"][own] += d_head[1]
                arriving = d_state + head.T @ d_heads[t]
                d_new = np.where(used[t], arriving, 0)
                d_fresh = d_new * (1 - keep) * (1 - fresh**2)
                d_keep, d_reset = d_new * (state - fresh) * keep * (1 - keep), d_fresh * before * reset * (1 - reset)
                d_before = np.vstack([d_keep, d_reset, d_fresh * reset])
                grads[f"{way}.state"] += state @ d_before.T
                d_state = np.where(used[t], d_new * keep, arriving) + recurrent @ d_before
                np.add.at(by_word, windows[used[t], t], np.vstack([d_keep, d_reset, d_fresh]).T[used[t]])
            grads[f"{way}.in"], grads[f"{way}.bias"] = vectors.T @ by_word, by_word.sum(axis=0)
            d_vectors += by_word @ w[f"{way}.in"].T
        np.add.at(grads["word"], known, d_vectors[:, :WORD_SIZE])
        np.add.at(grads["gram"], grams, np.repeat(d_vectors[:, WORD_SIZE:] / counts[:, None].astype(np.float32), counts, axis=0))
        return loss, grads


def train(network: Network, windows: list[list[str]], labels: np.ndarray, steps: int, batch: int = 256, seed: int = 0) -> None:
    """Fit the network to labelled windows of words, with Adam, in at least ``steps`` steps and whole passes."""
    rng, width = np.random.default_rng(seed), max(map(len, windows))
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in network.weights.items()}
    in_pass, step = -(-len(windows) // batch), 0
    steps = -(-steps // in_pass) * in_pass
    while step < steps:
        order = rng.permutation(len(windows))
        for part in np.split(order, range(batch, len(order), batch)):
            numbers: dict[str, int] = {}
            places = np.full((len(part), width), -1)
            for row, i in zip(places, part, strict=True):
                row[: len(windows[i])] = [numbers.setdefault(word, len(numbers)) for word in windows[i]]
            _, grads = network.gradients(list(numbers), places, labels[part])
            step += 1
            rate = LEARNING_RATE * (1 - step / (steps + 1))
            for name, grad in grads.items():
                first, second = moments[name]
                first += 0.1 * (grad - first)
                second += 0.001 * (grad**2 - second)
                network.weights[name] -= rate * (
                    (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8) + DECAY / LEARNING_RATE * network.weights[name]
                )
