"""A character tagger: bidirectional LSTM with a conditional random field, in numpy.

The LSTM reads a window of characters in both directions and rates every tag for every
character; the random field adds how well tags follow each other. Training maximises the
likelihood of the labelled tags by Adam. All windows have the same length.
"""

from __future__ import annotations

from functools import partial

import numpy as np

CHARS = 97  # printable ASCII, line ends and blanks, anything else


def coded(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points < 32, 96, 0))


def _draw(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.normal(0, 0.3, shape)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(inputs: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list]:
    """States for inputs of (windows, steps, 4 * size); also what the way back needs."""
    windows, steps, width = inputs.shape
    size = width // 4
    state, cell = np.zeros((windows, size)), np.zeros((windows, size))
    states, tape = np.empty((windows, steps, size)), []
    for t in range(steps):
        raw = inputs[:, t] + state @ again
        gates, new = _sigmoid(raw[:, : 3 * size]), np.tanh(raw[:, 3 * size :])
        enter, keep, leave = np.split(gates, 3, axis=1)
        old_state, old_cell = state, cell
        cell = keep * cell + enter * new
        shown = np.tanh(cell)
        state = leave * shown
        states[:, t] = state
        tape.append((old_state, old_cell, enter, keep, leave, new, shown))
    return states, tape


def _lstm_back(pull: np.ndarray, again: np.ndarray, tape: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights."""
    inputs, own = np.empty((*pull.shape[:2], again.shape[1])), np.zeros_like(again)
    state, cell = np.zeros_like(pull[:, 0]), np.zeros_like(pull[:, 0])
    for t in reversed(range(pull.shape[1])):
        old_state, old_cell, enter, keep, leave, new, shown = tape[t]
        state = state + pull[:, t]
        cell = cell + state * leave * (1 - shown**2)
        raw = np.concatenate(
            [cell * new * enter * (1 - enter), cell * old_cell * keep * (1 - keep), state * shown * leave * (1 - leave), cell * enter * (1 - new**2)], axis=1
        )
        inputs[:, t] = raw
        own += old_state.T @ raw
        state, cell = raw @ again.T, cell * keep
    return inputs, own


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags: 0 is outside; for kind k, 2k + 1 begins and 2k + 2 continues a span."""

    def __init__(self, kinds: int, size: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.tags = tags = 2 * kinds + 1
        draw = partial(_draw, rng)
        self.weights = {
            "ahead": draw(CHARS, 4 * size), "ahead_again": draw(size, 4 * size),
            "back": draw(CHARS, 4 * size), "back_again": draw(size, 4 * size),
            "out": draw(2 * size, tags), "bias": np.zeros(tags), "follow": np.zeros((tags, tags)),
        }
        self.banned = np.zeros((tags, tags))
        for inside in range(2, tags, 2):
            self.banned[:, inside] = -1e4
            self.banned[[inside - 1, inside], inside] = 0

    def _rate(self, chars: np.ndarray):
        w = self.weights
        ahead, tape = _lstm(w["ahead"][chars], w["ahead_again"])
        back, tape_back = _lstm(w["back"][chars[:, ::-1]], w["back_again"])
        both = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return both @ w["out"] + w["bias"], both, tape, tape_back

    def _sums(self, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log sums over all taggings before and after each character, and over all."""
        follow = self.weights["follow"] + self.banned
        before, after = np.empty_like(rates), np.zeros_like(rates)
        before[:, 0] = rates[:, 0]
        for t in range(1, rates.shape[1]):
            before[:, t] = rates[:, t] + _total(before[:, t - 1, :, None] + follow, 1)
        for t in reversed(range(rates.shape[1] - 1)):
            after[:, t] = _total(follow + (rates[:, t + 1] + after[:, t + 1])[:, None, :], 2)
        return before, after, _total(before[:, -1], 1)

    def likely(self, chars: np.ndarray) -> np.ndarray:
        """Probability of each tag of each character."""
        before, after, total = self._sums(self._rate(chars)[0])
        return np.exp(before + after - total[:, None, None])

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the labelled windows."""
        w, n = self.weights, len(chars)
        rates, both, tape, tape_back = self._rate(chars)
        before, after, total = self._sums(rates)
        error = np.exp(before + after - total[:, None, None])
        np.put_along_axis(error, tags[:, :, None], np.take_along_axis(error, tags[:, :, None], 2) - 1, 2)
        follow = np.zeros_like(w["follow"])
        for t in range(1, chars.shape[1]):
            pair = before[:, t - 1, :, None] + w["follow"] + self.banned + (rates[:, t] + after[:, t])[:, None, :] - total[:, None, None]
            follow += np.exp(pair).sum(axis=0)
        np.add.at(follow, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
        pull = error @ w["out"].T
        size = pull.shape[2] // 2
        ahead, ahead_again = _lstm_back(pull[:, :, :size], w["ahead_again"], tape)
        back, back_again = _lstm_back(pull[:, ::-1, size:], w["back_again"], tape_back)
        found = {"ahead": np.zeros_like(w["ahead"]), "back": np.zeros_like(w["back"])}
        np.add.at(found["ahead"], chars, ahead)
        np.add.at(found["back"], chars[:, ::-1], back)
        found |= {
            "ahead_again": ahead_again, "back_again": back_again, "follow": follow,
            "out": np.einsum("nts,ntk->sk", both, error), "bias": error.sum(axis=(0, 1)),
        }
        return {name: value / n for name, value in found.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 64) -> Tagger:
        rng = np.random.default_rng(1)
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(chars), batch)
            for name, gradient in self.gradients(chars[rows], tags[rows]).items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                self.weights[name] -= 0.03 * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return self
