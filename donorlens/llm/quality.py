"""Text quality by a factorisation machine.

A document is a sparse vector: its hashed words, statistics of its structure (kinds of
characters, lines, repetition) and numeric metadata. Besides a weight each feature has a short
vector, and the dot product of two such vectors is the weight of the pair. The sum over all
pairs equals half of (squared sum minus sum of squares), so a score takes time linear in the
number of features. The model is fitted in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from donorlens.llm.columns import arrow_column, raw_texts
from donorlens.llm.labels import labelled_sample
from donorlens.llm.words import words_of

BUCKETS = 4096
KINDS = ("A-Z", "a-z", "0-9", " \t", "\r\n", ".,;:", "!?", "|", "#$%&*+=~^_", "()[]{}<>/\\", "\"'`-")


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.uint8)  # the last kind: everything else
    for kind, chars in enumerate(KINDS):
        span = range(ord(chars[0]), ord(chars[2]) + 1) if len(chars) == 3 and chars[1] == "-" else map(ord, chars)
        table[list(span)] = kind
    return table


_KIND = _kind_table()


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics of a text's form: character kinds, word and line lengths, repetition."""
    n = max(1, len(text))
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=len(KINDS) + 1) / n
    lines = text.split(b"\n")
    return [
        *np.sqrt(kinds).tolist(),
        np.log1p(len(text)) / 5,
        np.log1p(len(words)) / 5,
        n / max(1, len(words)) / 10,
        len(set(words)) / max(1, len(words)),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)) / 5,
    ]


def buckets(words: list[bytes]) -> list[int]:
    """The distinct hash buckets of a text's words."""
    crc = zlib.crc32
    return list({crc(w) % BUCKETS for w in set(words)})


@dataclass
class FactorisationMachine:
    """Weights of BUCKETS hashed words followed by the numeric features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def numbers(self, values: np.ndarray) -> np.ndarray:
        return np.clip((np.nan_to_num(values) - self.mean) / self.scale, -4, 4)

    def score(self, words: list[int], values: list[float]) -> float:
        x = self.numbers(np.array(values))
        share = 1 / np.sqrt(max(1, len(words)))
        own = self.factors[words]
        numeric = self.factors[BUCKETS:] * x[:, None]
        total = own.sum(axis=0) * share + numeric.sum(axis=0)
        squares = (own**2).sum() * share**2 + (numeric**2).sum()
        raw = self.bias + self.weights[words].sum() * share + self.weights[BUCKETS:] @ x + (total @ total - squares) / 2
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def fit(words: list[list[int]], values: np.ndarray, labels: np.ndarray, weights: np.ndarray, rank: int = 6, epochs: int = 25) -> FactorisationMachine:
    """Weighted logistic loss minimised by Adam; deterministic."""
    rng = np.random.default_rng(3)
    mean, scale = values.mean(axis=0), values.std(axis=0) + 1e-3
    size = BUCKETS + values.shape[1]
    machine = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.02, (size, rank)), mean, scale)
    x = np.zeros((len(labels), size), np.float32)
    for row, own in enumerate(words):
        x[row, own] = 1 / np.sqrt(max(1, len(own)))
    x[:, BUCKETS:] = machine.numbers(values)
    weights = weights / weights.mean()
    parameters = [np.zeros(1), machine.weights, machine.factors]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            own, factors = x[rows], machine.factors
            total = own @ factors
            raw = parameters[0] + own @ machine.weights + (total**2 - own**2 @ factors**2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) * weights[rows] / len(rows)
            pull = own.T @ (error[:, None] * total) - factors * (own**2).T.dot(error)[:, None]
            gradients = [np.array([error.sum()]), own.T @ error + 1e-4 * machine.weights, pull + 1e-3 * factors]
            for p, g, (first, second) in zip(parameters, gradients, moments):
                first += 0.1 * (g - first)
                second += 0.01 * (g**2 - second)
                p -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    machine.bias = float(parameters[0][0])
    return machine


_FEATURES = pa.struct([("words", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])


def _features(text: bytes | None, metadata: list[float | None]) -> tuple[list[int], list[float]]:
    text = text or b""
    words = words_of(text)
    return buckets(words), [*structure(text, words), *(np.log1p(max(0.0, m or 0.0)) for m in metadata)]


def _rows(texts: pa.Array, metadata: tuple[pa.Array, ...]):
    extra = list(zip(*(m.cast(pa.float64()).to_pylist() for m in metadata))) or [()] * len(texts)
    for text, values in zip(raw_texts(texts), extra):
        yield _features(text, list(values))


@arrow_column(_FEATURES)
def features(texts: pa.Array, *metadata: pa.Array) -> list[dict]:
    return [{"words": words, "values": values} for words, values in _rows(texts, metadata)]


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), per_class: int = 2000):
    """A column function that scores texts from 0 to 1: how likely is label 1?

    `labels` has doc_id and label; at most `per_class` documents of each label are used.
    `metadata` names numeric columns of `docs`, passed to the function after the text; null
    counts as 0, as does a null text as empty. Without both labels the score is the share of
    label 1, or 0.5 without any.
    """
    sample = labelled_sample(docs.select("doc_id", "text", *metadata), labels, per_class)
    rows = sample.select(features("text", *metadata).alias("f"), "label", "weight").toPandas()
    classes = set(rows["label"])
    machine = None
    if len(classes) == 2:
        machine = fit(
            [f["words"] for f in rows["f"]], np.array([list(f["values"]) for f in rows["f"]]), rows["label"].to_numpy(float), rows["weight"].to_numpy()
        )
    prior = float(next(iter(classes))) if len(classes) == 1 else 0.5

    @arrow_column(pa.float64())
    def score(texts: pa.Array, *columns: pa.Array) -> list[float]:
        if machine is None:
            return [prior] * len(texts)
        return [machine.score(words, values) for words, values in _rows(texts, columns)]

    def column(text: Column | str, *columns: Column | str) -> Column:
        return score(text, *columns)

    return column
