"""Text quality learnt from labelled documents.

*Word vectors* come from random indexing: every word has a fixed random vector of few ones
and minus ones, and the vector of a word is the sum of those of its neighbours over all
documents. Words that are used alike get similar vectors. Words share a table of fixed size
by their hash, so the table takes in every word of a corpus of any size.

*Documents* are described by the mean and the spread of their words' vectors; a repetitive
text has little spread. A network of two layers turns the description into a score, and one
temperature, fitted on labelled documents that the network has not seen, turns the score
into a probability that can be taken at its word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.text import WordHashes, in_portions, mix

#: Rows of the table of word vectors, and components of a vector.
ROWS, SIZE = 1 << 14, 32
#: Most labelled documents that the network and the temperature are fitted on.
MAX_LABELLED = 20_000
#: Words before and after a word that count as its neighbours.
_REACH = 2
#: Ones and minus ones in a word's random vector.
_MARKS = 2
#: Letters, figures and single marks.
_UNIT = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[!-/:-@\[-`{-~]")
_SUMS = [f"s{i}" for i in range(SIZE)]


def _random_places() -> tuple[np.ndarray, np.ndarray]:
    """Where the random vector of each table row has its marks, and their signs."""
    drawn = mix(np.arange(1, ROWS * _MARKS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(ROWS, _MARKS)
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def _table_rows(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """The table row of each word and mark of a text."""
    return (hashes.of(_UNIT.findall(text or b"")) % np.uint64(ROWS)).astype(np.int64)


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the random vectors next to every word of a task's texts."""
    places, signs = _random_places()
    hashes, total = WordHashes(), np.zeros(ROWS * SIZE)
    for batch in batches:
        for portion in in_portions(t.as_py() for t in batch.column("text").cast(pa.binary())):
            # Between two texts stand words without a vector.
            gap = np.full(_REACH, -1)
            words = np.concatenate([part for text in portion for part in (_table_rows(text, hashes), gap)])
            for step in range(1, _REACH + 1):
                for word, other in ((words[step:], words[:-step]), (words[:-step], words[step:])):
                    both = (word >= 0) & (other >= 0)
                    word, other = word[both] * SIZE, other[both]
                    for mark in range(_MARKS):
                        total += np.bincount(word + places[other, mark], signs[other, mark], ROWS * SIZE)
    table = total.reshape(ROWS, SIZE).astype(np.int64)
    used = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(column) for column in table[used].T]], ["row", *_SUMS])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, learnt from every ``text`` in ``docs``; each has length one."""
    schema = ", ".join(f"{name} bigint" for name in ["row", *_SUMS])
    sums = (docs.select("text").mapInArrow(_sum_neighbours, schema)
            .groupBy("row").agg(*[F.sum(name).alias(name) for name in _SUMS]).toPandas())
    table = np.zeros((ROWS, SIZE), np.float32)
    table[sums["row"].to_numpy(np.int64)] = sums[_SUMS].to_numpy(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def describe(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    hashes, found = WordHashes(), np.zeros((len(texts), 2 * SIZE), np.float32)
    for i, text in enumerate(texts):
        counts = np.bincount(_table_rows(text and text.encode(), hashes), minlength=1)
        rows = np.flatnonzero(counts)
        if len(rows):
            share = (counts[rows] / counts.sum()).astype(np.float32)
            own = vectors[rows]
            mean = share @ own
            found[i] = np.concatenate([mean, np.sqrt(np.maximum(share @ own ** 2 - mean ** 2, 0))])
    return found


@dataclass(frozen=True)
class Network:
    """Two layers on standardised descriptions, and the temperature of the result."""

    middle: np.ndarray
    width: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logit(self, found: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((found - self.middle) / self.width @ first + bias) @ second + last

    def probability(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(found) / self.temperature, -30, 30)))


def fit_network(found: np.ndarray, good: np.ndarray, hidden: int = 24, steps: int = 600, decay: float = 1e-3) -> Network:
    """Fit both layers to all rows at once with Adam, then the temperature on a fifth kept back."""
    kept_back = np.arange(len(good)) % 5 == 4
    x, y = found[~kept_back], good[~kept_back]
    middle, width = x.mean(axis=0), x.std(axis=0) + 1e-3
    scaled = (x - middle) / width
    random = np.random.default_rng(0)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    speed, size = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        inner = np.tanh(scaled @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - inner ** 2)
        slopes = [scaled.T @ back + decay * layers[0], back.sum(axis=0), inner.T @ error + decay * layers[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            speed[i] += 0.1 * (slope - speed[i])
            size[i] += 0.001 * (slope ** 2 - size[i])
            layers[i] = layers[i] - 0.01 * (speed[i] / (1 - 0.9 ** step)) / (np.sqrt(size[i] / (1 - 0.999 ** step)) + 1e-8)
    network = Network(middle, width, tuple(layers))
    return Network(middle, width, tuple(layers), _temperature(network.logit(found[kept_back]), good[kept_back]))


def _temperature(logits: np.ndarray, good: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest; 1 without labels."""
    if not len(good):
        return 1.0
    tried = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(good == 1, -logits, logits) / t).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and network; without a network every text has the same score."""

    vectors: np.ndarray
    network: Network | None
    share: float

    def score(self, texts: pd.Series) -> pd.Series:
        if self.network is None:
            return pd.Series(self.share, texts.index, dtype=float)
        return pd.Series(self.network.probability(describe(texts, self.vectors)), texts.index, dtype=float)


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all ``docs`` (``doc_id``, ``text``) and quality from ``labels``
    (``doc_id``, ``quality`` 0 or 1).

    The network is fitted on at most ``max_labelled`` labelled documents, those whose ids have
    the smallest hashes; their texts are described where they are read, and only descriptions
    come back. Rows without an id or label are left out. Where the labels name no document, or
    all say the same, every text gets the share of good ones as its score (one half if none)."""
    vectors = word_vectors(docs)
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    describing = F.pandas_udf(lambda texts: pd.Series(list(describe(texts, vectors))), "array<float>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.xxhash64("text").alias("turn"), "quality", describing("text").alias("found"))
            .toPandas().sort_values(["turn", "quality"]))
    good = rows["quality"].to_numpy(float)
    if len(set(good)) < 2:
        return QualityModel(vectors, None, float(good.mean()) if len(good) else 0.5)
    return QualityModel(vectors, fit_network(np.stack(rows["found"]).astype(float), good), float(good.mean()))


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """Probability from 0 to 1 that a text is a good one, from the whole text and nothing else.

    NULL and empty texts are described by zeros and get the score that the network gives those.
    The model that goes to the executors has the same size for every corpus."""
    return F.pandas_udf(model.score, "double")(text)
