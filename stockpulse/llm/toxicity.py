"""Toxicity from two language models: one of toxic texts, one of ordinary texts.

Both are Kneser-Ney models of single words. The count of a word in a class is the
number of different words it follows there, so a passage copied a thousand times
counts like one. An absolute discount is taken off every count, and the mass it
frees goes to a distribution that both classes share; a word that is rare in the
labelled texts is therefore about equally likely in both and says little.

A text is judged by how much likelier its words are among toxic texts than among
ordinary ones: the differences of the log-likelihoods, which are negative for words
typical of ordinary texts, as far as they exceed a margin either way, over the square
root of the text's length. A logistic curve, fitted on labelled texts that the
models have not seen, turns this into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.text import in_portions
from stockpulse.session import run_dir

#: Most labels that are sent to where the texts are read; with more, the texts are shuffled.
MAX_SENT_LABELS = 5_000_000
#: Bytes of text whose words a task holds together.
PORTION_BYTES = 1 << 20
#: Taken off every count.
DISCOUNT = 3.0
#: Log-likelihood difference, either way, from which a word counts as evidence.
MARGIN = 1.5

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class ToxicityModel:
    """Words that are evidence for or against toxicity with their weights, and the logistic curve.

    The defaults, the model of an empty training set, find nothing toxic."""

    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    intercept: float = -3.0

    def evidence(self, text: str | None) -> float:
        words = _words(text)
        found = sum(self.weights[word] for word in words if word in self.weights)
        return found / len(words) ** 0.5 if words else 0.0

    def score(self, text: str | None) -> float:
        at = self.slope * self.evidence(text) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(at, -50, 50))))


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the word before them, empty for the first of a text, and whether the text is toxic.

    Texts are taken in portions, and each portion names a pair of a class once."""
    for batch in batches:
        classes = iter(batch.column("toxic").to_pylist())
        for portion in in_portions((text.as_py() for text in batch.column("text").cast(pa.binary())), PORTION_BYTES):
            found = [["", *_words(text.decode())] for text in portion]
            toxic = np.repeat([next(classes) for _ in found], list(map(len, found)))
            words = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
            at, names = words.indices.to_numpy().astype(np.int64), words.dictionary
            # The first name is the empty one, which stands before each text.
            follows = np.flatnonzero(at)
            pairs = np.unique((at[follows] * len(names) + at[follows - 1]) * 2 + toxic[follows])
            word, before = np.divmod(pairs // 2, len(names))
            yield pa.RecordBatch.from_pydict({
                "toxic": pairs % 2, "word": names.take(pa.array(word)), "before": names.take(pa.array(before))})


def _word_weights(texts: DataFrame) -> dict[str, float]:
    """Log-likelihood differences beyond the margin, less the margin."""
    # The words before only need telling apart, and a hash is shorter to move.
    pairs = (texts.select("text", "toxic").mapInArrow(_word_pairs, "toxic bigint, word string, before string")
             .select("toxic", "word", F.hash("before").alias("before")))
    counts = (pairs.distinct().groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    path = f"{run_dir(texts.sparkSession, 'words')}/table"
    counts.write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    def kept(kind: str) -> Column:
        return F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0))

    totals = counts.agg(*[total for kind in ("toxic", "ordinary") for total in (F.sum(kind), F.sum(kept(kind)))]).first()
    (toxic, toxic_kept), (ordinary, ordinary_kept) = totals[:2], totals[2:]
    if not toxic or not ordinary:
        return {}
    shared = (F.col("toxic") + F.col("ordinary")) / (toxic + ordinary)

    def chance(kind: str, total: int, total_kept: float) -> Column:
        return kept(kind) / total + (1 - total_kept / total) * shared

    difference = F.log(chance("toxic", toxic, toxic_kept) / chance("ordinary", ordinary, ordinary_kept))
    weight = F.signum(difference) * (F.abs(difference) - MARGIN)
    rows = counts.where(F.abs(difference) > MARGIN).select("word", weight.alias("weight")).toPandas()
    return dict(zip(rows["word"], rows["weight"]))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Logistic slope and intercept by Newton steps, held back a little from extremes, for the
    number of ``texts`` and of ``toxic`` ones among them at each level of ``evidence``."""
    at = np.column_stack([evidence, np.ones(len(evidence))])
    weights, pull = np.zeros(2), np.array([0.02, 0.001])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(at @ weights, -30, 30)))
        bend = (at * (texts * chance * (1 - chance))[:, None]).T @ at + np.diag(pull)
        weights += np.clip(np.linalg.solve(bend, at.T @ (toxic - texts * chance) - pull * weights), -3, 3)
    return max(float(weights[0]), 0.0), float(weights[1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit both models on all ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``
    0 or 1) names.

    Seven tenths of them, by a hash of the text, are for the models and the others for the
    curve, so copies of a text are on one side. The curve is fitted on the number of texts at
    each hundredth of evidence. Rows without an id, text or label are left out. Without texts
    of both classes every text has the same score, below one half.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("bigint").alias("toxic"))
    if known.limit(MAX_SENT_LABELS + 1).count() <= MAX_SENT_LABELS:
        known = F.broadcast(known)
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(known, "doc_id")
    for_models = F.pmod(F.xxhash64("text"), F.lit(10)) < 7
    model = ToxicityModel(_word_weights(known.where(for_models)))
    if not model.weights:
        return model
    levels = (known.where(~for_models).groupBy(F.round(_per_text(model, "evidence")("text"), 2).alias("evidence"))
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toPandas().sort_values("evidence"))
    if not 0 < levels["toxic"].sum() < levels["texts"].sum():
        return model
    return ToxicityModel(model.weights, *_fit_curve(*(levels[c].to_numpy(float) for c in ("evidence", "toxic", "texts"))))


def _per_text(model: ToxicityModel, method: str):
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([getattr(model, method)(text) for text in texts], dtype=float)
    return F.pandas_udf(apply, "double")


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Probability from 0 to 1 that a text is toxic.

    Reads the whole text and nothing else, so equal texts have equal scores. A NULL
    or empty text, or one without letters, has the score of a text without evidence.
    The model that goes to the executors holds only words that are evidence.
    """
    return _per_text(model, "score")(text)
