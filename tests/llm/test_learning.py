"""Clusters against a plain version, and the quality classifier on held-out texts. All rows are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import clusters, quality_classifier


def plain_clusters(rows, size, count, rounds):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:count]]
    vectors = np.array([v for _, v in kept])
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - np.array(centroids)[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        if step < rounds:
            for c in range(len(centroids)):
                own = vectors[nearest == c]
                if len(own):
                    centroids[c] = [int(x) // len(own) for x in own.sum(0)]
    least = distances.min(1)
    return sorted((i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centroids[c])
                  for (i, _), c, d in zip(kept, nearest, least))


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id bigint, embedding array<float>, cluster int")


def test_clusters_equal_a_plain_version(spark):
    random = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in random.normal(i % 5, 1, 3)]) for i in range(120)]
    rows += [(200, None), (201, [1.0, 2.0]), (202, [1.0, None, 2.0]), (203, [1.0, math.nan, 0.0]),
             (204, [math.inf, 0.0, 0.0]), *[(205 + i, [0.5, 0.5, 0.5]) for i in range(20)]]
    found = clusters.cluster_vectors(vector_table(spark, rows), size=3, clusters=4, rounds=3).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, 3, 4, 3)


def test_few_repeated_no_and_huge_vectors(spark):
    two = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e30, 0.0])]
    found = clusters.cluster_vectors(vector_table(spark, two), size=2, clusters=3, rounds=1).collect()
    assert [tuple(r)[:5] for r in found] == [(1, 0, 0, 0, 0)] * 2
    assert clusters.cluster_vectors(vector_table(spark, []), size=2, rounds=1).collect() == []


@pytest.fixture(scope="module")
def texts():
    """Good texts mix many words; bad ones are full of marks or say one word over and over."""
    random = np.random.default_rng(3)
    words = [a + b for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "se", "ti", "vo", "zu", "")]

    def text(i):
        some = random.choice(words, random.integers(20, 60))
        return " ".join(some) if i % 3 else " ".join(w + "$#" for w in some) if i % 2 else " ".join([some[0]] * 40)
    return [(i, text(i), int(i % 3 > 0)) for i in range(600)]


def test_quality_is_learnt_for_texts_never_seen(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in texts] + [(None, "a", "x"), (900, None, "x"), (901, "", "x")],
                                 "doc_id bigint, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i < 400] + [(5, None), (None, 1), (999, 1)],
                                   "doc_id bigint, quality int")
    model = quality_classifier.train_quality(docs, labels)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", quality_classifier.quality_score(model).alias("score")).collect()}
    right = [(scored[i] >= 0.7) == bool(q) for i, _, q in texts if i >= 400]
    assert np.mean(right) > 0.95
    assert scored[900] == scored[901] and all(0 <= s <= 1 for s in scored.values())


def test_word_vectors_are_sums_over_neighbours(spark):
    docs = spark.createDataFrame([("a b c a",), ("b",), (None,)], "text string")
    places, signs = quality_classifier._random_places()
    rows = quality_classifier._table_rows(b"a b c a", quality_classifier.WordHashes())
    total = np.zeros((quality_classifier.ROWS, quality_classifier.SIZE))
    for i, row in enumerate(rows):
        for j in (i - 2, i - 1, i + 1, i + 2):
            if 0 <= j < len(rows):
                np.add.at(total[row], places[rows[j]], signs[rows[j]])
    lengths = np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)
    assert np.allclose(quality_classifier.word_vectors(docs), total / lengths, atol=1e-6)


def test_without_labels_of_both_kinds_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string")
    for rows, score in (([(1, 1), (2, 1)], 1.0), ([], 0.5)):
        labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
        model = quality_classifier.train_quality(docs, labels)
        assert {r[0] for r in docs.select(quality_classifier.quality_score(model)).collect()} == {score}
    empty = docs.where(F.lit(False))
    assert empty.select(quality_classifier.quality_score(quality_classifier.train_quality(empty, labels))).collect() == []
