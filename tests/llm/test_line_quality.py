"""Line labels against all labellings, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from sensorframe.llm import line_quality


def test_probabilities_equal_those_over_all_labellings():
    rng = np.random.default_rng(5)
    counts = np.array([3, 1, 5, 2])
    evidence, agreement = rng.normal(size=counts.sum()), 0.7
    good, same = line_quality.marginals(evidence, counts, agreement)
    start = 0
    for n in counts:
        own = evidence[start : start + n]
        labellings = np.array(list(product((0, 1), repeat=n)))
        agree = labellings[:, 1:] == labellings[:, :-1]
        weight = np.exp(labellings @ own + agreement * agree.sum(axis=1))
        weight /= weight.sum()
        assert np.allclose(good[start : start + n], weight @ labellings)
        assert np.allclose(same[start + 1 : start + n], weight @ agree)
        start += n


def made_text(rng, good):
    """Sentences, or for a bad text mostly one word over and over."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(40)]
    lines = []
    for _ in range(rng.randint(1, 8)):
        if good or rng.random() < 0.2:
            lines.append(" ".join(rng.choices(words, k=12)).capitalize() + ".")
        else:
            lines.append(" ".join([rng.choice(words)] * 12))
    return "\n".join(lines)


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.7) for _ in range(400)]
    rows = [(i, made_text(rng, k), "x") for i, k in enumerate(labels)]
    rows += [(400, None, "x"), (401, "", "x"), (402, "word " * 100_000, "x"), (403, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame([(i, k) for i, k in enumerate(labels) if i % 2] + [(401, None)], "doc_id long, quality int")
    model = line_quality.fit_on_sample(docs, known)
    found = {r["doc_id"]: r["score"] for r in line_quality.with_quality(docs, model, keep=["doc_id"]).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == k for i, k in enumerate(labels) if i % 2 == 0]) > 0.95
    assert found[400] == found[401] and found[403] == found[0]
    assert line_quality.with_quality(docs.limit(0), model).count() == 0


def test_without_labels_of_both_classes():
    assert line_quality.fit([], []).score(["a"])[0] == 0.5
    assert line_quality.fit(["a b"], [1]).score(["a", ""]).min() > 0.9
