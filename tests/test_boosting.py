"""Boosted trees against exhaustive search, and spread fits against whole ones.

All tables are random numbers made for the test.
"""

from __future__ import annotations

import numpy as np
import pytest

from sensorframe.models import boosting
from sensorframe.models.boosting import Setting


def made_rows(n: int, n_features: int = 4, gaps: float = 0.2, seed: int = 1):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, n_features)), 1)
    x[rng.random(x.shape) < gaps] = np.nan
    label = np.digitize(np.nan_to_num(x[:, 0], nan=2.0) + rng.normal(0, 0.3, n), [-0.5, 0.5])
    return x, label, np.arange(n) % 3


def frame(spark, x, label, fold):
    rows = [([float(v) for v in xs], int(y), int(k)) for xs, y, k in zip(x, label, fold)]
    return spark.createDataFrame(rows, "features array<double>, label int, fold int")


def best_by_search(x, g, h, s: Setting) -> float:
    """The highest gain over every value of every feature, missing values on either side."""
    def score(rows):
        return max(abs(g[rows].sum()) - s.l1, 0) ** 2 / (h[rows].sum() + s.l2)

    everything = np.ones(len(g), bool)
    best = 0.0
    for f in range(x.shape[1]):
        missing = np.isnan(x[:, f])
        for border in [-np.inf, *np.unique(x[~missing, f])]:
            for left in (x[:, f] <= border, (x[:, f] <= border) | missing):
                if h[left].sum() >= s.min_weight and h[~left].sum() >= s.min_weight:
                    best = max(best, (score(left) + score(~left) - score(everything)) / 2)
    return best


@pytest.mark.parametrize("setting", [Setting(1, 1, 0.3), Setting(1, 1, 0.3, l1=2.0, l2=0.3, min_weight=0.5)])
def test_first_splits_are_those_of_exhaustive_search(spark, setting):
    x, label, fold = made_rows(50)
    (fitted,), _ = boosting.fit_models(frame(spark, x, label, fold), [setting], x.shape[1])
    for c, tree in enumerate(fitted.rounds[0]):
        g, h = 1 / 3 - (label == c), np.full(len(label), 2 / 9)
        assert tree.gain[0] == pytest.approx(best_by_search(x, g, h, setting))
        total = np.sign(g.sum()) * max(abs(g.sum()) - setting.l1, 0)
        assert tree.value[0] == pytest.approx(-setting.rate * total / (h.sum() + setting.l2))


def test_rows_spread_over_tasks_give_the_same_models(spark, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    x, label, fold = made_rows(200)
    rows = frame(spark, x, label, fold).repartition(3)
    settings = [Setting(3, 5, 0.3), Setting(2, 5, 0.2, 1.0, 0.4, 0.0, held_out=1)]
    whole, borders = boosting.fit_models(rows, settings, 4)
    spread, _ = boosting.fit_models(rows, settings, 4, rows_per_task=40)
    for pair in zip(whole, spread):
        forests = [boosting.Forest(boosting.node_table(f, borders)) for f in pair]
        assert np.allclose(forests[0].margins(x), forests[1].margins(x))
    whole, _ = boosting.fit_models(rows, settings, 4, marks=(3, 5))
    spread, _ = boosting.fit_models(rows, settings, 4, marks=(3, 5), rows_per_task=40)
    for n in (3, 5):
        assert whole[1].losses[n] == pytest.approx(spread[1].losses[n])
        assert whole[1].losses[n][1] == (fold == 1).sum()


def test_penalties_beyond_every_gradient_leave_an_empty_model(spark):
    x, label, fold = made_rows(12)
    (fitted,), borders = boosting.fit_models(frame(spark, x, label, fold), [Setting(3, 4, 0.3, l1=12.0)], 4)
    assert not boosting.Forest(boosting.node_table(fitted, borders)).margins(x).any()


def test_missing_values_take_the_better_side(spark):
    """Only rows without a value belong to class 2."""
    x = np.array([[np.nan]] * 20 + [[float(i)] for i in range(40)])
    label = np.array([2] * 20 + [0] * 20 + [1] * 20)
    (fitted,), borders = boosting.fit_models(frame(spark, x, label, label), [Setting(2, 20, 0.3)], 1)
    found = boosting.Forest(boosting.node_table(fitted, borders)).margins(x).argmax(axis=1)
    assert (found == label).all()


def test_sums_of_spread_rows_are_exact(spark):
    """Deep trees end in many equal gains, which the order of rows must not decide."""
    x, label, fold = made_rows(600, gaps=0.1)
    rows, setting = frame(spark, x, label, fold), Setting(7, 4, 0.3, held_out=0)
    (whole,), borders = boosting.fit_models(rows, [setting], 4)
    (spread,), _ = boosting.fit_models(rows.repartition(5), [setting], 4, rows_per_task=100)
    assert boosting.node_table(whole, borders).equals(boosting.node_table(spread, borders))


def test_tens_of_thousands_of_rows_take_few_jobs(spark):
    rows = spark.range(25_000).selectExpr("array(rand(1), rand(2)) features", "int(id % 3) label", "0 fold")
    sc = spark.sparkContext
    sc.setJobGroup("few-jobs", "")
    boosting.fit_models(rows, [Setting(3, 10, 0.3)], 2)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("few-jobs")) < 15


def test_features_are_added_up_together(monkeypatch):
    """Fewer passes over the rows than features, and the same sums as one pass for each."""
    rng = np.random.default_rng(3)
    n, values = 5_000, [60, 50, 2, 2, 2, 40, 1]
    x = np.stack([rng.integers(0, v, n) for v in values], axis=1).astype(float)
    x[rng.random(x.shape) < 0.1] = np.nan
    block = boosting.to_block(x, np.zeros(n), np.zeros(n), [np.arange(v, dtype=float) for v in values])
    slot, (g, h) = rng.integers(-1, 2, n), rng.integers(-99, 99, (2, n)) * boosting.GRAIN
    expected = np.zeros((2, 2, block.starts[-1]))
    for f, start in enumerate(block.starts[:-1]):
        for sums, weights in zip(expected, (g, h)):
            np.add.at(sums, (slot[slot >= 0], start + block.bins[f, slot >= 0]), weights[slot >= 0])
    passes, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *args: passes.append(1) or bincount(*args))
    assert (boosting.histogram(block, slot, 2, g, h) == expected).all()
    assert len(passes) < 2 * len(values)


@pytest.mark.parametrize("slots", [1, 32])
def test_a_pass_over_the_rows_needs_few_sums(monkeypatch, slots):
    """Wide features get sums of their own, however many rows there are for each node."""
    rng = np.random.default_rng(4)
    x = rng.integers(0, 62, (30_000, 3)).astype(float)
    block = boosting.to_block(x, np.zeros(len(x)), np.zeros(len(x)), [np.arange(62.0)] * 3)
    sizes, bincount = [], np.bincount

    def counted(*args):
        sizes.append(len(found := bincount(*args)))
        return found

    monkeypatch.setattr(np, "bincount", counted)
    ones = np.ones(len(x))
    sums = boosting.histogram(block, rng.integers(0, slots, len(x)), slots, ones, ones)
    assert sums.sum() == 2 * x.size
    assert max(sizes) <= 64 * slots
