"""Model laws on a synthetic feature table with a planted signal.

The table is made up for the test: 12 subjects, three splits, 12 chunks per
split, random features, and a trend class planted in the chunk mean.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.models import explain
from sensorframe.models import training as tr

SMALL_BOOST = tr.Setting(3, 10, 0.3)


@pytest.fixture(scope="module")
def feature_table(spark):
    rng = np.random.default_rng(42)
    rows = []
    for subject in range(12):
        indicators = [int(v) for v in rng.integers(0, 2, len(spec.INDICATORS))]
        offset = rng.normal(0, 20)
        for split in ("train", "val", "test"):
            for chunk in range(12):
                signal = rng.normal()
                feats = [float(v) for v in rng.normal(size=len(spec.NUMERIC_FEATURES))]
                feats[spec.NUMERIC_FEATURES.index("Mean")] = 120 + offset + 15 * signal
                target = 1 if signal > 0.5 else (-1 if signal < -0.5 else 0)
                diff = int(round(12 * signal + rng.normal(0, 2)))
                rows.append((subject, split, chunk, *feats, *indicators, diff, target))
    schema = ", ".join(
        ["NumId bigint", "split string", "Chunk int"]
        + [f"{c} double" for c in spec.NUMERIC_FEATURES]
        + [f"{c} int" for c in spec.INDICATORS] + ["DiffPrevious bigint", "target int"])
    return spark.createDataFrame(rows, schema).persist()


@pytest.fixture(scope="module")
def boosted(feature_table):
    fit = tr.with_label(tr.fit_rows(feature_table), "classification")
    return tr.fit_model(fit, "boosted_trees", "classification", boosted=SMALL_BOOST)


def test_boosted_probabilities_and_prediction(boosted, feature_table):
    test = tr.with_label(tr.test_rows(feature_table), "classification")
    pred = tr.score(boosted, test, "boosted").toPandas()
    assert len(pred) == 12 * 12
    probs = np.stack(pred["probability"].to_numpy())
    raw = np.stack(pred["raw"].to_numpy())
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    assert ((probs >= 0) & (probs <= 1)).all()
    assert (pred["prediction"].to_numpy() == probs.argmax(axis=1)).all()
    assert (np.argsort(raw, axis=1) == np.argsort(probs, axis=1)).all()


def test_contributions_add_up_to_class_scores(spark, boosted, feature_table):
    test = tr.with_label(tr.test_rows(feature_table), "classification")
    contrib = explain.contributions(boosted, test, tr.ROW_KEY)
    sums = contrib.groupBy(*tr.ROW_KEY, "cls").agg(F.sum("contribution").alias("total"))
    raw = tr.score(boosted, test, "boosted").select(*tr.ROW_KEY, F.posexplode("raw").alias("cls", "score"))
    joined = sums.join(raw, [*tr.ROW_KEY, "cls"]).toPandas()
    assert len(joined) == 12 * 12 * 3
    assert np.allclose(joined["total"], joined["score"], atol=1e-6)


def test_reloaded_model_scores_the_same(spark, boosted, feature_table):
    path = tempfile.mkdtemp() + "/model"
    boosted.write().overwrite().save(path)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    test = tr.with_label(tr.test_rows(feature_table), "classification")
    a = tr.score(boosted, test, "boosted").orderBy(*tr.ROW_KEY).toPandas()
    b = tr.score(reloaded, test, "boosted").orderBy(*tr.ROW_KEY).toPandas()
    assert (a["prediction"] == b["prediction"]).all()
    assert np.array_equal(np.stack(a["probability"]), np.stack(b["probability"]))


def test_gain_is_per_used_feature_and_non_negative(spark, boosted):
    gains = explain.mean_split_gain(spark, boosted).toPandas()
    assert (gains["gain"] >= 0).all()
    assert set(gains["feature"]) <= set(range(len(spec.VECTOR_FEATURES)))


def test_linear_regression_is_least_squares(feature_table):
    fit = tr.with_label(tr.fit_rows(feature_table), "regression")
    model = tr.fit_model(fit, "linear", "regression")
    prepared = model.stages[1].transform(model.stages[0].transform(fit))
    data = prepared.select(*tr.ROW_KEY, vector_to_array("features").alias("x"), "label")
    data = data.join(model.transform(fit).select(*tr.ROW_KEY, "prediction"), tr.ROW_KEY).toPandas()
    x = np.column_stack([np.ones(len(data)), np.stack(data["x"].to_numpy())])
    y = data["label"].to_numpy()
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    # Fitted values of any exact least-squares solution are the same projection of y.
    pred = data["prediction"].to_numpy()
    assert np.allclose(pred, x @ coef, rtol=1e-6, atol=1e-6 * np.abs(y).max())
    assert abs((y - pred).sum()) < 1e-6 * np.abs(y).sum()


def test_forest_predictions_lie_within_fit_labels(feature_table):
    fit = tr.with_label(tr.fit_rows(feature_table), "regression")
    model = tr.fit_model(fit, "random_forest", "regression")
    test = tr.with_label(tr.test_rows(feature_table), "regression")
    pred = tr.score(model, test, "regression").toPandas()
    labels = fit.select("label").toPandas()["label"]
    assert pred["prediction"].between(labels.min(), labels.max()).all()


def test_grouped_folds_keep_subjects_apart(spark, feature_table):
    cv = tr.grouped_cross_validation(spark, feature_table, "linear", "regression").toPandas()
    folds = cv[cv["fold"] >= 0]
    assert sorted(folds["fold"]) == [0, 1, 2]
    assert (folds["n_held_out"] + folds["n_fit"]).nunique() == 1
    assert cv[cv["fold"] == -1]["score"].iloc[0] == pytest.approx(folds["score"].mean())
    ids = tr.with_fold(feature_table).groupBy("NumId").agg(F.countDistinct("fold").alias("k")).toPandas()
    assert (ids["k"] == 1).all()


def test_rows_without_a_change_count_in_scaling_only(feature_table):
    first = F.when(F.col("Chunk") > 0, F.col("DiffPrevious"))
    table = feature_table.withColumn("DiffPrevious", first)
    fit = tr.with_label(tr.fit_rows(table), "regression")
    model = tr.fit_model(fit, "linear", "regression")
    pred = tr.score(model, tr.with_label(tr.test_rows(table), "regression"), "regression")
    assert pred.count() == tr.test_rows(table).where("DiffPrevious is not null").count() > 0
    # The features of the rows that stay are those of the whole table.
    keys = fit.where("label is not null").select(*tr.ROW_KEY)
    whole = model.stages[0].transform(tr.fit_rows(feature_table)).join(keys, tr.ROW_KEY)
    kept = model.stages[0].transform(fit).join(keys, tr.ROW_KEY)
    columns = [*tr.ROW_KEY, "scaled"]
    assert whole.select(columns).exceptAll(kept.select(columns)).count() == 0


@pytest.mark.parametrize("name", ["logistic", "random_forest"])
def test_three_probabilities_when_a_class_is_absent(feature_table, name):
    table = feature_table.where("target != -1")
    model = tr.fit_model(tr.with_label(tr.fit_rows(table), "classification"), name, "classification")
    pred = tr.score(model, tr.with_label(tr.test_rows(feature_table), "classification"), "classification")
    assert [r[0] for r in pred.select(F.size("probability")).distinct().collect()] == [3]


@pytest.mark.parametrize("name", tr.ALTERNATIVES)
def test_alternatives_beat_the_most_common_class(feature_table, name):
    fit, test = (tr.with_label(rows(feature_table), "classification") for rows in (tr.fit_rows, tr.test_rows))
    pred = tr.score(tr.fit_model(fit, name, "classification"), test, "classification").toPandas()
    assert len(pred) == test.count()
    assert set(pred["prediction"]) <= set(pred["label"])
    assert (pred["prediction"] == pred["label"]).mean() > pred["label"].value_counts(normalize=True).max()
