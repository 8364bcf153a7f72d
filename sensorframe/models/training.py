"""Model fitting, cross-validation, grid search and scoring with Spark ML.

Every model is a ``PipelineModel`` whose first stages scale the 17 numeric
features within each subject and split and assemble the 31-wide vector
(skipping incomplete rows), so a stored model scores a feature table
directly.  Folds are ``NumId mod 3``, so no subject spans folds.

The three-class boosted trees come from :mod:`boosting`, which fits all folds
and settings of a search together.  Model fits run as Spark jobs; only
model-sized objects reach the driver.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    FMClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import FMRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import remap_label
from sensorframe.models import boosting, metrics
from sensorframe.models.boosting import Setting
from sensorframe.models.stages import BoostedClassifierModel, CompleteRowAssembler, SubjectScaler

ID, SPLIT, C = spec.SUBJECT_ID, spec.SPLIT, spec.CHUNK
ROW_KEY = [ID, SPLIT, C]
SEED = spec.SEED
N_CLASSES = 3

# Settings of the final boosted-tree classifier.
FINAL = Setting(depth=7, trees=200, rate=0.3)
# The boosted-tree grid: depth x trees x learning rate x L1 x L2 (36 points).
GRID_DEPTHS = [7]
GRID_TREES = [200, 250]
GRID_RATES = [0.4, 0.3, 0.2]
GRID_L1 = [12.0, 15.0]
GRID_L2 = [0.2, 0.3, 0.4]

REGRESSORS = ["linear", "random_forest", "factorization_machine", "boosted_trees"]
CLASSIFIERS = ["logistic", "random_forest", "boosted_trees"]
ALTERNATIVES = ["perceptron", "naive_bayes", "fm_one_vs_rest"]


def preparation_stages(fill: float | None = None) -> list:
    """Per-subject scaling, then assembly of the model vector."""
    scaler = SubjectScaler(inputCols=list(spec.NUMERIC_FEATURES), groupCols=[ID, SPLIT],
                           fillValue=float("nan") if fill is None else float(fill))
    assembler = CompleteRowAssembler(inputCols=list(spec.INDICATORS))
    return [scaler, assembler]


def with_label(features: DataFrame, kind: str) -> DataFrame:
    """Add ``label``: the chunk change for regression, the trend class with -1
    written as 2 for classification.

    Rows without a change keep a NULL label: they count in their subject's
    scaling, and fitting and scoring leave them out afterwards.  The class label
    declares all three classes, whichever occur.
    """
    if kind == "regression":
        return features.withColumn("label", F.col("DiffPrevious").cast("double"))
    classes = {"ml_attr": {"type": "nominal", "name": "label", "vals": [str(c) for c in range(N_CLASSES)]}}
    return features.withColumn("label", remap_label("target").cast("double").alias("label", metadata=classes))


def with_fold(df: DataFrame, folds: int = spec.FOLDS) -> DataFrame:
    return df.withColumn("fold", F.pmod(F.col(ID), F.lit(folds)).cast("int"))


def fit_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col(SPLIT).isin("train", "val"))


def test_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col(SPLIT) == "test")


def estimator(name: str, kind: str):
    """A Spark ML estimator of a model family, with the project's settings."""
    if kind == "regression":
        return {
            "linear": lambda: LinearRegression(standardization=False, regParam=0.0, solver="normal"),
            "random_forest": lambda: RandomForestRegressor(seed=SEED),
            "factorization_machine": lambda: FMRegressor(seed=SEED),
            "boosted_trees": lambda: GBTRegressor(seed=SEED),
        }[name]()
    return {
        "logistic": lambda: LogisticRegression(family="multinomial", standardization=False),
        "random_forest": lambda: RandomForestClassifier(seed=SEED),
        "perceptron": lambda: MultilayerPerceptronClassifier(
            layers=[len(spec.VECTOR_FEATURES), 16, N_CLASSES], seed=SEED, maxIter=200),
        "naive_bayes": lambda: NaiveBayes(modelType="gaussian"),
        "fm_one_vs_rest": lambda: OneVsRest(classifier=FMClassifier(seed=SEED)),
    }[name]()


def boosting_rows(data: DataFrame, folds: int = spec.FOLDS) -> DataFrame:
    """Prepared rows as the boosting takes them: features as an array, label and fold."""
    return with_fold(data, folds).select(vector_to_array("features").alias("features"), "label", "fold")


def fit_boosted(data: DataFrame, setting: Setting = FINAL) -> BoostedClassifierModel:
    """Boosted trees on prepared, labelled rows."""
    (fitted,), borders = boosting.fit_models(boosting_rows(data), [setting], len(spec.VECTOR_FEATURES))
    return BoostedClassifierModel(boosting.node_table(fitted, borders))


def fit_prepared(data: DataFrame, name: str, kind: str, boosted: Setting = FINAL):
    """Fit a model family on scaled, assembled and labelled rows."""
    if kind == "classification" and name == "boosted_trees":
        return fit_boosted(data, boosted)
    return estimator(name, kind).fit(data)


def fit_model(features: DataFrame, name: str, kind: str, fill: float | None = None,
              boosted: Setting = FINAL) -> PipelineModel:
    """Fit a model family on a labelled feature table; returns the whole pipeline."""
    prep = Pipeline(stages=preparation_stages(fill)).fit(features)
    data = prep.transform(features).where(F.col("label").isNotNull())
    return PipelineModel(stages=[*prep.stages, fit_prepared(data, name, kind, boosted)])


def score(model: PipelineModel, features: DataFrame, kind: str) -> DataFrame:
    """Predictions per labelled row: keys, label, prediction and, for
    classifiers, the probability array (and class scores when present)."""
    out = model.transform(features).where(F.col("label").isNotNull())
    if kind == "regression":
        return out.select(*ROW_KEY, "label", F.col("prediction").cast("double").alias("prediction"))
    cols = [*ROW_KEY, F.col("label").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction")]
    if "rawPrediction" in out.columns and kind == "boosted":
        cols.append(vector_to_array("rawPrediction").alias("raw"))
    if "probability" in out.columns:
        cols.append(vector_to_array("probability").alias("probability"))
    return out.select(*cols)


def evaluate(pred: DataFrame, kind: str) -> dict:
    """Metrics of a predictions table as a dict (one aggregate pass each)."""
    if kind == "regression":
        return metrics.regression_metrics(pred, "label", "prediction").first().asDict()
    out = metrics.classification_metrics(pred, "label", "prediction").first().asDict()
    if "probability" in pred.columns:
        out["log_loss"] = metrics.log_loss(pred, "label", "probability").first()["log_loss"]
    return out


def cv_score(pred: DataFrame, kind: str) -> float | None:
    """Fold score: RMSE for regression, log loss for classification."""
    if kind == "regression":
        return metrics.regression_metrics(pred).first()["rmse"]
    return metrics.log_loss(pred, "label", "probability").first()["log_loss"]


CV_SCHEMA = "model string, fold int, n_held_out bigint, n_fit bigint, score double"


def grouped_cross_validation(spark: SparkSession, features: DataFrame, name: str, kind: str,
                             folds: int = spec.FOLDS) -> DataFrame:
    """Fit on the other folds and score each held-out fold; fold -1 holds the mean.

    Folds are ``NumId mod folds`` over the fit rows, so no subject is on both
    sides.  Counts are of assembled rows (incomplete rows are skipped).
    """
    data = with_fold(with_label(fit_rows(features), kind), folds)
    prepared = Pipeline(stages=preparation_stages()).fit(data).transform(data).where(F.col("label").isNotNull())
    # Scaling stays within a subject and so within a fold, hence rows are prepared once.
    prepared = prepared.select(*ROW_KEY, "fold", "label", "features").persist()
    sizes = {r["fold"]: r["n"] for r in prepared.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    boosted = held_out_losses(prepared, [FINAL], folds)[FINAL, FINAL.trees] if name == "boosted_trees" and \
        kind == "classification" else None

    def one_fold(k: int) -> tuple:
        held, fit = prepared.where(F.col("fold") == k), prepared.where(F.col("fold") != k)
        n_held = sizes.get(k, 0)
        value = None
        if n_held and total - n_held:
            value = boosted[k] if boosted else cv_score(score(fit_prepared(fit, name, kind), held, kind), kind)
        return (name, k, n_held, total - n_held, value)

    # Folds are independent fits; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        rows = list(pool.map(one_fold, range(folds)))
    prepared.unpersist()
    scores = [r[4] for r in rows if r[4] is not None]
    rows.append((name, -1, None, None, sum(scores) / len(scores) if len(scores) == folds else None))
    return spark.createDataFrame(rows, CV_SCHEMA)


def held_out_losses(prepared: DataFrame, settings: list[Setting], folds: int = spec.FOLDS,
                    tree_counts: tuple[int, ...] = ()) -> dict[tuple[Setting, int], dict[int, float]]:
    """Log loss of each held-out fold by setting and number of trees, all fitted together.

    A fold that holds out no rows, or all of them, has no loss.  Scaling stays
    within a subject and so within a fold, hence rows are prepared once.
    """
    data = boosting_rows(prepared, folds)
    marks = tuple(tree_counts) or tuple({s.trees for s in settings})
    jobs = [(s, k) for s in settings for k in range(folds)]
    fitted, _ = boosting.fit_models(data, [s._replace(held_out=k) for s, k in jobs], len(spec.VECTOR_FEATURES), marks)
    losses = {(s, n): {} for s in settings for n in marks}
    for n in marks:
        sizes = {k: f.losses[n][1] for (_, k), f in zip(jobs, fitted) if n in f.losses}
        for (s, k), f in zip(jobs, fitted):
            if n in f.losses and 0 < sizes[k] < sum(sizes.values()):
                losses[s, n][k] = float(f.losses[n][0] / f.losses[n][1])
    return losses


def boosted_grid_search(spark: SparkSession, features: DataFrame, folds: int = spec.FOLDS) -> DataFrame:
    """Mean cross-validated log loss of every point of the boosted-tree grid.

    Boosting is sequential and draws nothing at random, so the first 200 trees
    of a 250-tree model are the 200-tree model: one fit per fold serves both
    tree counts.
    """
    data = with_label(fit_rows(features), "classification")
    prepared = Pipeline(stages=preparation_stages()).fit(data).transform(data).where(F.col("label").isNotNull())
    settings = [Setting(depth, max(GRID_TREES), rate, l1, l2, min_weight=0.0)
                for depth, rate, l1, l2 in itertools.product(GRID_DEPTHS, GRID_RATES, GRID_L1, GRID_L2)]
    rows = []
    for (s, n_trees), by_fold in held_out_losses(prepared, settings, folds, tuple(GRID_TREES)).items():
        mean = sum(by_fold.values()) / len(by_fold) if by_fold else None
        rows.append((s.depth, n_trees, s.rate, s.l1, s.l2, mean))

    def rank(r):
        return (r[5] is None, r[5] if r[5] is not None else 0.0, r[1], -r[2], r[3], r[4], r[0])

    best = min(rows, key=rank)
    return spark.createDataFrame(
        [(*r, r == best) for r in rows],
        "max_depth int, n_trees int, learning_rate double, l1 double, l2 double, "
        "avg_log_loss double, chosen boolean")
