"""Jobs that train, cross-validate, store, evaluate and explain the models.

All jobs start from the stored feature table (built once per source folder
and reused, see :func:`pipeline.resume_features`).  Fitted models are stored
under the shared work folder and marked complete only after a full write, so
later jobs reload them instead of refitting.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import unmap_label
from sensorframe.models import explain, metrics
from sensorframe.models import training as tr
from sensorframe.models.boosting import Setting
from sensorframe.models.stages import SubjectScaler
from sensorframe.plans import pipeline, tables
from sensorframe.session import run_dir, work_dir
from sensorframe.sources import sinks

ID, SPLIT, C = spec.SUBJECT_ID, spec.SPLIT, spec.CHUNK
_LOCK = threading.Lock()


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature table of a source folder."""
    return pipeline.resume_features(spark, source_dir)


def model_dir(spark: SparkSession, source_dir: str, kind: str, name: str) -> str:
    """Location of a stored model fitted on the current tables of ``source_dir``."""
    return work_dir(spark, "models", tables.source_tag(spark, source_dir), kind, name)


def stored_model(spark: SparkSession, root: str, fit) -> PipelineModel:
    """The stored model of ``root``, fitted and stored first if it is missing."""
    with _LOCK:
        return sinks.stored_model(spark, root, fit, PipelineModel.load)[0]


def _stored_version(spark: SparkSession, source_dir: str, kind: str, name: str) -> str | None:
    """Folder of the newest completely stored version of a model, if any."""
    return sinks.latest_complete(spark, model_dir(spark, source_dir, kind, name), sinks.MODEL_MARKER)


def _labelled(spark: SparkSession, source_dir: str, kind: str):
    feats = features(spark, source_dir)
    return tr.with_label(tr.fit_rows(feats), kind), tr.with_label(tr.test_rows(feats), kind)


def final_classifier(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The final boosted-tree classifier (depth 7, 200 rounds, rate 0.3), stored once."""
    fit, _ = _labelled(spark, source_dir, "classification")
    return stored_model(spark, model_dir(spark, source_dir, "classification", "boosted_final"),
                        lambda: tr.fit_model(fit, "boosted_trees", "classification"))


# --- single models -------------------------------------------------------

def _regress(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    fit, test = _labelled(spark, source_dir, "regression")
    model = tr.fit_model(fit, name, "regression")
    return tr.score(model, test, "regression").select(*tr.ROW_KEY, "label", "prediction")


def regress_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinary least squares of the chunk change on the 31 features; test predictions."""
    return _regress(spark, source_dir, "linear")


def regress_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random-forest regression of the chunk change (default settings, seed 42)."""
    return _regress(spark, source_dir, "random_forest")


def regress_factorization_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factorization-machine regression of the chunk change (default settings, seed 42)."""
    return _regress(spark, source_dir, "factorization_machine")


def regress_boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient-boosted regression trees of the chunk change (seed 42)."""
    return _regress(spark, source_dir, "boosted_trees")


def _classify(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    fit, test = _labelled(spark, source_dir, "classification")
    model = tr.fit_model(fit, name, "classification")
    return tr.score(model, test, "classification")


def classify_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multinomial logistic regression of the trend class; test predictions with probabilities."""
    return _classify(spark, source_dir, "logistic").select(*tr.ROW_KEY, "label", "prediction", "probability")


def classify_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random-forest classifier of the trend class (seed 42); test predictions with probabilities."""
    return _classify(spark, source_dir, "random_forest").select(
        *tr.ROW_KEY, "label", "prediction", "probability")


def classify_boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final boosted-tree classifier's test predictions with class scores and probabilities."""
    _, test = _labelled(spark, source_dir, "classification")
    return tr.score(final_classifier(spark, source_dir), test, "boosted").select(
        *tr.ROW_KEY, "label", "prediction", "raw", "probability")


def classify_alternatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perceptron, Gaussian naive Bayes and one-vs-rest factorization machines; test predictions."""
    preparation = PipelineModel(tr.preparation_stages())
    # All families share the scaled rows, which are computed once.
    fit, test = (sinks.stage(preparation.transform(rows).where("label is not null").select(
        *tr.ROW_KEY, "label", "features"), run_dir(spark, "alternatives")) for rows in _labelled(
            spark, source_dir, "classification"))

    def predictions(name: str) -> DataFrame:
        model = tr.fit_prepared(fit, name, "classification")
        return tr.score(model, test, "classification").select(
            F.lit(name).alias("model"), *tr.ROW_KEY, "label", "prediction")

    # The families are independent fits; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(tr.ALTERNATIVES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(predictions, tr.ALTERNATIVES))


# --- training with cross-validation and stored models -----------------------

def _write_report(spark: SparkSession, rows: list[tuple], schema: str, path: str,
                  header: list[str] | None = None) -> None:
    sinks.write_report_csv(spark.createDataFrame(rows, schema), path, header)


def train_regressors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validate, refit, store and test all four regressors of the chunk change."""
    fit, test = _labelled(spark, source_dir, "regression")
    feats = features(spark, source_dir)
    rows = []
    for name in tr.REGRESSORS:
        root = model_dir(spark, source_dir, "regression", name)
        cv = tr.grouped_cross_validation(spark, feats, name, "regression")
        report = run_dir(spark, f"regression-{name}")
        cv.write.parquet(f"{report}/cv")
        model = stored_model(spark, root, lambda name=name: tr.fit_model(fit, name, "regression"))
        pred = tr.score(model, test, "regression")
        m = tr.evaluate(pred, "regression")
        n_test = pred.count()
        _write_report(spark, [(m["rmse"], m["mse"], m["r2"], m["mae"], m["var"])],
                      "rmse double, mse double, r2 double, mae double, var double", f"{report}/metrics")
        rows.append((name, n_test, m["rmse"], m["mse"], m["r2"], m["mae"], m["var"]))
    return spark.createDataFrame(
        rows, "model string, n_test bigint, rmse double, mse double, r2 double, mae double, var double")


def grid_classifier(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The boosted-tree classifier with the grid's chosen setting, stored once."""
    def fit() -> PipelineModel:
        best = grid_search(spark, source_dir).where("chosen").first()
        setting = Setting(best["max_depth"], best["n_trees"], best["learning_rate"], best["l1"], best["l2"],
                          min_weight=0.0)
        rows, _ = _labelled(spark, source_dir, "classification")
        return tr.fit_model(rows, "boosted_trees", "classification", boosted=setting)

    return stored_model(spark, model_dir(spark, source_dir, "classification", "boosted_trees"), fit)


def train_classifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validate (grid search for boosted trees), refit, store and test the classifiers."""
    fit, test = _labelled(spark, source_dir, "classification")
    feats = features(spark, source_dir)
    rows = []
    for name in tr.CLASSIFIERS:
        root = model_dir(spark, source_dir, "classification", name)
        report = run_dir(spark, f"classification-{name}")
        if name == "boosted_trees":
            model, kind = grid_classifier(spark, source_dir), "boosted"
        else:
            cv = tr.grouped_cross_validation(spark, feats, name, "classification")
            cv.write.parquet(f"{report}/cv")
            model = stored_model(spark, root, lambda name=name: tr.fit_model(fit, name, "classification"))
            kind = "classification"
        pred = tr.score(model, test, kind).persist()
        m = tr.evaluate(pred, "classification")
        n_test = pred.count()
        _write_report(spark, [(m["accuracy"], m["precision0"], m["recall0"], m["f1"], m.get("log_loss"))],
                      "accuracy double, precision0 double, recall0 double, f1 double, log_loss double",
                      f"{report}/metrics")
        sinks.write_report_csv(metrics.confusion_matrix(pred), f"{report}/confusion_matrix")
        pred.unpersist()
        rows.append((name, n_test, m["accuracy"], m["precision0"], m["recall0"], m["f1"], m.get("log_loss")))
    return spark.createDataFrame(
        rows, "model string, n_test bigint, accuracy double, precision0 double, recall0 double, "
              "f1 double, log_loss double")


def grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean cross-validated log loss of the 36 boosted-tree settings and the chosen one.

    The search runs once per version of the source tables and is stored.
    """
    root = model_dir(spark, source_dir, "classification", "grid")
    return sinks.materialize(spark, root, lambda: tr.boosted_grid_search(spark, features(spark, source_dir)))


def grouped_cross_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model family and held-out fold (fold = NumId mod 3): the score, and the mean."""
    feats = features(spark, source_dir)
    out = None
    for kind, names in (("regression", tr.REGRESSORS), ("classification", tr.CLASSIFIERS)):
        for name in names:
            cv = tr.grouped_cross_validation(spark, feats, name, kind)
            label = name if kind == "regression" else f"{name}_classifier"
            cv = cv.withColumn("model", F.lit(label))
            out = cv if out is None else out.unionByName(cv)
    return out


def evaluate_saved_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stored models, score the test split, write and return metrics per model.

    Models missing from storage are trained and stored first.
    """
    needs_regressors = any(_stored_version(spark, source_dir, "regression", n) is None for n in tr.REGRESSORS)
    if needs_regressors:
        train_regressors(spark, source_dir)
    if any(_stored_version(spark, source_dir, "classification", n) is None for n in tr.CLASSIFIERS):
        train_classifiers(spark, source_dir)
    stored = [("regression", n) for n in tr.REGRESSORS] + [("classification", n) for n in tr.CLASSIFIERS]
    return _evaluate(spark, source_dir, {
        (kind, name): PipelineModel.load(f"{_stored_version(spark, source_dir, kind, name)}/model")
        for kind, name in stored
    })


def evaluate_final_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test metrics of the stored final classifier, which is fitted if it is missing."""
    return _evaluate(spark, source_dir, {
        ("classification", "boosted_trees"): final_classifier(spark, source_dir)
    })


def _evaluate(spark: SparkSession, source_dir: str, models: dict[tuple[str, str], PipelineModel]) -> DataFrame:
    """Score the test split with each model, write its reports and return its metrics."""
    rows = []
    out_root = run_dir(spark, "evaluation")
    for kind in dict.fromkeys(kind for kind, _ in models):
        _, test = _labelled(spark, source_dir, kind)
        for name, model in ((n, m) for (k, n), m in models.items() if k == kind):
            score_kind = "boosted" if name == "boosted_trees" and kind == "classification" else kind
            pred = tr.score(model, test, score_kind).persist()
            label = name if kind == "regression" else f"{name}_classifier"
            if kind == "regression":
                m = tr.evaluate(pred, "regression")
                found = [(label, k, m[k]) for k in ("rmse", "mse", "r2", "mae", "var")]
            else:
                m = metrics.classification_metrics(pred).first().asDict()
                found = [(label, k, m[k]) for k in ("accuracy", "precision0", "recall0", "f1")]
                cm = metrics.confusion_matrix(pred)
                sinks.write_report_csv(cm, f"{out_root}/{label}/confusion_matrix")
                found += [(label, f"cm_{r['label']}_{r['prediction']}", float(r["n"])) for r in cm.collect()]
            _write_report(spark, [tuple(v for _, _, v in found)],
                          ", ".join(f"`{k}` double" for _, k, _ in found), f"{out_root}/{label}/metrics")
            rows += found
            pred.unpersist()
    return spark.createDataFrame(rows, "model string, metric string, value double")


def model_save_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the final classifier, reload it in a fresh session and compare test scores."""
    model = final_classifier(spark, source_dir)
    path = run_dir(spark, "saved-classifier")
    model.write().save(path)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    _, test = _labelled(spark, source_dir, "classification")
    before = tr.score(model, test, "boosted").select(
        *tr.ROW_KEY, F.col("prediction").alias("prediction_before"), F.col("probability").alias("_pb"))
    after = tr.score(reloaded, test, "boosted").select(
        *tr.ROW_KEY, F.col("prediction").alias("prediction_after"), F.col("probability").alias("_pa"))
    diff = F.aggregate(F.zip_with("_pb", "_pa", lambda a, b: F.abs(a - b)), F.lit(0.0),
                       lambda acc, x: F.greatest(acc, x))
    return before.join(after, tr.ROW_KEY).select(
        *tr.ROW_KEY, "prediction_before", "prediction_after", diff.alias("max_prob_diff"))


# --- explanations ------------------------------------------------------------

def _feature_names(spark: SparkSession) -> DataFrame:
    rows = [(i, n) for i, n in enumerate(spec.VECTOR_FEATURES)] + [(-1, "bias")]
    return spark.createDataFrame(rows, "feature int, name string")


def feature_importance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of the grid's chosen classifier by mean split gain over all trees of all classes."""
    gains = explain.mean_split_gain(spark, grid_classifier(spark, source_dir))
    report = gains.join(
        F.broadcast(_feature_names(spark)), "feature").select(F.col("name").alias("Feature"), "gain")
    report = report.orderBy(F.desc("gain"), F.asc("Feature"))
    sinks.write_report_csv(report, run_dir(spark, "feature-importance"), ["Feature", "Accuracy Gain"])
    return report


def prediction_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every scored test chunk, each feature's contribution to each class score."""
    model = final_classifier(spark, source_dir)
    _, test = _labelled(spark, source_dir, "classification")
    contrib = explain.contributions(model, test.where("label is not null"), tr.ROW_KEY)
    named = contrib.join(F.broadcast(_feature_names(spark)), "feature")
    return named.where((F.col("contribution") != 0) | (F.col("feature") == -1)).select(
        *tr.ROW_KEY, unmap_label("cls").alias("class"), F.col("name").alias("feature"), "contribution")


def history_model(model: PipelineModel) -> PipelineModel:
    """The same model with scaling over each subject's whole history."""
    first = model.stages[0]
    whole = SubjectScaler(inputCols=first.getInputCols(), groupCols=[ID],
                          fillValue=first.getOrDefault(first.fillValue))
    return PipelineModel(stages=[whole, *model.stages[1:]])


def _split_order() -> F.Column:
    """Splits in time order: train, then val, then test."""
    return F.when(F.col(SPLIT) == "test", 3).when(F.col(SPLIT) == "val", 2).otherwise(1)


def latest_scored(model: PipelineModel, chunks: DataFrame) -> DataFrame:
    """Per subject, the latest chunk that can be scored with its predicted class.

    Chunk numbers restart in each split, so the split decides first.
    """
    scored = tr.score(model, chunks, "boosted")
    order = F.struct(_split_order(), F.col(C))
    latest = scored.groupBy(ID).agg(F.max_by(F.struct(*scored.columns), order).alias("_l")).select("_l.*")
    p = F.try_element_at("probability", F.col("prediction") + 1)
    return latest.select(
        *tr.ROW_KEY, unmap_label("prediction").alias("predicted_class"), F.col("prediction").alias("_cls"),
        F.floor(F.lit(100.0) * p).cast("int").alias("probability_pct"))


def latest_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject, the predicted trend class and whole-percent probability of its latest chunk."""
    model = history_model(final_classifier(spark, source_dir))
    chunks = tr.with_label(features(spark, source_dir), "classification")
    return latest_scored(model, chunks).select(ID, C, "predicted_class", "probability_pct")


def explain_latest_predictions(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Per subject, the latest chunk's prediction and the five features that pushed it most."""
    model = history_model(final_classifier(spark, source_dir))
    chunks = tr.with_label(features(spark, source_dir), "classification")
    return explain_latest(spark, model, chunks, tables.table(spark, source_dir, tables.MESSAGES), top)


def explain_latest(spark: SparkSession, model: PipelineModel, chunks: DataFrame, messages: DataFrame,
                   top: int = 5) -> DataFrame:
    """The ``top`` features behind each subject's latest prediction, with display texts."""
    latest = sinks.stage(latest_scored(model, chunks), run_dir(spark, "latest-predictions"))
    contrib = explain.contributions(model, chunks, tr.ROW_KEY, keep=latest.select(*tr.ROW_KEY))
    contrib = contrib.join(latest.select(*tr.ROW_KEY, F.col("_cls").alias("cls")), [*tr.ROW_KEY, "cls"])
    # A feature on no decision path contributes 0 and still takes part in the ranking.
    every = latest.select(*tr.ROW_KEY, F.posexplode(F.array(*(F.lit(n) for n in spec.VECTOR_FEATURES))).alias(
        "feature", "name"))
    named = every.join(contrib.drop("cls"), [*tr.ROW_KEY, "feature"], "left").fillna(0.0, ["contribution"])
    w = Window.partitionBy(ID).orderBy(F.desc("contribution"), F.asc("name"))
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    headlines = messages.where(F.col("kind") == "headline").groupBy("target_class").agg(
        F.min_by("message", "message_id").alias("headline"))
    texts = messages.where(F.col("kind") == "feature_message").groupBy("feature", "target_class").agg(
        F.min_by("message", "message_id").alias("message"))
    out = ranked.join(latest.select(ID, "predicted_class", "probability_pct"), ID)
    out = out.withColumn("_raw_name", F.regexp_replace("name", "^scaled_", ""))
    out = out.join(headlines, out["predicted_class"] == headlines["target_class"], "left").drop(
        "target_class")
    out = out.join(texts, (out["_raw_name"] == texts["feature"])
                   & (out["predicted_class"] == texts["target_class"]), "left")
    return out.select(ID, C, "predicted_class", "probability_pct", F.col("rank").cast("int"),
                      F.col("name").alias("feature"), "contribution", "headline", "message")
