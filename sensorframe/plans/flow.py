"""The configured end-to-end flow: ingest, features, training and evaluation.

Switches decide which steps run; steps whose stored output is complete are
reused, so a rerun after a stop continues where the last run finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.plans import modeling, pipeline
from sensorframe.plans.pipeline import FeaturePipeline
from sensorframe.session import run_dir

DEFAULT_CONFIG = {
    "ingest": True,             # clean, number and split the raw export; store the split tables
    "build_features": True,     # build the feature table when no complete stored copy exists
    "train_regressors": False,  # refit and store the regressors
    "train_classifiers": False,  # refit and store the classifiers (with the boosted-tree grid search)
    "evaluate": True,           # score the stored final classifier on the test split
    "evaluate_all": False,      # score every stored model instead (trains missing ones)
}


def run_configured_flow(spark: SparkSession, source_dir: str, config: dict | None = None) -> DataFrame:
    """Run the flow's switched-on steps; returns the evaluation metrics
    (model, metric, value), or the step log when evaluation is off."""
    cfg = {**DEFAULT_CONFIG, **(config or {})}
    log = []
    if cfg["ingest"]:
        splits = FeaturePipeline(spark, source_dir, root=run_dir(spark, "flow"), clustered=True).splits()
        log.append(("ingest", "rows", float(splits.count())))
    if cfg["build_features"]:
        log.append(("build_features", "rows", float(pipeline.resume_features(spark, source_dir).count())))
    if cfg["train_regressors"]:
        modeling.train_regressors(spark, source_dir)
        log.append(("train_regressors", "models", 4.0))
    if cfg["train_classifiers"]:
        modeling.train_classifiers(spark, source_dir)
        log.append(("train_classifiers", "models", 3.0))
    if cfg["evaluate_all"]:
        return modeling.evaluate_saved_models(spark, source_dir)
    if cfg["evaluate"]:
        return modeling.evaluate_final_classifier(spark, source_dir)
    return spark.createDataFrame(log, "model string, metric string, value double")
