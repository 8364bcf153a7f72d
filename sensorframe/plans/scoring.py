"""Jobs scoring trend forecasts with simple stand-in predictors.

The stand-ins (the previous chunk's value, the training class shares) give
every metric a baseline that needs no fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import remap_label
from sensorframe.models import metrics
from sensorframe.plans import pipeline
from sensorframe.plans.pipeline import FeaturePipeline

ID, SPLIT, C = spec.SUBJECT_ID, spec.SPLIT, spec.CHUNK


def previous_chunk_predictions(summary: DataFrame) -> DataFrame:
    """Test chunks with the same series' previous-chunk change and class.

    The previous chunk is found by an equi-join on (subject, split, chunk - 1)
    over the chunk table.
    """
    test = summary.where(F.col(SPLIT) == "test")
    prev = test.select(ID, SPLIT, (F.col(C) + 1).alias(C),
                       F.col("DiffPrevious").alias("_prev_diff"), F.col("target").alias("_prev_target"))
    return test.join(prev, [ID, SPLIT, C], "left")


def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.out_of_range_summary(FeaturePipeline(spark, source_dir).filled())


def _class_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    stand_in = previous_chunk_predictions(_summary(spark, source_dir))
    return stand_in.select(remap_label("target").alias("label"),
                           remap_label(F.coalesce(F.col("_prev_target"), F.lit(0))).alias("prediction"))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE, MSE, R2, MAE and explained variance of the previous-chunk change forecast."""
    stand_in = previous_chunk_predictions(_summary(spark, source_dir))
    return metrics.regression_metrics(stand_in, "DiffPrevious", "_prev_diff")


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, class-0 precision and recall, and weighted F1 of the previous-chunk class."""
    return metrics.classification_metrics(_class_predictions(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test chunks by actual and previous-chunk predicted class."""
    return metrics.confusion_matrix(_class_predictions(spark, source_dir))


def log_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log loss of the training class shares as probabilities for every test chunk."""
    summary = _summary(spark, source_dir)
    train = summary.where(F.col(SPLIT) == "train")
    shares = train.agg(*[
        F.avg((F.col("target") == c).cast("double")).alias(f"_p{c}") for c in (0, 1, -1)
    ])
    probs = shares.select(F.array(*[F.coalesce(F.col(f"_p{c}"), F.lit(0.0)) for c in (0, 1, -1)])
                          .alias("probability"), F.lit(0).alias("_one"))
    test = summary.where(F.col(SPLIT) == "test").select(
        remap_label("target").alias("label"), F.lit(0).alias("_one"))
    scored = test.join(F.broadcast(probs), "_one")
    return metrics.log_loss(scored, "label", "probability")
