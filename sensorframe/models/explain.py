"""Explanations of the boosted classifier: contributions per row and gain per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.models.boosting import NODE_SCHEMA


def contributions(model: PipelineModel, rows: DataFrame, keys: Sequence[str],
                  keep: DataFrame | None = None) -> DataFrame:
    """Per scored row, class and feature index: the summed path contribution.

    Feature -1 is the bias; bias plus contributions equal the class score.  All
    ``rows`` are scaled (which needs whole groups); ``keep`` optionally
    restricts the explained rows to its keys afterwards.  Columns: keys,
    feature, contribution, cls.
    """
    *preparation, trees = model.stages
    prepared = PipelineModel(preparation).transform(rows)
    if keep is not None:
        prepared = prepared.join(keep, list(keys), "left_semi")
    return trees.contributions(prepared, keys)


def mean_split_gain(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Mean loss reduction per feature index over all split nodes of all trees."""
    nodes = spark.createDataFrame(model.stages[-1].nodes, NODE_SCHEMA)
    return nodes.where(F.col("feature") >= 0).groupBy("feature").agg(F.avg("gain").alias("gain"))
