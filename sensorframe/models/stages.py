"""Custom pipeline stages, persistable with the rest of a ``PipelineModel``.

* :class:`SubjectScaler` standardises features within each subject and split.
  It holds no fitted state: like the feature pipeline, it uses the statistics
  of the table it transforms, so scoring must see a subject's whole group.
* :class:`CompleteRowAssembler` builds the model vector of rows without gaps.
* :class:`BoostedClassifierModel` scores rows with fitted boosted trees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorframe import spec
from sensorframe.models.boosting import NODE_SCHEMA, Forest
from sensorframe.operators.scale import subject_zscore_array


class SubjectScaler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Z-score the input columns within groups of ``groupCols``, as one array column."""

    groupCols = Param(Params._dummy(), "groupCols", "columns naming a series", TypeConverters.toListString)
    fillValue = Param(Params._dummy(), "fillValue", "value for undefined scores; NaN keeps NULL",
                      TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="scaled", groupCols=None, fillValue=float("nan")):
        super().__init__()
        self._setDefault(outputCol="scaled", groupCols=[spec.SUBJECT_ID, spec.SPLIT], fillValue=float("nan"))
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill = self.getOrDefault(self.fillValue)
        return subject_zscore_array(dataset, self.getOrDefault(self.groupCols), self.getInputCols(),
                                    self.getOutputCol(), None if fill != fill else fill)


class CompleteRowAssembler(Transformer, HasInputCol, HasInputCols, HasOutputCol, DefaultParamsReadable,
                           DefaultParamsWritable):
    """Join an array column and further columns to the model vector; rows with a gap are skipped."""

    @keyword_only
    def __init__(self, inputCol="scaled", inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(inputCol="scaled", outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        others = F.array(*[F.col(c).cast("double") for c in self.getInputCols()])
        joined = dataset.withColumn(self.getOutputCol(), F.concat(self.getInputCol(), others))
        complete = joined.where(F.forall(self.getOutputCol(), lambda x: x.isNotNull() & ~F.isnan(x)))
        return complete.withColumn(self.getOutputCol(), array_to_vector(self.getOutputCol()))


class BoostedClassifierModel(Transformer, MLReadable, MLWritable):
    """Fitted three-class boosted trees: class scores, probabilities and the predicted class.

    ``featuresCol`` is a vector or an array of doubles, in which NaN stands for
    a missing value.  Probabilities are the softmax of the class scores, so
    they sum to 1 and grow with the score; the prediction is the most probable
    class, the lowest on a tie.  ``nodes`` is the table of all tree nodes,
    stored beside the parameters.
    """

    featuresCol = Param(Params._dummy(), "featuresCol", "column of model vectors", TypeConverters.toString)

    def __init__(self, nodes: pd.DataFrame | None = None, featuresCol: str = "features"):
        super().__init__()
        self._set(featuresCol=featuresCol)
        self.nodes = nodes

    def _features(self, dataset: DataFrame) -> F.Column:
        name = self.getOrDefault(self.featuresCol)
        is_array = isinstance(dataset.schema[name].dataType, ArrayType)
        return F.col(name) if is_array else vector_to_array(name)

    def _scorer(self, dataset: DataFrame, method: str):
        """A vectorised function of the features that applies a method of the trees."""
        trees = dataset.sparkSession.sparkContext.broadcast(Forest(self.nodes))

        @F.pandas_udf("array<double>")
        def apply(features: pd.Series) -> pd.Series:
            x = np.stack(features.to_numpy()).astype(float) if len(features) else np.zeros((0, 1))
            found = getattr(trees.value, method)(x)
            return pd.Series(list(found.reshape(len(x), -1)))

        return apply(self._features(dataset))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset.withColumn("_margins", self._scorer(dataset, "margins"))
        exps = F.transform("_margins", lambda m: F.exp(m - F.array_max("_margins")))
        out = out.withColumn("_exps", exps)
        total = F.aggregate("_exps", F.lit(0.0), lambda a, x: a + x)
        best = F.array_position("_margins", F.array_max("_margins")) - 1
        return out.select(
            *dataset.columns, array_to_vector("_margins").alias("rawPrediction"),
            array_to_vector(F.transform("_exps", lambda e: e / total)).alias("probability"),
            best.cast("double").alias("prediction"))

    def contributions(self, dataset: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Per row, class and feature position: what it adds to the class score; -1 is the bias."""
        flat = dataset.select(*keys, F.size(self._features(dataset)).alias("_n"),
                              self._scorer(dataset, "contributions").alias("_all"))
        parts = flat.select(*keys, "_n", F.posexplode("_all").alias("_at", "contribution"))
        width = F.col("_n") + 1
        position = F.col("_at") % width
        return parts.select(*keys, F.when(position < F.col("_n"), position).otherwise(-1).alias("feature"),
                            "contribution", F.floor(F.col("_at") / width).cast("int").alias("cls"))

    def write(self) -> MLWriter:
        return _BoostedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BoostedReader()


class _BoostedWriter(MLWriter):
    def __init__(self, model: BoostedClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.sparkSession.createDataFrame(self.model.nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/trees")


class _BoostedReader(MLReader):
    def load(self, path: str) -> BoostedClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        # Bounded by the model's size: rounds x classes x nodes of a tree.
        model = BoostedClassifierModel(self.sparkSession.read.parquet(f"{path}/trees").toPandas())
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
