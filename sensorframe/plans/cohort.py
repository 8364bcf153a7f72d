"""Jobs encoding the cohort and joining demographics to chunk summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe import spec
from sensorframe.operators import cohort as cohort_ops
from sensorframe.plans import features, tables
from sensorframe.session import run_dir

S, ID, C = spec.SUBJECT, spec.SUBJECT_ID, spec.CHUNK


def encode_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort with age group and 0/1 indicators; the encoded table is stored and reread."""
    encoded = cohort_ops.encode_cohort(tables.cohort(spark, source_dir))
    path = run_dir(spark, "encoded-cohort")
    encoded.write.parquet(path)
    return spark.read.parquet(path)


def index_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sex, treatment and age-group values numbered by falling frequency."""
    return cohort_ops.index_categories(tables.cohort(spark, source_dir))


def one_hot_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort subject, one-hot arrays that leave out the last category."""
    c = tables.cohort(spark, source_dir)
    return cohort_ops.one_hot_vectors(c, cohort_ops.index_categories(c))


def attach_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunk summaries left-joined to the encoded cohort on the text id."""
    summary = features.chunk_summary(spark, source_dir).select(S, C, "TotalOutOfRange")
    encoded = cohort_ops.encode_cohort(tables.cohort(spark, source_dir))
    joined = summary.join(encoded.withColumnRenamed(spec.USER_ID, S), S, "left")
    return joined.select(S, C, ID, "TotalOutOfRange", "AgeGroup", *spec.INDICATORS)
