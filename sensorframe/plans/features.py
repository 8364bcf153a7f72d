"""Jobs computing chunk features of clean readings and of the even grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.operators import chunks, grid
from sensorframe.plans import tables

S, T, V, C = spec.SUBJECT, spec.TIME, spec.VALUE, spec.CHUNK


def _reading_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    return chunks.chunk_features(tables.readings(spark, source_dir, staged=True), [S], T, V, spec.CHUNK_SIZE)


def chunk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve summary statistics per subject and 288-reading chunk."""
    return _reading_chunks(spark, source_dir).select(S, C, *chunks.SUMMARY_COLUMNS)


def chunk_poincare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short- and long-term variability and their ratio per subject and chunk."""
    return _reading_chunks(spark, source_dir).select(S, C, *chunks.POINCARE_COLUMNS)


def chunk_sample_entropy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample entropy (m = 4) per subject and chunk."""
    return _reading_chunks(spark, source_dir).select(S, C, "SampleEntropy")


def chunk_permutation_entropy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised permutation entropy (order 4) per subject and chunk."""
    return _reading_chunks(spark, source_dir).select(S, C, "PermutationEntropy")


def chunk_time_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly (12-reading) time in range per subject."""
    return chunks.chunk_time_in_range(tables.readings(spark, source_dir, staged=True), [S], T, V, spec.HOURLY_CHUNK)


def lag_features(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """Per reading, the values and hourly statistics of the k readings before it."""
    return chunks.lag_features(tables.readings(spark, source_dir, staged=True), k, [S], T, V, spec.HOURLY_CHUNK)


def night_variability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Night-time Poincare variability per subject and calendar month."""
    return chunks.night_poincare(tables.readings(spark, source_dir, staged=True), S, T, V)


def resample_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Even 5-minute series per subject: first valid reading per bucket, mean in gaps."""
    return grid.resample_first(tables.raw_export(spark, source_dir), [S], T, V, spec.STEP_MINUTES)


def even_grid_out_of_range_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunk out-of-range counts and trend label on the even resampled series."""
    even = grid.resample_first(tables.raw_export(spark, source_dir), [S], T, V, spec.STEP_MINUTES)
    counts = chunks.out_of_range_counts(even, [S], "bucket_start", V, spec.CHUNK_SIZE)
    return chunks.chunk_change(counts, [S]).select(
        S, C, "n_rows", "CountAbove", "CountBelow", "TotalOutOfRange", "DiffPrevious", "target")


def store_subject_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject of the app's store: stored rows, lowest and highest value, first and last time."""
    store = tables.table(spark, source_dir, tables.STORE)
    return store.groupBy(S).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(V).alias("min_value"), F.max(V).alias("max_value"),
        F.min(T).alias("first_time"), F.max(T).alias("last_time"),
    )
