"""The feature pipeline: split, fill, flag, chunk and assemble per-subject series.

    raw export + cohort -> clean per-minute readings -> subject ids
      -> chronological split -> 5-minute gap fill -> personal-range flags
      -> 288-row chunks -> features, change and trend -> demographics
      -> per-subject scaling -> model vector

Each stage is a lazy DataFrame; stages that a job must keep are written as
Parquet tables (clustered by subject where a job publishes them) and read back,
which also cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe import spec
from sensorframe.operators import chunks, cohort as cohort_ops, grid, split as split_ops
from sensorframe.operators.clean import minute_readings
from sensorframe.operators.scale import assemble_array, subject_zscore
from sensorframe.operators.sequence import attach_per_series
from sensorframe.operators.thresholds import personal_range, range_flags
from sensorframe.plans import tables
from sensorframe.session import run_dir, work_dir
from sensorframe.sources import sinks

ID, SPLIT, T, V, C = spec.SUBJECT_ID, spec.SPLIT, spec.TIME, spec.VALUE, spec.CHUNK
GROUP = [ID, SPLIT]
FEATURE_COLUMNS = [ID, SPLIT, C, *spec.NUMERIC_FEATURES, *spec.INDICATORS, "DiffPrevious", "target"]


def split_readings(raw: DataFrame, cohort: DataFrame) -> DataFrame:
    """Clean per-minute readings numbered by the cohort and split chronologically."""
    numbered = cohort_ops.attach_subject_id(minute_readings(raw), cohort)
    return split_ops.chronological_split(numbered, [ID], T).select(ID, spec.SUBJECT, T, V, SPLIT)


def store_splits(df: DataFrame, path: str, clustered: bool = True) -> DataFrame:
    """Write one table per split (``split=<name>`` folders) and reread it.

    ``clustered`` range-partitions the rows by (subject, time) first, so each
    subject's readings sit in few sorted files; an intermediate copy that is
    only read back whole skips that extra sampling pass.
    """
    if clustered:
        sinks.write_keyed_parquet(df, path, [ID], [T], partition_by=[SPLIT])
    else:
        df.write.partitionBy(SPLIT).parquet(path)
    return df.sparkSession.read.parquet(path)


def filled_series(splits: DataFrame) -> DataFrame:
    """Each (subject, split) series on a 5-minute grid, gaps filled with its mean."""
    return grid.fill_gaps(splits.select(*GROUP, T, V), GROUP, T, V, spec.STEP_MINUTES).select(
        T, ID, SPLIT, V, spec.FILLED)


def flagged_series(filled: DataFrame) -> DataFrame:
    """Filled series with above / below / out-of-range flags against the group's range."""
    ranges = personal_range(filled, GROUP, V).select(*GROUP, "lower", "upper")
    return range_flags(attach_per_series(filled, GROUP, T, ranges), V).select(
        T, ID, SPLIT, V, spec.FILLED, "y_Binary", "is_above", "is_below")


def out_of_range_summary(filled: DataFrame) -> DataFrame:
    """Per (subject, split, chunk): out-of-range counts, change and trend class."""
    counts = chunks.out_of_range_counts(filled, GROUP, T, V, spec.CHUNK_SIZE)
    return chunks.chunk_change(counts, GROUP).select(
        *GROUP, C, "n_rows", "CountAbove", "CountBelow", "TotalOutOfRange", "DiffPrevious", "target")


def feature_table(filled: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per (subject, split, chunk): 17 features, 14 indicators, change and trend."""
    feats = chunks.chunk_features(filled, GROUP, T, V, spec.CHUNK_SIZE)
    feats = chunks.chunk_change(feats, GROUP)
    encoded = cohort_ops.encode_cohort(cohort).select(ID, *spec.INDICATORS)
    return feats.join(encoded, ID, "left").select(*FEATURE_COLUMNS)


def scaled_features(features: DataFrame, fill: float | None = None) -> DataFrame:
    """Feature table plus the 17 per-(subject, split) z-scored columns."""
    return subject_zscore(features, GROUP, spec.NUMERIC_FEATURES, "scaled_", fill)


def model_vectors(features: DataFrame, fill: float | None = None) -> DataFrame:
    """The 31-wide model vector per chunk; rows with a NULL or NaN position skipped."""
    scaled = scaled_features(features, fill)
    return assemble_array(scaled, spec.VECTOR_FEATURES, "features").select(
        ID, SPLIT, C, "features", "DiffPrevious", "target")


class FeaturePipeline:
    """Runs the pipeline over one folder of source tables.

    ``stored=True`` (the default) writes the split and filled tables under
    ``root`` and reads them back: both feed several consumers (the gap fill
    reads the splits three times, flags and chunks read the filled series
    twice), so storing them keeps each raw scan to one and cuts lineage.
    ``raw`` and ``cohort`` replace the folder's tables, to run over a part of them.
    ``stored=False`` keeps every stage in one lazy plan.  ``clustered=True``
    writes the split tables clustered by subject, for jobs that publish them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 stored: bool = True, clustered: bool = False, raw: DataFrame | None = None,
                 cohort: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.stored = stored
        self.clustered = clustered
        self.root = root or run_dir(spark, "features")
        self._raw, self._cohort = raw, cohort

    def raw(self) -> DataFrame:
        return tables.raw_export(self.spark, self.source_dir) if self._raw is None else self._raw

    def cohort(self) -> DataFrame:
        return tables.cohort(self.spark, self.source_dir) if self._cohort is None else self._cohort

    def splits(self) -> DataFrame:
        df = split_readings(self.raw(), self.cohort())
        if self.stored:
            return store_splits(df, f"{self.root}/splits", self.clustered)
        return df

    def filled(self) -> DataFrame:
        df = filled_series(self.splits())
        if self.stored:
            df.write.partitionBy(SPLIT).parquet(f"{self.root}/filled")
            return self.spark.read.parquet(f"{self.root}/filled").select(T, ID, SPLIT, V, spec.FILLED)
        return df

    def features(self) -> DataFrame:
        return feature_table(self.filled(), self.cohort())


def stored_feature_path(spark: SparkSession, source_dir: str) -> str:
    """Location of the stored feature table built from the current tables of ``source_dir``."""
    return work_dir(spark, "feature-tables", tables.source_tag(spark, source_dir))


def resume_features(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Reuse the stored feature table when complete, else build, store and reread it."""
    path = path or stored_feature_path(spark, source_dir)
    return sinks.materialize(spark, path, lambda: FeaturePipeline(spark, source_dir).features(),
                             keys=[ID], order=[SPLIT, C]).select(*FEATURE_COLUMNS)

