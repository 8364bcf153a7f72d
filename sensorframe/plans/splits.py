"""Jobs of the split feature pipeline: ingest, fill, flag, chunk, features, scaling.

The model-input jobs (scaling, assembly, folds) read the stored feature table,
which is built once per version of the source tables and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.operators import split as split_ops
from sensorframe.operators.chunks import SUMMARY_COLUMNS, night_poincare
from sensorframe.operators.scale import global_standard_scale as global_scale
from sensorframe.plans import pipeline, tables
from sensorframe.plans.pipeline import FeaturePipeline
from sensorframe.session import run_dir, use_utc
from sensorframe.sources import sinks
from sensorframe.sources.readers import read_csv_cohort, read_csv_readings

S, ID, SPLIT, T, V, C = spec.SUBJECT, spec.SUBJECT_ID, spec.SPLIT, spec.TIME, spec.VALUE, spec.CHUNK


def ingest_split_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw export plus cohort to clean, numbered, chronologically split readings.

    The three split tables are written clustered by subject and read back.
    """
    return FeaturePipeline(spark, source_dir, clustered=True).splits().select(ID, S, T, V, SPLIT)


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of :func:`ingest_split_readings` from a folder of CSV files.

    The folder holds the export as files with ``glucose_records`` in their names
    and the cohort as ``cohort.csv``.  Other files there are not read.
    """
    use_utc(spark)
    run = FeaturePipeline(spark, folder, clustered=True, raw=read_csv_readings(spark, folder),
                          cohort=read_csv_cohort(spark, folder))
    return run.splits().select(ID, S, T, V, SPLIT)


def trim_leading_rows(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """The train split without each subject's first k rows, written as a new train table."""
    splits = FeaturePipeline(spark, source_dir, clustered=True).splits()
    train = splits.where(F.col(SPLIT) == "train").select(ID, S, T, V)
    trimmed = split_ops.trim_leading_rows(train, [ID], T, k)
    path = run_dir(spark, "train-trimmed")
    sinks.write_keyed_parquet(trimmed, path, [ID], [T])
    return spark.read.parquet(path).select(ID, S, T, V)


def fill_split_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each split series on a 5-minute grid with mean-filled gaps, stored per split."""
    return FeaturePipeline(spark, source_dir, clustered=True).filled()


def flag_filled_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled series flagged against each (subject, split) personal range."""
    return pipeline.flagged_series(FeaturePipeline(spark, source_dir).filled())


def daily_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject, split and UTC day: grid rows, filled rows and the measured mean."""
    filled = FeaturePipeline(spark, source_dir).filled()
    is_filled = F.col(spec.FILLED) == 1.0
    return filled.groupBy(ID, SPLIT, F.to_date(T).alias("GlucoseDisplayDate")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_filled).alias("n_filled"),
        F.avg(F.when(~is_filled, F.col(V))).alias("mean_value"),
    ).withColumn("filled_share", F.col("n_filled") / F.col("n_rows")).select(
        ID, SPLIT, "GlucoseDisplayDate", "n_rows", "n_filled", "filled_share", "mean_value")


def chunk_out_of_range_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject, split and 288-row chunk: out-of-range counts, change and trend."""
    return pipeline.out_of_range_summary(FeaturePipeline(spark, source_dir).filled())


def build_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model input table, written clustered by subject and read back."""
    feats = FeaturePipeline(spark, source_dir).features()
    path = run_dir(spark, "feature-table")
    sinks.write_keyed_parquet(feats, path, [ID], [SPLIT, C])
    return spark.read.parquet(path).select(*pipeline.FEATURE_COLUMNS)


def resume_feature_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table, reused when a complete stored copy exists."""
    return pipeline.resume_features(spark, source_dir)


def subject_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17 numeric features standardised within each subject and split."""
    feats = pipeline.resume_features(spark, source_dir)
    return pipeline.scaled_features(feats).select(ID, SPLIT, C, *spec.SCALED_FEATURES)


def global_standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17 numeric features standardised over the whole table."""
    feats = pipeline.resume_features(spark, source_dir)
    return global_scale(feats, spec.NUMERIC_FEATURES, "z_").select(
        ID, SPLIT, C, *[f"z_{c}" for c in spec.NUMERIC_FEATURES], "DiffPrevious")


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 31-wide model vector per chunk, skipping incomplete rows."""
    return pipeline.model_vectors(pipeline.resume_features(spark, source_dir))


def train_val_folds(spark: SparkSession, source_dir: str, folds: int = spec.FOLDS) -> DataFrame:
    """Train and val chunks with a fold that keeps each subject within one fold."""
    feats = pipeline.resume_features(spark, source_dir)
    return feats.where(F.col(SPLIT).isin("train", "val")).select(
        ID, SPLIT, C, F.pmod(F.col(ID), F.lit(folds)).cast("int").alias("fold"))


def latest_chunk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subject's highest test chunk with its count, change and trend."""
    summary = chunk_out_of_range_summary(spark, source_dir).where(F.col(SPLIT) == "test")
    last = summary.groupBy(ID).agg(
        F.max_by(F.struct(C, "TotalOutOfRange", "DiffPrevious", "target"), F.col(C)).alias("_l"))
    return last.select(ID, "_l.*")


def latest_chunk_insight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subject's latest chunk with the display headline of its observed class.

    One headline per class is kept (the lowest message id), so the lookup has
    at most three rows and never adds rows.
    """
    latest = latest_chunk(spark, source_dir)
    messages = tables.table(spark, source_dir, tables.MESSAGES)
    headlines = messages.where(F.col("kind") == "headline").groupBy("target_class").agg(
        F.min_by("message", "message_id").alias("headline"))
    return latest.join(headlines, latest["target"] == headlines["target_class"], "left").select(
        ID, C, "target", "headline")


def chunk_summary_sign_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunk statistics with a trend class in which any change of the count matters."""
    change = F.coalesce(F.col("DiffPrevious"), F.lit(0))
    return pipeline.resume_features(spark, source_dir).select(
        ID, SPLIT, C, *SUMMARY_COLUMNS, "DiffPrevious", F.signum(change).cast("int").alias("target"))


def night_variability_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Night-time Poincare variability per subject, split and month of the filled series.

    Filled nights are constant: deviations below 0.00001 are rounding noise and count as 0.
    """
    found = night_poincare(FeaturePipeline(spark, source_dir).filled(), [ID, SPLIT], T, V)
    short, long_ = (F.when(F.col(c) < 1e-5, 0.0).otherwise(F.col(c)) for c in ("SleepSDShort", "SleepSDLong"))
    ratio = F.when(F.col("SleepSDLong") >= 1e-5, short / long_).when(F.col("SleepSDLong").isNotNull(), 0.0)
    return found.select(ID, SPLIT, "Date", short.alias("SleepSDShort"), long_.alias("SleepSDLong"),
                        ratio.alias("SleepSDRatio"))
