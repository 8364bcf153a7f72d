"""Jobs that describe readings for clinics: episodes, a typical day, comparisons in the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.operators.cohort import with_age_group
from sensorframe.operators.events import range_events
from sensorframe.operators.thresholds import exact_quantiles
from sensorframe.plans import tables

S, T, V = spec.SUBJECT, spec.TIME, spec.VALUE


def _beyond() -> list:
    """Counts of readings below and above the healthy range."""
    return [F.count_if(F.col(V) < spec.LOWER_LIMIT).alias("below"), F.count_if(F.col(V) > spec.UPPER_LIMIT).alias("above")]


def glycemic_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every episode of low or high glucose with its start, length and most extreme value."""
    return range_events(tables.readings(spark, source_dir))


def ambulatory_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject and clock hour: the spread of glucose over all days."""
    readings = tables.readings(spark, source_dir, staged=True).withColumn("hour", F.hour(T))
    keys = [S, "hour"]
    spread = exact_quantiles(readings, keys, V, {f"p{round(100 * q):02d}": q for q in (0.05, 0.25, 0.5, 0.75, 0.95)})
    # Days are counted first, so that a long history is one row per day and hour.
    days = readings.groupBy(*keys, F.to_date(T).alias("day")).agg(*_beyond())
    counts = days.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("below").alias("below"), F.sum("above").alias("above"))
    return spread.join(counts, keys).select(
        *keys, "n_days", F.col("n").alias("n_readings"), "p05", "p25", "p50", "p75", "p95",
        (F.col("below") / F.col("n")).alias("share_below"), (F.col("above") / F.col("n")).alias("share_above"))


def cohort_range_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time below, in and above the healthy range by sex, treatment and age group.

    Readings are reduced to one row per subject first; each subject then counts
    once in every dimension.
    """
    subjects = tables.readings(spark, source_dir).groupBy(F.col(S).alias(spec.USER_ID)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(V).alias("mean"), *_beyond())
    cohort = with_age_group(tables.cohort(spark, source_dir).distinct())

    def level(dimension: str, column: str, levels: list[str] | None = None):
        text = F.col(column).cast("string")
        known = text.isNotNull() if levels is None else text.isin(levels)
        return F.struct(F.lit(dimension).alias("dimension"), F.when(known, text).otherwise("other").alias("level"))

    dimensions = F.array(level("sex", "Gender", spec.SEX_LABELS), level("treatment", "Treatment", spec.TREATMENT_LABELS),
                         level("age_group", "AgeGroup"))
    counted = cohort.select(spec.USER_ID, F.explode(dimensions).alias("d")).join(subjects, spec.USER_ID)
    return counted.groupBy("d.dimension", "d.level").agg(
        F.count(F.lit(1)).alias("n_subjects"), F.sum("n").alias("n_readings"), F.avg("mean").alias("mean_value"),
        F.avg(F.col("below") / F.col("n")).alias("share_below"),
        F.avg((F.col("n") - F.col("below") - F.col("above")) / F.col("n")).alias("share_in_range"),
        F.avg(F.col("above") / F.col("n")).alias("share_above"))
