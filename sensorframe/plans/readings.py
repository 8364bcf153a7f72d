"""Jobs over clean per-minute readings: listings, profiles and ingest checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import calendar_parts as calendar_columns
from sensorframe.operators import clean
from sensorframe.operators.cohort import subject_ids
from sensorframe.plans import tables
from sensorframe.sources.readers import read_readings_fixed_schema as read_fixed
from sensorframe.sources.readers import table_path

S, T, V = spec.SUBJECT, spec.TIME, spec.VALUE


def read_readings_fixed_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export read under the fixed six-column readings schema; absent columns are NULL."""
    return read_fixed(spark, table_path(source_dir, tables.RAW))


def distinct_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (subject, minute, value) triples of valid readings."""
    return clean.distinct_readings(tables.raw_export(spark, source_dir))


def sort_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean per-minute readings in subject and time order (a distributed range sort)."""
    return tables.readings(spark, source_dir).orderBy(S, T)


def subject_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject: reading count, first and last time, mean, min and max value."""
    r = tables.readings(spark, source_dir)
    v = F.col(V).cast("double")
    return r.groupBy(S).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(T).alias("first_time"),
        F.max(T).alias("last_time"),
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean reading with its UTC date, month and clock time."""
    r = tables.readings(spark, source_dir)
    return r.select(S, T, V, *calendar_columns(T))


def ingest_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows lost at each ingest step, by reason."""
    return clean.drop_report(tables.raw_export(spark, source_dir), tables.cohort(spark, source_dir))


def distinct_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subject of the export, its raw row count and whether the cohort knows it."""
    raw = tables.raw_export(spark, source_dir)
    counts = raw.where(F.col(S).isNotNull()).groupBy(S).agg(F.count(F.lit(1)).alias("raw_rows"))
    known = (
        tables.cohort(spark, source_dir).where(F.col(spec.USER_ID).isNotNull())
        .select(F.col(spec.USER_ID).alias(S)).distinct().withColumn("_known", F.lit(True))
    )
    return counts.join(known, S, "left").select(
        S, "raw_rows", F.coalesce(F.col("_known"), F.lit(False)).alias("in_cohort"))


def approx_distinct_subjects_daily(spark: SparkSession, source_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact count of valid readings and a HyperLogLog count of subjects."""
    valid = clean.valid_readings(tables.raw_export(spark, source_dir))
    return valid.groupBy(F.to_date(T).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct(S, rsd).cast("double").alias("n_subjects"),
    )


def subject_lookup(spark: SparkSession, source_dir: str, ids: Sequence[int] = (1,)) -> DataFrame:
    """All clean readings of the subjects named by numeric id, tagged with that id.

    The raw rows are narrowed to those subjects before they are cleaned, so that
    no other subject's readings are shuffled.
    """
    wanted = subject_ids(tables.cohort(spark, source_dir)).where(
        F.col(spec.SUBJECT_ID).isin([int(i) for i in ids]))
    wanted = wanted.withColumnRenamed(spec.USER_ID, S)
    raw = tables.raw_export(spark, source_dir).join(wanted.select(S), S, "left_semi")
    return clean.minute_readings(raw).join(wanted, S).select(
        spec.SUBJECT_ID, S, T, V)
