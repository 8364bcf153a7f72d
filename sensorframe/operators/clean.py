"""Cleaning and de-duplication of raw readings.

The export repeats readings heavily: posts are re-sent, files re-exported, and
one long-enrolled subject re-uploads the same stretches many times.  All
de-duplication here is an aggregation keyed on (subject, minute), so Spark
combines copies map-side before the shuffle and the hot subject's repeats
never reach a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import is_valid_value, truncate_to_minute


def valid_readings(raw: DataFrame, subject: str = spec.SUBJECT, ts: str = spec.TIME,
                   value: str = spec.VALUE, since=None) -> DataFrame:
    """Rows with a subject, a time and a usable value (not NULL, not NaN, above 0).

    ``since`` optionally drops readings before a start time.
    """
    cond = F.col(subject).isNotNull() & F.col(ts).isNotNull() & is_valid_value(value)
    if since is not None:
        cond = cond & (F.col(ts) >= F.lit(since).cast("timestamp"))
    return raw.where(cond)


def minute_readings(raw: DataFrame, subject: str = spec.SUBJECT, ts: str = spec.TIME,
                    value: str = spec.VALUE) -> DataFrame:
    """Clean per-minute readings: one row per (subject, minute), the smallest value.

    Times are cut to the minute first, so a second reading later in the same
    minute collapses onto the first.
    """
    return (
        valid_readings(raw, subject, ts, value)
        .select(subject, truncate_to_minute(ts).alias(ts), value)
        .groupBy(subject, ts)
        .agg(F.min(value).alias(value))
    )


def distinct_readings(raw: DataFrame, subject: str = spec.SUBJECT, ts: str = spec.TIME,
                      value: str = spec.VALUE) -> DataFrame:
    """Whole-row distinct of valid readings after cutting times to the minute.

    Two different values in one subject-minute both survive.
    """
    return (
        valid_readings(raw, subject, ts, value)
        .select(subject, truncate_to_minute(ts).alias(ts), value)
        .distinct()
    )


def drop_report(raw: DataFrame, cohort: DataFrame, subject: str = spec.SUBJECT,
                ts: str = spec.TIME, value: str = spec.VALUE,
                user_id: str = spec.USER_ID) -> DataFrame:
    """Count raw rows lost at each ingest step, by the first reason that applies.

    Reasons, in order: no_subject, no_time, no_value (NULL or NaN),
    not_positive, duplicate_minute (a second valid row in one subject-minute),
    not_in_cohort; survivors are ``kept``.  Every stage is an aggregate, so the
    counts come from partial sums rather than per-row windows.
    """
    v = F.col(value)
    reason = (
        F.when(F.col(subject).isNull(), "no_subject")
        .when(F.col(ts).isNull(), "no_time")
        .when(v.isNull() | F.isnan(v), "no_value")
        .when(v <= 0, "not_positive")
    )
    tagged = raw.select(subject, ts, value, reason.alias("reason"))
    invalid = (
        tagged.where(F.col("reason").isNotNull())
        .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    minutes = (
        tagged.where(F.col("reason").isNull())
        .groupBy(subject, truncate_to_minute(ts).alias("_minute"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_subject = minutes.groupBy(subject).agg(
        F.count(F.lit(1)).alias("_survivors"),
        F.sum(F.col("_copies") - 1).alias("_duplicates"),
    )
    known = cohort.where(F.col(user_id).isNotNull()).select(F.col(user_id).alias(subject)).distinct()
    marked = per_subject.join(known.withColumn("_known", F.lit(True)), subject, "left")
    survivors = marked.select(
        F.when(F.col("_known"), "kept").otherwise("not_in_cohort").alias("reason"),
        F.col("_survivors").alias("n_rows"),
    )
    duplicates = marked.select(F.lit("duplicate_minute").alias("reason"),
                               F.col("_duplicates").alias("n_rows"))
    return (
        invalid.unionByName(survivors).unionByName(duplicates)
        .groupBy("reason").agg(F.sum("n_rows").cast("long").alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )
