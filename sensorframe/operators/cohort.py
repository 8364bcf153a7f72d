"""Cohort encoding: age groups, category indexes, one-hot vectors, indicators.

The cohort has one row per subject, so it is a small dimension table; its
joins to reading-level tables are left to Spark's size-checked broadcast
(adaptive execution) with a skew-splitting shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import age_group

CATEGORY_COLUMNS = ["Gender", "Treatment", "AgeGroup"]


def subject_ids(cohort: DataFrame, user_id: str = spec.USER_ID,
                subject_id: str = spec.SUBJECT_ID) -> DataFrame:
    """Distinct (text id, numeric id) pairs of the cohort."""
    return (
        cohort.where(F.col(user_id).isNotNull() & F.col(subject_id).isNotNull())
        .select(user_id, subject_id).distinct()
    )


def attach_subject_id(readings: DataFrame, cohort: DataFrame, subject: str = spec.SUBJECT,
                      user_id: str = spec.USER_ID, subject_id: str = spec.SUBJECT_ID) -> DataFrame:
    """Inner join of readings to the cohort's id pairs on text id, exactly.

    Subjects outside the cohort vanish; a text id with two numeric ids gives a
    row for each.
    """
    ids = subject_ids(cohort, user_id, subject_id).withColumnRenamed(user_id, subject)
    return readings.join(ids, subject, "inner")


def with_age_group(cohort: DataFrame) -> DataFrame:
    return cohort.withColumn("AgeGroup", age_group("Age"))


def encode_cohort(cohort: DataFrame) -> DataFrame:
    """Distinct cohort rows with AgeGroup and the 14 0/1 indicator columns.

    An indicator is 1 when the raw text equals its label exactly; other
    spellings, case or spaces give 0, as does NULL.
    """
    c = with_age_group(cohort.distinct())
    inds = []
    for label, name in zip(spec.SEX_LABELS, spec.SEX_INDICATORS):
        inds.append(F.coalesce((F.col("Gender") == label).cast("int"), F.lit(0)).alias(name))
    for label, name in zip(spec.TREATMENT_LABELS, spec.TREATMENT_INDICATORS):
        inds.append(F.coalesce((F.col("Treatment") == label).cast("int"), F.lit(0)).alias(name))
    for label, name in zip(spec.AGE_GROUPS, spec.AGE_INDICATORS):
        inds.append(F.coalesce((F.col("AgeGroup") == label).cast("int"), F.lit(0)).alias(name))
    return c.select(spec.SUBJECT_ID, spec.USER_ID, "AgeGroup", *inds)


def index_categories(cohort: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Index each category by falling frequency, then by text, from 0.

    One row per (column, non-NULL value) with its count ``n`` and ``idx``;
    this is the order a frequency-ordered string indexer assigns.  The window
    runs over the small table of distinct values.
    """
    c = with_age_group(cohort.distinct()).withColumn("AgeGroup", F.col("AgeGroup").cast("string"))
    long = c.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column"), F.col(col).cast("string").alias("value")) for col in columns
    ])).alias("_kv")).select("_kv.column", "_kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def _set_at(idx: F.Column):
    """Element function putting 1.0 at position ``idx`` of an array of zeros."""
    def put(x, i):
        return F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0))
    return put


def one_hot_vectors(cohort: DataFrame, indexes: DataFrame, columns=CATEGORY_COLUMNS,
                    names=("sex_vec", "treatment_vec", "age_group_vec")) -> DataFrame:
    """Per distinct cohort row, one-hot arrays that drop the last category.

    A column with k indexed values gives k - 1 positions: 1.0 at the row's
    index, 0.0 elsewhere; the last value and NULL give all zeros.  ``indexes``
    is the output of :func:`index_categories`, one row per category value;
    free text can hold many, so Spark decides by size how to join them.
    """
    c = with_age_group(cohort.distinct()).withColumn("AgeGroup", F.col("AgeGroup").cast("string"))
    sizes = indexes.groupBy().agg(
        *[F.count_if(F.col("column") == col).alias(f"_k_{col}") for col in columns]
    ).withColumn("_one", F.lit(0))
    out = c.withColumn("_one", F.lit(0)).join(F.broadcast(sizes), "_one").drop("_one")
    for col in columns:
        lookup = indexes.where(F.col("column") == col).select(
            F.col("value").alias(f"_v_{col}"), F.col("idx").alias(f"_i_{col}"))
        out = out.join(lookup, F.col(col) == F.col(f"_v_{col}"), "left")
    vecs = []
    for col, name in zip(columns, names):
        zeros = F.array_repeat(F.lit(0.0), F.greatest(F.col(f"_k_{col}") - 1, F.lit(0)).cast("int"))
        vecs.append(F.transform(zeros, _set_at(F.col(f"_i_{col}"))).alias(name))
    return out.select(spec.SUBJECT_ID, spec.USER_ID, *vecs)
