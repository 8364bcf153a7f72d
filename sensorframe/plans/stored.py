"""Jobs that keep stored tables up to date for those who read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import is_valid_value
from sensorframe.plans import pipeline, tables
from sensorframe.plans.pipeline import FeaturePipeline
from sensorframe.session import work_dir
from sensorframe.sources import versions

ID, S, SPLIT, T, V = spec.SUBJECT_ID, spec.SUBJECT, spec.SPLIT, spec.TIME, spec.VALUE
FEATURES = "features"
STAGES = ["readings", "filled", FEATURES]


def publish_stage_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish the split readings, the filled series and the feature table, and count what readers see.

    The three tables under ``target`` (by default a folder in the shared work
    folder) replace those of the last run together; :func:`versions.read` reads
    them.
    """
    target = target or work_dir(spark, "published")
    run = FeaturePipeline(spark, source_dir)
    splits = run.splits()
    filled = pipeline.store_splits(pipeline.filled_series(splits), f"{run.root}/filled", clustered=False)
    versions.publish(spark, target, {
        "readings": splits.select(ID, S, T, V, SPLIT),
        "filled": filled.select(T, ID, SPLIT, V, spec.FILLED),
        FEATURES: pipeline.feature_table(filled, run.cohort()),
    }, SPLIT)
    counts = [versions.read(spark, target, name).groupBy(F.lit(name).alias("table_name"), SPLIT).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(ID).alias("n_subjects")) for name in STAGES]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def refresh_features(spark: SparkSession, root: str, raw: DataFrame, arrivals: DataFrame, cohort: DataFrame) -> DataFrame:
    """Renew the stored features of all subjects with valid ``arrivals``; returns their ids.

    ``raw`` holds all readings, the arrivals among them.  An arrival may move
    splits, chunks and thresholds, so all rows of its subject are computed anew.
    Of the stored table only the parts with such subjects are written again,
    with the other subjects' rows as they are.
    """
    valid = F.col(S).isNotNull() & F.col(T).isNotNull() & is_valid_value(V)
    pairs = cohort.select(ID, spec.USER_ID).distinct()
    touched = pairs.join(arrivals.where(valid).select(F.col(S).alias(spec.USER_ID)).distinct(), spec.USER_ID, "left_semi")
    touched = touched.select(ID).distinct().persist()
    parts = {r[0] for r in touched.select(versions.part_of(ID)).distinct().collect()}
    if parts:
        users = pairs.join(touched, ID, "left_semi").select(F.col(spec.USER_ID).alias(S)).distinct()
        renewed = FeaturePipeline(spark, "", raw=raw.join(users, S, "left_semi"), cohort=cohort).features()
        others = versions.read(spark, root, FEATURES, parts).join(touched, ID, "left_anti")
        rows = others.unionByName(renewed.join(touched, ID, "left_semi"))
        versions.write_parts(spark, root, FEATURES, rows, ID, parts)
    return touched


def refresh_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature table after the latest day's uploads; ``refreshed`` marks renewed subjects.

    The table is first built from all earlier uploads if it isn't stored yet.
    """
    raw, cohort = tables.raw_export(spark, source_dir), tables.cohort(spark, source_dir)
    # The latest day is one value, so that both filters reach the scan.
    latest = raw.agg(F.max("IngestionDate")).first()[0]
    root = work_dir(spark, "feature-store", tables.source_tag(spark, source_dir))
    if not versions.current(spark, root):
        earlier = FeaturePipeline(spark, source_dir, raw=raw.where(F.col("IngestionDate") < F.lit(latest))).features()
        versions.write_parts(spark, root, FEATURES, earlier, ID)
    touched = refresh_features(spark, root, raw, raw.where(F.col("IngestionDate") == F.lit(latest)), cohort)
    marked = touched.withColumn("refreshed", F.lit(1))
    return versions.read(spark, root, FEATURES).join(marked, ID, "left").fillna(0, ["refreshed"]).select(
        *pipeline.FEATURE_COLUMNS, "refreshed")
