"""Stored tables: refreshing part of one, and replacing published ones."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from sensorframe.plans import pipeline, stored, tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rounded(df):
    """Sums may differ in their last digits with the order of rows."""
    return df.select([F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_refreshed_table_equals_a_new_one(spark, small_dir):
    found = stored.refresh_feature_table(spark, small_dir).persist()
    whole = pipeline.FeaturePipeline(spark, small_dir).features()
    assert same_rows(rounded(found.drop("refreshed")), rounded(whole))
    assert {r[0] for r in found.select("refreshed").distinct().collect()} <= {0, 1}
    # A second run renews the same subjects and changes no row.
    assert same_rows(rounded(stored.refresh_feature_table(spark, small_dir)), rounded(found))
