"""Jobs on the web app's stored readings and its create/update requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.operators import store as store_ops
from sensorframe.plans import tables
from sensorframe.session import run_dir


def validate_reading_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request with whether it is accepted and why not."""
    posts = tables.table(spark, source_dir, tables.POSTS)
    return store_ops.validate_posts(posts).select("request_id", "accepted", "reject_reason")


def apply_reading_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored readings after all valid requests, later arrivals winning.

    Rejected requests go to a quarantine table; the updated store is written
    as a new table and read back.
    """
    store = tables.table(spark, source_dir, tables.STORE)
    posts = tables.table(spark, source_dir, tables.POSTS)
    updated, rejected = store_ops.apply_posts(store, posts)
    root = run_dir(spark, "store")
    rejected.write.parquet(f"{root}/quarantine")
    updated.write.parquet(f"{root}/readings")
    return spark.read.parquet(f"{root}/readings").select(*store_ops.STORE_COLUMNS)
