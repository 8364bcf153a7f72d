"""Source tables of the jobs, read from a folder of Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sensorframe.operators.clean import minute_readings
from sensorframe.session import run_dir, use_utc
from sensorframe.sources import sinks
from sensorframe.sources.readers import read_cohort, read_raw_export, read_table, table_path

RAW = "glucose_records"
COHORT = "cohort"
STORE = "glucose_store"
POSTS = "reading_posts"
MESSAGES = "insight_messages"


def raw_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The device export under its declared schema."""
    use_utc(spark)
    return read_raw_export(spark, table_path(source_dir, RAW))


def cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort under its declared schema."""
    use_utc(spark)
    return read_cohort(spark, table_path(source_dir, COHORT))


def readings(spark: SparkSession, source_dir: str, staged: bool = False) -> DataFrame:
    """Clean per-minute readings: one row per (PatientId, minute), smallest Value.

    ``staged`` stores them once under the work folder, for jobs that use them
    more than once.
    """
    r = minute_readings(raw_export(spark, source_dir))
    if staged:
        return sinks.stage(r, run_dir(spark, "readings"))
    return r


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A named source table with the schema stored in its files."""
    use_utc(spark)
    return read_table(spark, source_dir, name)


# Raise this when stored features or models must be computed anew.
STORED_VERSION = 2


def source_tag(spark: SparkSession, source_dir: str, names=(RAW, COHORT)) -> str:
    """Short fingerprint of source tables: path, total size and latest modification time.

    Stored results keyed by it are reused only while their inputs are unchanged.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = [source_dir.rstrip("/"), f"version:{STORED_VERSION}"]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{name}:absent")
            continue
        summary = fs.getContentSummary(path)
        latest = max(int(s.getModificationTime()) for s in fs.listStatus(path))
        parts.append(f"{name}:{summary.getLength()}:{latest}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
