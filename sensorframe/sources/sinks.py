"""Writers: keyed Parquet tables, CSV reports and reusable stored tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
MODEL_MARKER = "_complete"


def write_keyed_parquet(df: DataFrame, path: str, keys: Sequence[str],
                        order: Sequence[str] = (), mode: str = "errorifexists",
                        partition_by: Sequence[str] = ()) -> None:
    """Write a table clustered by its key.

    Rows are range-partitioned on (key, order) and sorted within files, so a
    key's rows lie in few, contiguous files; a very long series is split by
    time across several tasks instead of landing in one.  ``mode`` is Spark's
    save mode; the default refuses to replace an existing table.
    """
    out = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report_csv(df: DataFrame, path: str, header_names: Sequence[str] | None = None) -> None:
    """Write a small report table as one CSV file with a header.

    Reports hold one row per model, metric or feature, so one file is enough.
    """
    if header_names:
        df = df.toDF(*header_names)
    df.coalesce(1).write.option("header", True).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a stored table was fully written.

    Spark's file committer writes the ``_SUCCESS`` marker only after every
    task has committed, so a copy left by a stopped run has no marker.
    """
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of a folder, by name; empty when the folder does not exist."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isDirectory())


def new_version(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, root: str, marker: str = "") -> str | None:
    """The newest version folder under ``root`` whose completion marker exists."""
    return next((v for v in reversed(list_dirs(spark, root)) if v.rsplit("/", 1)[-1].startswith("v-")
                 and is_complete(spark, f"{v}/{marker}" if marker else v)), None)


def materialize(spark: SparkSession, root: str, build: Callable[[], DataFrame],
                keys: Sequence[str] = (), order: Sequence[str] = ()) -> DataFrame:
    """Reuse the newest completely written version of a table, or build a new one.

    Each build writes a new version folder under ``root``; a version counts
    only once Spark's committer has written its completion marker.  A version
    left by a stopped run is never read, and never deleted either: the rebuild
    goes to a fresh folder.  The result is always read back from storage,
    which also cuts the lineage of the computation.
    """
    version = latest_complete(spark, root)
    if version is None:
        version = new_version(root)
        df = build()
        if keys:
            write_keyed_parquet(df, version, keys, order)
        else:
            df.write.parquet(version)
    return spark.read.parquet(version)


def stored_model(spark: SparkSession, root: str, fit: Callable, load: Callable):
    """Load the newest completely stored version of a model, or fit and store a new one.

    Returns the model and its folder.  A version is marked complete only after
    the whole model is written; a version left by a stopped run is ignored (not
    deleted), and the refit is stored in a fresh version folder.
    """
    version = latest_complete(spark, root, MODEL_MARKER)
    if version is not None:
        return load(f"{version}/model"), f"{version}/model"
    version = new_version(root)
    model = fit()
    model.write().save(f"{version}/model")
    spark.range(1).write.parquet(f"{version}/{MODEL_MARKER}")
    return model, f"{version}/model"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and continue from the stored copy.

    Used where a plan fans out (several consumers of one expensive input):
    the input is computed once instead of once per consumer, and the stored
    copy cuts the lineage, so a lost executor recomputes from it rather than
    from the raw export.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
