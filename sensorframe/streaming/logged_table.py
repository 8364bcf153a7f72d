"""A table updated by streaming micro-batches without a transactional format.

Each micro-batch writes its slice into a new attempt folder.  A batch that
Spark replays after a failure writes another attempt instead of touching the
earlier one; readers take exactly one complete attempt per batch (the newest
whose commit marker exists), so together with the stream checkpoint every
batch counts once.  Slices hold per-key partial results of an associative,
commutative merge (minimum, latest-wins), so the current table is the merge of
all slices, whatever the batch boundaries were.

After every ``FAN`` batches their slices are merged into one of the next level,
``FAN`` of those into one of the level above, and so on.  A read opens fewer
than ``FAN`` slices of each level, and a row is rewritten once a level, however
many batches have run.  The folders are ``<table>/level=<l>/first=<batch>/attempt=<stamp>``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorframe.sources.sinks import is_complete, list_dirs

FAN = 8
# Enough for two billion batches.
TOP_LEVEL = 10


def _folder(table: str, level: int, first: int) -> str:
    return f"{table.rstrip('/')}/level={level}/first={first}"


def _newest_attempt(spark: SparkSession, folder: str) -> str | None:
    return next((a for a in reversed(list_dirs(spark, folder)) if is_complete(spark, a)), None)


def _write_attempt(df: DataFrame, folder: str) -> None:
    df.write.parquet(f"{folder}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def write_slice(df: DataFrame, table: str, batch_id: int,
                merge: Callable[[DataFrame], DataFrame] = lambda slices: slices) -> None:
    """Write one attempt of a micro-batch's slice and merge the slices that are due."""
    spark, end = df.sparkSession, int(batch_id) + 1
    _write_attempt(df, _folder(table, 0, end - 1))
    for level in range(1, TOP_LEVEL + 1):
        if end % FAN ** level:
            break
        first = end - FAN ** level
        slices = spark.read.schema(df.schema).parquet(*slice_paths(spark, table, first, level - 1))
        _write_attempt(merge(slices), _folder(table, level, first))


def slice_paths(spark: SparkSession, table: str, first: int = 0, top_level: int = TOP_LEVEL) -> list[str]:
    """The fewest complete slices that hold every batch from ``first`` on once.

    Batches are numbered without gaps, so the first one without a complete
    slice ends the table.
    """
    paths, levels = [], range(top_level, -1, -1)
    while True:
        found = ((level, _newest_attempt(spark, _folder(table, level, first)))
                 for level in levels if first % FAN ** level == 0)
        level, path = next((f for f in found if f[1]), (0, None))
        if path is None:
            return paths
        paths.append(path)
        first += FAN ** level


def read_slices(spark: SparkSession, table: str, schema) -> DataFrame:
    """All committed slices of a table, or an empty table before the first batch."""
    paths = slice_paths(spark, table)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
