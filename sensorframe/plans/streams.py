"""Jobs that run the streaming ingest and request-apply to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.plans import tables
from sensorframe.session import run_dir, use_utc
from sensorframe.sources.readers import table_path
from sensorframe.streaming import ingest, posts


def _arriving(source_dir: str, name: str) -> str:
    """A pattern that matches just this table, be it a file or a folder of parts.

    A stream cannot start from the plain path of a single file.
    """
    path = table_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export's files into clean per-minute readings; the merged result."""
    use_utc(spark)
    root = run_dir(spark, "ingest-stream")
    q = ingest.start_ingest_stream(spark, _arriving(source_dir, tables.RAW), f"{root}/readings",
                                   f"{root}/checkpoint")
    q.awaitTermination()
    return ingest.current_readings(spark, f"{root}/readings")


def stream_reading_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the requests onto the stored readings; the current store."""
    use_utc(spark)
    root = run_dir(spark, "posts-stream")
    q = posts.start_posts_stream(spark, _arriving(source_dir, tables.POSTS), root, f"{root}/checkpoint")
    q.awaitTermination()
    return posts.current_store(spark, tables.table(spark, source_dir, tables.STORE), root)
