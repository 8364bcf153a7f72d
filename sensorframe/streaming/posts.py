"""Continuous application of create/update requests to the stored readings.

Requests are read as a stream.  Each micro-batch validates its requests,
quarantines the rejected ones with their reason, and keeps, per reading key,
the batch's winning request (latest arrival, then highest request number).
Winners of all batches merge by the same rule, so a request that arrives
after a later-received one for the same key never overrides it, and nothing
is dropped for lateness.  The stored readings are the starting state; the
current store is that state with every winning key replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorframe import spec
from sensorframe.operators import store as store_ops
from sensorframe.sources.schemas import POSTS_SCHEMA
from sensorframe.streaming import logged_table

WINNER_SCHEMA = T.StructType([
    T.StructField(spec.SUBJECT, T.StringType()),
    T.StructField(spec.TIME, T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField(spec.VALUE, T.IntegerType()),
])


def start_posts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       glob: str | None = None, files_per_batch: int = 1000, available_now: bool = True):
    """Start the request stream from folder ``source``; outputs go under ``out``.

    ``out/winners`` holds the per-batch winners and ``out/quarantine`` the
    rejected requests.  Returns the running ``StreamingQuery``.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    posts = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = store_ops.validate_posts(batch).persist()
        try:
            logged_table.write_slice(checked.where(~F.col("accepted")).drop("accepted"),
                                     f"{out}/quarantine", batch_id)
            logged_table.write_slice(store_ops.winning_posts(checked.where(F.col("accepted"))),
                                     f"{out}/winners", batch_id, store_ops.winning_posts)
        finally:
            checked.unpersist()

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_store(spark: SparkSession, store: DataFrame, out: str) -> DataFrame:
    """The stored readings with all winners committed so far applied."""
    slices = logged_table.read_slices(spark, f"{out}/winners", WINNER_SCHEMA)
    winners = store_ops.winning_posts(slices)
    return store_ops.apply_winners(store, winners).select(*store_ops.STORE_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The rejected requests with their reason, one committed attempt per batch."""
    schema = T.StructType([*POSTS_SCHEMA.fields, T.StructField("reject_reason", T.StringType())])
    return logged_table.read_slices(spark, f"{out}/quarantine", schema)
