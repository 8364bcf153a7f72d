"""Continuous ingest of the raw export into clean per-minute readings.

Files of the export are read as a stream in arrival order.  Each micro-batch
cleans its rows and reduces them to the smallest value per (subject, minute);
the slices are merged with the same minimum, so a reading that arrives weeks
late still lands in its minute and the result does not depend on how the
input was cut into batches.  No watermark is used: late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorframe import spec
from sensorframe.operators.clean import minute_readings
from sensorframe.sources.schemas import RAW_EXPORT_SCHEMA
from sensorframe.streaming import logged_table

READINGS_SCHEMA = T.StructType([
    T.StructField(spec.SUBJECT, T.StringType()),
    T.StructField(spec.TIME, T.TimestampType()),
    T.StructField(spec.VALUE, T.FloatType()),
])


def merge_minutes(slices: DataFrame) -> DataFrame:
    """Merge per-batch slices: the smallest value per (subject, minute)."""
    return slices.groupBy(spec.SUBJECT, spec.TIME).agg(F.min(spec.VALUE).alias(spec.VALUE))


def start_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        glob: str | None = None, files_per_batch: int = 1000, available_now: bool = True):
    """Start the stream from the export folder ``source`` into ``table``.

    Progress lives in ``checkpoint``; a restarted query resumes after the last
    committed batch.  Returns the running ``StreamingQuery``.
    """
    reader = spark.readStream.schema(RAW_EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        logged_table.write_slice(minute_readings(batch), table, batch_id, merge_minutes)

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_readings(spark: SparkSession, table: str) -> DataFrame:
    """The clean per-minute readings as of the last committed batch."""
    return merge_minutes(logged_table.read_slices(spark, table, READINGS_SCHEMA))
