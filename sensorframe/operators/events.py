"""Episodes of a series: runs of readings beyond a limit that last long enough."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.operators.sequence import DAY, index_series, lag_name


def range_events(readings: DataFrame, keys: Sequence[str] = (spec.SUBJECT,), ts: str = spec.TIME,
                 value: str = spec.VALUE, low: float = spec.LOWER_LIMIT, high: float = spec.UPPER_LIMIT,
                 most_gap: int = 15, least_length: int = 15) -> DataFrame:
    """Runs of successive low or high readings, with gaps and lengths in minutes.

    Runs are first cut at day borders, so that rows are only ordered within a
    day; the pieces, far fewer than the readings, are then put together.
    """
    keys = list(keys)

    def kind(v):
        return F.when(v < low, "low").when(v > high, "high")

    rows = index_series(readings.withColumn("_at", F.unix_timestamp(ts)), keys, ts, lags=["_at", value], k=1)
    same = (kind(F.col(value)) == kind(F.col(lag_name(value, 1)))) & (
        F.col("_at") - F.col(lag_name("_at", 1)) <= most_gap * 60)
    rows = rows.select(*keys, ts, value, kind(F.col(value)).alias("kind"), F.date_trunc("day", ts).alias(DAY),
                       (~F.coalesce(same, F.lit(False))).cast("int").alias("_starts"))
    day = Window.partitionBy(*keys, DAY).orderBy(ts)
    pieces = rows.withColumn("_run", F.sum("_starts").over(day)).where("kind is not null").groupBy(
        *keys, DAY, "_run", "kind").agg(
        F.min(ts).alias("start_time"), F.max(ts).alias("end_time"), F.count(F.lit(1)).alias("n_readings"),
        F.max("_starts").alias("_starts"), F.min(value).alias("_least"), F.max(value).alias("_most"))
    runs = pieces.withColumn("_run", F.sum("_starts").over(Window.partitionBy(*keys).orderBy("start_time")))
    events = runs.groupBy(*keys, "_run", "kind").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("n_readings").alias("n_readings"),
        F.when(F.col("kind") == "low", F.min("_least")).otherwise(F.max("_most")).alias("extreme_value"))
    minutes = F.floor((F.unix_timestamp("end_time") - F.unix_timestamp("start_time")) / 60)
    return events.withColumn("minutes", minutes).where(F.col("minutes") >= least_length).select(
        *keys, "kind", "start_time", "end_time", "minutes", "n_readings", "extreme_value")
