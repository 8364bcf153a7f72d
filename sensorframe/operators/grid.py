"""Regular time grids: mean gap filling and clock-aligned resampling.

Ticks are generated per series from its first and last time.  A series of
months would make one very long ``sequence`` array, so ticks are exploded in
two steps, first blocks of 288 ticks and then the ticks of each block; no
generated array holds more than one block.  The blocks are dealt out to a fixed
number of partitions in between: the table of series is small, and adaptive
execution would otherwise make all ticks in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import is_valid_value
from sensorframe.operators.sequence import index_series, lag_name

TICKS_PER_BLOCK = 288


def _micros(minutes: int) -> int:
    return int(minutes) * 60 * 1_000_000


def explode_ticks(df: DataFrame, keys: Sequence[str], start: str, end: str, step_minutes: int,
                  out: str) -> DataFrame:
    """One row per tick ``start + k * step`` with ``k >= 0`` and tick <= ``end``.

    ``df`` has one row per series, named by ``keys``.
    """
    step = _micros(step_minutes)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_steps = F.floor((F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(step))
    block = F.lit(TICKS_PER_BLOCK)
    return (
        df.withColumn("_n_steps", n_steps)
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"),
                                                   F.floor(F.col("_n_steps") / block))))
        .repartition(tasks, *keys, "_block")
        .withColumn("_k", F.explode(F.sequence(
            F.col("_block") * block,
            F.least((F.col("_block") + 1) * block - 1, F.col("_n_steps")))))
        .withColumn(out, F.timestamp_micros(F.unix_micros(F.col(start)) + F.col("_k") * F.lit(step)))
        .drop("_n_steps", "_block", "_k")
    )


def fill_gaps(readings: DataFrame, keys: Sequence[str], ts: str = spec.TIME, value: str = spec.VALUE,
              step_minutes: int = spec.STEP_MINUTES, filled: str = spec.FILLED,
              round_fill: bool = False) -> DataFrame:
    """Readings plus a tick every ``step`` from each series' first time to its last.

    Ticks that equal a reading time are not added; readings off the grid stay,
    so spacing can be uneven.  Added ticks take the mean of the series' reading
    values (``round_fill`` rounds it half to even) and ``filled = 1.0``;
    readings keep their value and ``filled = 0.0``.

    Each reading knows the one before it and makes the ticks between the two,
    so that ticks are neither shuffled nor joined.  Keys and times are not NULL.
    """
    keys = list(keys)
    obs = readings.select(*keys, ts, F.col(value).cast("double").alias(value))
    stats = obs.groupBy(*keys).agg(F.min(ts).alias("_first"), F.avg(value).alias("_mean"))
    if round_fill:
        stats = stats.withColumn("_mean", F.bround("_mean", 0))
    step, block = F.lit(_micros(step_minutes)), F.lit(TICKS_PER_BLOCK)
    rows = index_series(obs, keys, ts, lags=[ts], k=1, group_stats=stats)
    first = F.unix_micros("_first")
    after = F.floor((F.unix_micros(lag_name(ts, 1)) - first) / step) + 1
    until = F.ceil((F.unix_micros(ts) - first) / step) - 1
    rows = rows.withColumn("_from", after).withColumn("_to", until)
    # Block 0 is the reading itself; the ticks of a long gap come in several blocks.
    blocks = F.ceil(F.greatest(F.coalesce(F.col("_to") - F.col("_from") + 1, F.lit(0)), F.lit(0)) / block)
    rows = rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks)))
    start = F.col("_from") + (F.col("_block") - 1) * block
    ticks = F.sequence(start, F.least(start + block - 1, F.col("_to")))
    is_tick = F.col("_k").isNotNull()
    return rows.withColumn("_k", F.explode(
        F.when(F.col("_block") == 0, F.array(F.lit(None).cast("long"))).otherwise(ticks))).select(
        *keys, F.when(is_tick, F.timestamp_micros(first + F.col("_k") * step)).otherwise(F.col(ts)).alias(ts),
        F.when(is_tick, F.col("_mean")).otherwise(F.col(value)).alias(value), is_tick.cast("float").alias(filled))


def bucket_start(ts: str, step_minutes: int) -> Column:
    """Start of the clock-aligned bucket (aligned to 00:00 UTC) holding ``ts``."""
    step = _micros(step_minutes)
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(step)) * F.lit(step))


def resample_first(raw: DataFrame, keys: Sequence[str] = (spec.SUBJECT,), ts: str = spec.TIME,
                   value: str = spec.VALUE, step_minutes: int = spec.STEP_MINUTES,
                   out: str = "bucket_start", filled: str = spec.FILLED) -> DataFrame:
    """An even series: one row per key and clock-aligned bucket.

    A bucket keeps its earliest usable reading (smallest value on a tie in
    time); a missing value is NULL, NaN or not above 0.  Buckets from the
    key's first to its last row without such a reading take the mean of the
    key's bucket values and ``filled = 1``.  Each bucket is an aggregate of
    its own rows, so repeated uploads collapse before any ordering.
    """
    keys = list(keys)
    rows = raw.where(F.col(ts).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    first_valid = F.min(F.when(is_valid_value(value),
                               F.struct(F.col(ts).alias("t"), F.col(value).cast("double").alias("v"))))
    buckets = (
        rows.groupBy(*keys, bucket_start(ts, step_minutes).alias(out))
        .agg(first_valid.alias("_first"))
        .select(*keys, out, F.col("_first.v").alias("_v"))
    )
    series = buckets.groupBy(*keys).agg(
        F.min(out).alias("_from"), F.max(out).alias("_to"), F.avg("_v").alias("_mean"))
    grid = explode_ticks(series, keys, "_from", "_to", step_minutes, out).select(*keys, out, "_mean")
    return grid.join(buckets, [*keys, out], "left").select(
        *keys, out,
        F.coalesce(F.col("_v"), F.col("_mean")).alias(value),
        F.when(F.col("_v").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias(filled),
    )
