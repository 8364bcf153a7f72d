"""Chunk features: summaries, Poincare variability, entropies and change labels.

A series is cut into fixed-count chunks (``floor(rank / size)``).  Every row
carries its value and the values of the three rows before it (from
:func:`index_series`, which never runs a per-subject window), so all features
of a chunk come out of one ``groupBy(key, chunk)``:

* first and second differences over the whole series (they cross chunk
  borders, 0 on the first row);
* Poincare differences inside the chunk (no padding), from the same lags
  masked where the earlier row belongs to another chunk;
* ordinal patterns of four consecutive values inside the chunk.

Sample entropy is the one feature computed in Python, on the chunk's value
array, which is bounded by the chunk size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import trend_class
from sensorframe.operators import entropy
from sensorframe.operators.sequence import assign_chunks, index_series, lag_name
from sensorframe.operators.thresholds import personal_range

SUMMARY_COLUMNS = [
    "Mean", "StdDev", "Median", "Min", "Max", "AvgFirstDiff", "AvgSecDiff",
    "StdFirstDiff", "StdSecDiff", "CountAbove", "CountBelow", "TotalOutOfRange",
]
POINCARE_COLUMNS = ["ShortTermVariance", "LongTermVariance", "VarianceRatio"]
ZERO_TOLERANCE = 1e-9


def lower_median(col: str) -> F.Column:
    """Lower middle value: the sorted value at 0-based index floor((n - 1) / 2)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def poincare(d_var: F.Column, dd_var: F.Column, n: F.Column, min_points: int = 3) -> list[F.Column]:
    """Short- and long-term deviation of the differenced series and their ratio.

    ``short = sqrt(var(dd) / 2)``, ``long = sqrt(|2 var(d) - var(dd) / 2|)``,
    ratio ``short / long`` or 0 when ``long`` is 0; NULL below ``min_points``.
    """
    ok = n >= F.lit(min_points)
    short = F.sqrt(dd_var / F.lit(2.0))
    long_ = F.sqrt(F.abs(F.lit(2.0) * d_var - dd_var / F.lit(2.0)))
    ratio = F.when(long_ > F.lit(ZERO_TOLERANCE), short / long_).otherwise(F.lit(0.0))
    return [F.when(ok, short), F.when(ok, long_), F.when(ok, ratio)]


def chunk_features(series: DataFrame, keys: Sequence[str], ts: str = spec.TIME,
                   value: str = spec.VALUE, size: int = spec.CHUNK_SIZE,
                   ranges: DataFrame | None = None, chunk: str = spec.CHUNK) -> DataFrame:
    """All chunk features of a series, one row per (key, chunk).

    ``ranges`` holds ``lower`` and ``upper`` per key; by default it is the
    personal range of the series itself.  Output columns: ``n_rows``, the 12
    summary columns, the 3 Poincare columns and both entropies.
    """
    keys = list(keys)
    base = series.select(*keys, ts, F.col(value).cast("double").alias(value))
    if ranges is None:
        ranges = personal_range(base, keys, value)
    ranges = ranges.select(*keys, "lower", "upper")
    idx = index_series(base, keys, ts, lags=[value], k=entropy.ORDER - 1, group_stats=ranges)
    idx = assign_chunks(idx, size, out=chunk)

    v = F.col(value)
    l1, l2, l3 = (F.col(lag_name(value, i)) for i in (1, 2, 3))
    rank = F.col("rank")

    def in_chunk(back: int) -> F.Column:
        return F.floor((rank - F.lit(back)) / F.lit(size)) == F.col(chunk)

    d1 = F.when(l1.isNotNull(), v - l1).otherwise(F.lit(0.0))
    prev_d1 = F.when(l2.isNotNull(), l1 - l2).otherwise(F.lit(0.0))
    d2 = F.when(l1.isNotNull(), d1 - prev_d1).otherwise(F.lit(0.0))
    pd1 = F.when(l1.isNotNull() & in_chunk(1), v - l1)
    pd2 = F.when(l2.isNotNull() & in_chunk(2), v - F.lit(2.0) * l1 + l2)
    code = F.when(l3.isNotNull() & in_chunk(3), entropy.pattern_code([l3, l2, l1, v]))

    rows = idx.select(
        *keys, chunk, "rank", v,
        d1.alias("_d1"), d2.alias("_d2"), pd1.alias("_pd1"), pd2.alias("_pd2"),
        code.alias("_code"),
        (v > F.col("upper")).alias("_above"), (v < F.col("lower")).alias("_below"),
    )
    # Chunks, not series, are the unit of work: partition explicitly by
    # (key, chunk) so no plan choice can send a whole series to one task.
    agg = rows.repartition(*keys, chunk).groupBy(*keys, chunk).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(value).alias("Mean"),
        F.stddev_samp(value).alias("StdDev"),
        lower_median(value).cast("double").alias("Median"),
        F.min(value).alias("Min"),
        F.max(value).alias("Max"),
        F.avg("_d1").alias("AvgFirstDiff"),
        F.avg("_d2").alias("AvgSecDiff"),
        F.stddev_samp("_d1").alias("StdFirstDiff"),
        F.stddev_samp("_d2").alias("StdSecDiff"),
        F.count_if("_above").alias("CountAbove"),
        F.count_if("_below").alias("CountBelow"),
        F.var_pop("_pd1").alias("_var_d"),
        F.var_pop("_pd2").alias("_var_dd"),
        *entropy.pattern_counts(F.col("_code")),
        F.array_sort(F.collect_list(F.struct("rank", value))).alias("_seq"),
    )
    short, long_, ratio = poincare(F.col("_var_d"), F.col("_var_dd"), F.col("n_rows"))
    return agg.select(
        *keys, chunk, "n_rows",
        *[c for c in SUMMARY_COLUMNS[:-1]],
        (F.col("CountAbove") + F.col("CountBelow")).alias("TotalOutOfRange"),
        short.alias("ShortTermVariance"), long_.alias("LongTermVariance"), ratio.alias("VarianceRatio"),
        entropy.sample_entropy_udf(F.transform("_seq", lambda s: s[value])).alias("SampleEntropy"),
        entropy.permutation_entropy_from_counts(F.col("n_rows")).alias("PermutationEntropy"),
    )


def out_of_range_counts(series: DataFrame, keys: Sequence[str], ts: str = spec.TIME,
                        value: str = spec.VALUE, size: int = spec.CHUNK_SIZE,
                        ranges: DataFrame | None = None, chunk: str = spec.CHUNK) -> DataFrame:
    """Per (key, chunk): n_rows, CountAbove, CountBelow and TotalOutOfRange.

    A NULL value counts as a row but in no comparison.
    """
    keys = list(keys)
    base = series.select(*keys, ts, F.col(value).cast("double").alias(value))
    if ranges is None:
        ranges = personal_range(base, keys, value)
    idx = index_series(base, keys, ts, group_stats=ranges.select(*keys, "lower", "upper"))
    idx = assign_chunks(idx, size, out=chunk)
    v = F.col(value)
    return (
        idx.repartition(*keys, chunk).groupBy(*keys, chunk)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(v > F.col("upper")).alias("CountAbove"),
            F.count_if(v < F.col("lower")).alias("CountBelow"),
        )
        .withColumn("TotalOutOfRange", F.col("CountAbove") + F.col("CountBelow"))
    )


def chunk_change(chunks: DataFrame, keys: Sequence[str], chunk: str = spec.CHUNK,
                 total: str = "TotalOutOfRange", lag: int = 1, band: int = spec.DEAD_BAND,
                 lower_band: int | None = None, direction: str = "previous") -> DataFrame:
    """Change of the out-of-range count between chunks and its trend class.

    ``previous`` (default): ``DiffPrevious = total[chunk - lag] - total[chunk]``,
    so a positive change means fewer out-of-range readings than before.
    ``next`` gives ``total[chunk] - total[chunk + lag]`` for forecasting.
    The window runs over the chunk table, one row per chunk.
    """
    w = Window.partitionBy(*keys).orderBy(chunk)
    if direction == "next":
        diff = F.col(total) - F.lead(total, lag).over(w)
    else:
        diff = F.lag(total, lag).over(w) - F.col(total)
    return (
        chunks.withColumn("DiffPrevious", diff.cast("long"))
        .withColumn("target", trend_class("DiffPrevious", band, lower_band))
    )


def chunk_time_in_range(readings: DataFrame, keys: Sequence[str] = (spec.SUBJECT,),
                        ts: str = spec.TIME, value: str = spec.VALUE,
                        size: int = spec.HOURLY_CHUNK, lower_limit: float = spec.LOWER_LIMIT,
                        upper_limit: float = spec.UPPER_LIMIT, chunk: str = spec.CHUNK) -> DataFrame:
    """Per (key, chunk of ``size`` readings): value statistics and time in range.

    Shares divide by the nominal chunk size, also in a short last chunk.
    """
    keys = list(keys)
    idx = assign_chunks(index_series(readings, keys, ts), size, out=chunk)
    v = F.col(value).cast("double")
    return idx.repartition(*keys, chunk).groupBy(*keys, chunk).agg(
        F.max(((v < lower_limit) | (v > upper_limit)).cast("int")).alias("any_out_of_range"),
        F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("std_value"),
        lower_median(value).cast("double").alias("median_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count_if(v < lower_limit).alias("count_below"),
        F.count_if(v > upper_limit).alias("count_above"),
    ).withColumn("pct_below", F.col("count_below") / F.lit(float(size))) \
     .withColumn("pct_above", F.col("count_above") / F.lit(float(size)))


def night_poincare(readings: DataFrame, subject: str | Sequence[str] = spec.SUBJECT, ts: str = spec.TIME,
                   value: str = spec.VALUE, start: str = "00:00:00", end: str = "06:00:00") -> DataFrame:
    """Poincare variability of night readings per subject and calendar month.

    One row per (subject, year, month) with any reading; ``Date`` is the
    group's earliest date.  Night readings have a UTC clock time between
    ``start`` and ``end``, both included; differences run from one night into
    the next.  Fewer than 3 night values give NULL.
    """
    series = [subject] if isinstance(subject, str) else list(subject)
    keys = [*series, "_year", "_month"]
    r = readings.select(*series, ts, F.col(value).cast("double").alias(value),
                        F.year(ts).alias("_year"), F.month(ts).alias("_month"))
    groups = r.groupBy(*keys).agg(F.min(F.to_date(ts)).alias("Date"))
    night = r.where(F.date_format(ts, "HH:mm:ss").between(start, end))
    idx = index_series(night, keys, ts, lags=[value], k=2)
    v, l1, l2 = F.col(value), F.col(lag_name(value, 1)), F.col(lag_name(value, 2))
    stats = idx.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.var_pop(v - l1).alias("_var_d"),
        F.var_pop(v - F.lit(2.0) * l1 + l2).alias("_var_dd"),
    )
    short, long_, ratio = poincare(F.col("_var_d"), F.col("_var_dd"), F.coalesce(F.col("_n"), F.lit(0)))
    return groups.join(stats, keys, "left").select(
        *series, "Date", short.alias("SleepSDShort"), long_.alias("SleepSDLong"),
        ratio.alias("SleepSDRatio"))


LAG_STATS = [
    ("mean_value", "mean_lag"), ("std_value", "std_dev_lag"), ("median_value", "med_lag"),
    ("min_value", "min_lag"), ("max_value", "max_lag"), ("count_below", "cnt_bel_lag"),
    ("count_above", "cnt_abv_lag"), ("pct_below", "perc_belw_lag"), ("pct_above", "perc_abv_lag"),
]


def lag_features(readings: DataFrame, k: int = 2, keys: Sequence[str] = (spec.SUBJECT,),
                 ts: str = spec.TIME, value: str = spec.VALUE, size: int = spec.HOURLY_CHUNK,
                 chunk: str = spec.CHUNK) -> DataFrame:
    """Per reading: its chunk's mean and deviation, and the value and nine
    chunk statistics of each of the k readings before it; rows with a NULL
    anywhere are dropped.

    The row i places earlier lies in the same chunk or, for the first rows of
    a chunk, in the previous one (k < size), so each row needs only its own
    chunk's statistics and the previous chunk's: one equi-join on
    (key, chunk) against the chunk table.
    """
    if k >= size:
        raise ValueError("lags must be shorter than a chunk")
    keys = list(keys)
    idx = assign_chunks(index_series(readings, keys, ts, lags=[value], k=k), size, out=chunk)
    stats = chunk_time_in_range(readings, keys, ts, value, size, chunk=chunk).drop("any_out_of_range")
    names = [s for s, _ in LAG_STATS]
    prev = stats.select(*keys, (F.col(chunk) + 1).alias(chunk), *[F.col(s).alias(f"_prev_{s}") for s in names])
    rows = idx.join(stats, [*keys, chunk], "inner").join(prev, [*keys, chunk], "left")
    out = [*keys, ts, value, "mean_value", "std_value"]
    for i in range(1, k + 1):
        same = F.floor((F.col("rank") - F.lit(i)) / F.lit(size)) == F.col(chunk)
        exists = F.col("rank") > F.lit(i)
        rows = rows.withColumn(f"value_lag_{i}", F.col(lag_name(value, i)))
        out.append(f"value_lag_{i}")
        for s, name in LAG_STATS:
            rows = rows.withColumn(
                f"{name}_{i}",
                F.when(exists, F.when(same, F.col(s)).otherwise(F.col(f"_prev_{s}"))))
            out.append(f"{name}_{i}")
    return rows.select(*out).na.drop()
