"""Personal and population glucose ranges, range flags and percent ranks.

Exact quantiles are read off a value histogram: rows are first counted per
(key, value) with map-side combining, and only the histogram, whose size is
bounded by the number of distinct values, is ordered.  No task ever sorts all
readings of a subject or of the population.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.functions import quantile_index
from sensorframe.session import run_dir
from sensorframe.sources import sinks


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Counts per (key, value) with the running count up to each value.

    Adds ``_c`` (rows with that value), ``_below`` (rows with a smaller value)
    and ``_n`` (rows of the key).  NULL values are left out.
    """
    keys = list(keys)
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys)
    return (
        hist.withColumn("_n", F.sum("_c").over(w))
        .withColumn("_below", F.coalesce(
            F.sum("_c").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: dict[str, float], count_name: str = "n") -> DataFrame:
    """The sorted value at 0-based index ``round_half_even(q * (n - 1))`` per key.

    One row per key with ``count_name`` and one column per named quantile.
    Without keys, the values are ordered in many tasks.
    """
    if not keys:
        return _population_quantiles(df, value, quantiles, count_name)
    hist = value_histogram(df, keys, value)
    aggs = [
        F.min(F.when(F.col("_below") + F.col("_c") > quantile_index(q, "_n"), F.col(value)))
        .cast("double").alias(name)
        for name, q in quantiles.items()
    ]
    return hist.groupBy(*keys).agg(F.max("_n").cast("long").alias(count_name), *aggs)


def _population_quantiles(df: DataFrame, value: str, quantiles: dict[str, float], count_name: str) -> DataFrame:
    """Exact quantiles of all rows together, in one row.

    The value counts are stored in ranges of values.  The sizes of the ranges
    tell in which one a quantile lies, and only there are the counts added up.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = hist.repartitionByRange(value).withColumn("_range", F.spark_partition_id())
    stored = sinks.stage(ranged, run_dir(df.sparkSession, "value-ranges"))
    # One row per range, so no more than there are shuffle partitions.
    sizes = sorted(tuple(r) for r in stored.groupBy("_range").agg(F.sum("_c")).collect())
    n = sum(size for _, size in sizes)
    places = {}
    for name, q in quantiles.items():
        left = round(q * (n - 1))
        for number, size in sizes:
            if left < size:
                places[name] = (number, left)
                break
            left -= size
    upto = F.sum("_c").over(Window.partitionBy("_range").orderBy(value))
    near = stored.where(F.col("_range").isin([number for number, _ in places.values()])).withColumn("_upto", upto)
    aggs = []
    for name in quantiles:
        number, place = places.get(name, (-1, 0))
        found = F.when((F.col("_range") == number) & (F.col("_upto") > place), F.col(value))
        aggs.append(F.min(found).cast("double").alias(name))
    return near.agg(F.lit(n).cast("long").alias(count_name), *aggs)


def personal_range(df: DataFrame, keys: Sequence[str] = (spec.SUBJECT,), value: str = spec.VALUE,
                   lower_limit: float = spec.LOWER_LIMIT, upper_limit: float = spec.UPPER_LIMIT,
                   count_name: str = "n_readings") -> DataFrame:
    """Per key: p10, p90 and the range ``min(p10, 70)`` to ``max(p90, 180)``.

    The range can only widen from the fixed limits.
    """
    q = exact_quantiles(df, keys, value, {"p10": spec.LOW_QUANTILE, "p90": spec.HIGH_QUANTILE},
                        count_name)
    return q.withColumn("lower", F.least("p10", F.lit(float(lower_limit)))) \
            .withColumn("upper", F.greatest("p90", F.lit(float(upper_limit))))


def approx_personal_range(df: DataFrame, keys: Sequence[str] = (spec.SUBJECT,),
                          value: str = spec.VALUE, accuracy: int = 10000,
                          lower_limit: float = spec.LOWER_LIMIT,
                          upper_limit: float = spec.UPPER_LIMIT) -> DataFrame:
    """Like :func:`personal_range` with sketch quantiles.

    ``percentile_approx`` merges per-partition sketches, so a subject with a
    very long history is summarised without sorting it; the rank error is at
    most ``n / accuracy``.
    """
    pct = F.percentile_approx(F.col(value).cast("double"),
                              [spec.LOW_QUANTILE, spec.HIGH_QUANTILE], accuracy)
    q = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_readings"), pct.alias("_q"))
    return q.select(
        *keys, "n_readings",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p90"),
        F.least(F.col("_q")[0], F.lit(float(lower_limit))).alias("lower"),
        F.greatest(F.col("_q")[1], F.lit(float(upper_limit))).alias("upper"),
    )


def range_flags(df: DataFrame, value: str = spec.VALUE, lower: str = "lower",
                upper: str = "upper") -> DataFrame:
    """Above, below and out-of-range 0/1 flags; a value on a limit is in range."""
    v = F.col(value)
    above = (v > F.col(upper)).cast("int")
    below = (v < F.col(lower)).cast("int")
    return (
        df.withColumn("is_above", F.coalesce(above, F.lit(0)))
        .withColumn("is_below", F.coalesce(below, F.lit(0)))
        .withColumn("y_Binary", F.greatest("is_above", "is_below"))
    )


def population_flags(df: DataFrame, value: str = spec.VALUE,
                     lower_limit: float = spec.LOWER_LIMIT,
                     upper_limit: float = spec.UPPER_LIMIT) -> DataFrame:
    """Flag values beyond both the population's p10/p90 and the fixed limits.

    The quantiles form a one-row table, so attaching them is a broadcast join
    of exactly one row.
    """
    q = exact_quantiles(df, [], value, {"p10": spec.LOW_QUANTILE, "p90": spec.HIGH_QUANTILE})
    one = q.select("p10", "p90", F.lit(0).alias("_one"))
    v = F.col(value)
    return (
        df.withColumn("_one", F.lit(0))
        .join(F.broadcast(one), "_one")
        .drop("_one")
        .withColumn("is_low", ((v < F.col("p10")) & (v < F.lit(lower_limit))).cast("int"))
        .withColumn("is_high", ((v > F.col("p90")) & (v > F.lit(upper_limit))).cast("int"))
    )


def approx_population_counts(df: DataFrame, value: str = spec.VALUE, accuracy: int = 10000,
                             lower_limit: float = spec.LOWER_LIMIT,
                             upper_limit: float = spec.UPPER_LIMIT) -> DataFrame:
    """One row: n, sketch p10 and p90, and counts beyond both them and the limits.

    The quantile sketch is a partial aggregate; the counts are a second
    aggregate against the one-row result.
    """
    v = F.col(value).cast("double")
    q = df.agg(F.count(F.lit(1)).alias("n"),
               F.percentile_approx(v, [spec.LOW_QUANTILE, spec.HIGH_QUANTILE], accuracy).alias("_q"))
    q = q.select("n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p90"), F.lit(0).alias("_one"))
    counts = (
        df.withColumn("_one", F.lit(0)).join(F.broadcast(q.select("p10", "p90", "_one")), "_one")
        .agg(
            F.count_if((v < F.col("p10")) & (v < F.lit(lower_limit))).alias("n_low"),
            F.count_if((v > F.col("p90")) & (v > F.lit(upper_limit))).alias("n_high"),
        )
        .withColumn("_one", F.lit(0))
    )
    return q.join(counts, "_one").select("n", "p10", "p90", "n_low", "n_high")


def value_percent_rank(df: DataFrame, keys: Sequence[str] = (spec.SUBJECT,),
                       value: str = spec.VALUE) -> DataFrame:
    """Percent rank of each value within its key: k / (n - 1), 0 when n = 1.

    k counts the key's rows with a strictly smaller value, read from the value
    histogram and joined back on (key, value).
    """
    keys = list(keys)
    hist = value_histogram(df, keys, value).select(
        *keys, value,
        F.when(F.col("_n") > 1, F.col("_below") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
        .alias("pct_rank"),
    )
    return df.join(hist, [*keys, value], "inner")
