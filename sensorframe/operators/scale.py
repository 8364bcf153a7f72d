"""Feature scaling and assembly of the model vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import spec

# A deviation this small relative to the mean counts as a constant feature.
RELATIVE_ZERO = 1e-12


def _constant(sd: F.Column, mean: F.Column) -> F.Column:
    return sd.isNull() | (sd <= F.lit(RELATIVE_ZERO) * (F.abs(mean) + F.lit(1.0)))


def subject_zscore(features: DataFrame, keys: Sequence[str] = (spec.SUBJECT_ID, spec.SPLIT),
                   columns: Sequence[str] = tuple(spec.NUMERIC_FEATURES), prefix: str = "scaled_",
                   fill: float | None = None) -> DataFrame:
    """Standardise each feature within each series: ``(x - mean) / sample sd``.

    NULL values are ignored; the result is NULL for a NULL value, for fewer
    than two values or a zero deviation, unless ``fill`` replaces those NULLs.
    The statistics hold no fitted state: they come from the table given.  The
    window runs over the chunk table, one row per chunk.
    """
    w = Window.partitionBy(*keys)
    out = features
    for c in columns:
        x = F.col(c).cast("double")
        mean, sd = F.avg(x).over(w), F.stddev_samp(x).over(w)
        z = F.when(~_constant(sd, mean), (x - mean) / sd)
        if fill is not None:
            z = F.coalesce(z, F.lit(float(fill)))
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def subject_zscore_array(features: DataFrame, keys: Sequence[str], columns: Sequence[str], out: str,
                         fill: float | None = None) -> DataFrame:
    """The scores of :func:`subject_zscore` as one array column.

    Catalyst derives constraints from every computed column of a plan and
    compares them all with each other, which takes minutes for dozens of such
    columns under several filters.  Arrays of statistics, joined by key, keep
    planning short.
    """
    x = [F.col(c).cast("double") for c in columns]
    stats = features.groupBy(*keys).agg(F.array(*[F.avg(v) for v in x]).alias("_mean"),
                                        F.array(*[F.stddev_samp(v) for v in x]).alias("_sd"))
    stats = features.join(stats, list(keys), "left").select(
        *[features[c] for c in features.columns], "_mean", "_sd", F.array(*x).alias("_x"))

    def score(value, i):
        mean, sd = F.get("_mean", i), F.get("_sd", i)
        z = F.when(~_constant(sd, mean), (value - mean) / sd)
        return z if fill is None else F.coalesce(z, F.lit(float(fill)))

    return stats.withColumn(out, F.transform("_x", score)).drop("_x", "_mean", "_sd")


def global_standard_scale(features: DataFrame, columns: Sequence[str] = tuple(spec.NUMERIC_FEATURES),
                          prefix: str = "z_") -> DataFrame:
    """Standardise each feature over the whole table, after dropping rows with
    a NULL or NaN feature; a zero deviation gives 0.0.

    Means and deviations form a one-row table, broadcast to every row.
    """
    clean = features
    for c in columns:
        clean = clean.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    stats = clean.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
                      *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns])
    out = clean.withColumn("_one", F.lit(0)).join(F.broadcast(stats.withColumn("_one", F.lit(0))), "_one")
    for c in columns:
        m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        out = out.withColumn(f"{prefix}{c}", F.when(_constant(s, m), F.lit(0.0))
                             .otherwise((F.col(c).cast("double") - m) / s))
    return out.drop("_one", *[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def assemble_array(df: DataFrame, columns: Sequence[str] = tuple(spec.VECTOR_FEATURES),
                   out: str = "features", skip_invalid: bool = True) -> DataFrame:
    """Gather columns into one array of doubles; rows with a NULL or NaN
    position are skipped, infinities stay."""
    arr = F.array(*[F.col(c).cast("double") for c in columns])
    res = df.withColumn(out, arr)
    if skip_invalid:
        res = res.where(F.forall(out, lambda x: x.isNotNull() & ~F.isnan(x)))
    return res
