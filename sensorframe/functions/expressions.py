"""Scalar column expressions used across the operators.

All are compositions of ``pyspark.sql.functions`` so Catalyst can push them
into scans and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe import spec


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_value(value="Value") -> Column:
    """A usable reading: not NULL, not NaN and above 0.

    Spark orders NaN above every number, so ``NaN > 0`` is true and the NaN
    test must be explicit.
    """
    v = _c(value)
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def truncate_to_minute(ts="GlucoseDisplayTime") -> Column:
    """Floor a timestamp to its minute."""
    return F.date_trunc("minute", _c(ts))


def calendar_parts(ts="GlucoseDisplayTime") -> list[Column]:
    """Date, month number and 24-hour clock time text of a timestamp."""
    t = _c(ts)
    return [
        F.to_date(t).alias("GlucoseDisplayDate"),
        F.month(t).alias("month"),
        F.date_format(t, "HH:mm:ss").alias("time_of_day"),
    ]


def quantile_index(q: float, n) -> Column:
    """0-based index of the q-quantile among n sorted values, rounded half to even."""
    return F.bround(F.lit(float(q)) * (_c(n).cast("double") - F.lit(1.0)), 0).cast("long")


def age_group(age="Age") -> Column:
    """Decade of an age: 57 gives 50, 7 gives 0 and 104 gives 100."""
    return (F.floor(_c(age) / F.lit(10)) * F.lit(10)).cast("int")


def trend_class(change, upper: int = spec.DEAD_BAND, lower: int | None = None) -> Column:
    """Three-class trend of a change: 1 above ``upper``, -1 below ``-lower``, else 0.

    ``lower`` defaults to ``upper``.  A NULL change is class 0.
    """
    lower = upper if lower is None else lower
    d = _c(change)
    return (
        F.when(d > F.lit(upper), F.lit(1))
        .when(d < F.lit(-lower), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def remap_label(label) -> Column:
    """Class -1 becomes 2 so that classifiers see labels 0, 1, 2."""
    x = _c(label)
    return F.when(x == -1, F.lit(2)).otherwise(x).cast("int")


def unmap_label(label) -> Column:
    """Inverse of :func:`remap_label`: class 2 becomes -1."""
    x = _c(label)
    return F.when(x == 2, F.lit(-1)).otherwise(x).cast("int")
