"""Chronological train / val / test split and trimming of leading rows."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.operators.sequence import index_series

SPLITS = ("train", "val", "test")


def chronological_split(df: DataFrame, keys: Sequence[str] = (spec.SUBJECT_ID,), ts: str = spec.TIME,
                        fractions: tuple[float, float] = spec.SPLIT_FRACTIONS, skip_first: bool = True,
                        split: str = spec.SPLIT) -> DataFrame:
    """Per series, the earliest 60% of rows are train, the next 20% val, the rest test.

    With n rows and 1-based rank r by time, a = floor(0.6 n), b = floor(0.8 n):
    train is ``1 < r <= a`` (``skip_first``) or ``r <= a``, val ``a < r <= b``
    and test ``r > b``.  With ``skip_first`` the first row is dropped when
    a >= 1; a series of one row goes to test.
    """
    keys = list(keys)
    idx = index_series(df, keys, ts, with_count="_size")
    a = _floor_fraction("_size", fractions[0])
    b = _floor_fraction("_size", fractions[1])
    r = F.col("rank")
    first_ok = (r > 1) if skip_first else F.lit(True)
    label = (
        F.when(first_ok & (r <= a), F.lit("train"))
        .when((r > a) & (r <= b), F.lit("val"))
        .when(r > b, F.lit("test"))
    )
    return idx.withColumn(split, label).where(F.col(split).isNotNull()).drop("_size", "rank")


def _floor_fraction(n: str, q: float) -> F.Column:
    """``floor(q * n)`` in exact integer arithmetic (0.6 * 5 must give 3, not 2)."""
    f = Fraction(q).limit_denominator(10_000)
    return F.expr(f"(`{n}` * {f.numerator}) div {f.denominator}")


def trim_leading_rows(df: DataFrame, keys: Sequence[str] = (spec.SUBJECT_ID,), ts: str = spec.TIME,
                      k: int = 2) -> DataFrame:
    """Drop the first k rows of each series by time."""
    return index_series(df, keys, ts).where(F.col("rank") > k).drop("rank")


def union_splits(*tables: DataFrame) -> DataFrame:
    """Bag union of split tables by column name; a column missing on one side is NULL there.

    Keep the ``split`` column when chunk numbers must stay unique, since
    chunks restart in every split.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
