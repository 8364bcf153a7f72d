"""Position and lag of each row within its series, without a per-series window.

A per-subject window (``Window.partitionBy(subject).orderBy(time)``) sends a
subject's whole history to one task.  Here every row-level window is
partitioned by (series key, day) instead, which bounds a window partition by
one day of one series.  What crosses a day border is carried by a small day
table (one row per series and day):

* the running count of rows in earlier days gives each row its global rank;
* the last ``k`` rows of the previous days give the lags of a day's first rows.

Only the day table is ordered per series, and it has one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = "_day"


def lag_name(col: str, i: int) -> str:
    return f"{col}_lag_{i}"


def index_series(df: DataFrame, keys: Sequence[str], ts: str, lags: Sequence[str] = (),
                 k: int = 0, group_stats: DataFrame | None = None, rank: str = "rank",
                 with_count: str | None = None) -> DataFrame:
    """Add a 1-based ``rank`` by ``ts`` within ``keys`` and lags 1..k of ``lags``.

    Lag columns are named ``<col>_lag_<i>`` and are NULL where no earlier row
    exists.  ``group_stats`` is an optional table with one row per key whose
    columns are attached to every row of its series; it is joined to the day
    table, so attaching it costs no extra row-level shuffle.  ``with_count``
    names an optional column holding the series' row count.  Times must be
    unique within a series.
    """
    keys = list(keys)
    lags = list(lags)
    d = df.withColumn(DAY, F.date_trunc("day", F.col(ts)))
    w_day = Window.partitionBy(*keys, DAY)
    w_in = w_day.orderBy(ts)
    d = d.withColumn("_pos", F.row_number().over(w_in))
    for c in lags:
        for i in range(1, k + 1):
            d = d.withColumn(f"_in_{c}_{i}", F.lag(c, i).over(w_in))

    if k > 0 and lags:
        d = d.withColumn("_n", F.count(F.lit(1)).over(w_day))
        days = (
            d.where(F.col("_pos") > F.col("_n") - k)
            .groupBy(*keys, DAY)
            .agg(F.max("_n").alias("_n"),
                 F.collect_list(F.struct(F.col(ts).alias("_t"), *lags)).alias("_tail"))
        )
    else:
        days = d.groupBy(*keys, DAY).agg(F.count(F.lit(1)).alias("_n"))

    w_days = Window.partitionBy(*keys).orderBy(DAY)
    days = days.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if with_count:
        days = days.withColumn(with_count, F.sum("_n").over(Window.partitionBy(*keys)))
    if k > 0 and lags:
        # Tails of the k previous days hold at least the k previous rows.
        days = days.withColumn(
            "_prev",
            F.array_sort(F.flatten(F.collect_list("_tail").over(w_days.rowsBetween(-k, -1)))),
        ).drop("_tail")
    days = days.drop("_n")
    if group_stats is not None:
        days = days.join(group_stats, keys, "left")

    # A merge join keeps the rows in their (key, day) partitions and order from
    # the window above, shuffling only the day table, whatever the size estimates.
    out = d.drop("_n").join(days.hint("merge"), [*keys, DAY], "inner")
    out = out.withColumn(rank, (F.col("_pos") + F.col("_offset")).cast("long"))
    for c in lags:
        for i in range(1, k + 1):
            back = F.least(F.col("_pos") - F.lit(i + 1), F.lit(-1))
            earlier = F.try_element_at(F.col("_prev"), back).getField(c)
            out = out.withColumn(
                lag_name(c, i),
                F.when(F.col("_pos") > i, F.col(f"_in_{c}_{i}")).otherwise(earlier),
            )
    drop = ["_pos", "_offset", DAY] + [f"_in_{c}_{i}" for c in lags for i in range(1, k + 1)]
    if k > 0 and lags:
        drop.append("_prev")
    return out.drop(*drop)


def assign_chunks(df: DataFrame, size: int, rank: str = "rank", out: str = "Chunk") -> DataFrame:
    """Fixed-count chunks ``floor(rank / size)``; rank starts at 1, so chunk 0 has size - 1 rows."""
    return df.withColumn(out, F.floor(F.col(rank) / F.lit(size)).cast("int"))


def attach_per_series(df: DataFrame, keys: Sequence[str], ts: str, stats: DataFrame) -> DataFrame:
    """Attach per-series columns of ``stats`` (one row per key) to every row.

    The stats go first onto the distinct (key, day) pairs and reach the rows
    through an equi-join on (key, day), so a long series is spread over many
    join partitions instead of one.
    """
    keys = list(keys)
    d = df.withColumn(DAY, F.date_trunc("day", F.col(ts)))
    days = d.select(*keys, DAY).distinct().join(stats, keys, "left")
    return d.join(days.hint("merge"), [*keys, DAY], "left").drop(DAY)
