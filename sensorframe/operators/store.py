"""Create and update requests against the app's stored readings.

Requests are applied as set operations: the winning request per reading key
is an aggregate (latest arrival, then highest request number), and stored
rows whose key has a winner are removed with an anti-join.  Because "latest
wins" is an associative, commutative merge, applying the same requests again,
in any grouping or order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import spec

KEY = [spec.SUBJECT, spec.TIME]
STORE_COLUMNS = ["id", "request_id", spec.SUBJECT, spec.TIME, spec.VALUE]


def reject_reason(ts: str = spec.TIME, value: str = spec.VALUE, subject_id: str = spec.SUBJECT_ID) -> F.Column:
    """The first failed check of a request, or NULL when it is valid.

    A value of 0 passes, as does a missing numeric id; negative values and
    negative ids fail.
    """
    return (
        F.when(F.col(ts).isNull(), F.lit("missing_time"))
        .when(F.col(value).isNull(), F.lit("missing_value"))
        .when(F.col(value) < 0, F.lit("negative_value"))
        .when(F.col(subject_id) < 0, F.lit("negative_id"))
    )


def validate_posts(posts: DataFrame) -> DataFrame:
    """Every request with ``reject_reason`` and ``accepted``."""
    return posts.withColumn("reject_reason", reject_reason()).withColumn(
        "accepted", F.col("reject_reason").isNull())


def winning_posts(valid_posts: DataFrame, *within: str) -> DataFrame:
    """One row per reading key: the request with the latest ``received_at``,
    then the highest ``request_id``.  A partial aggregate, so repeated keys
    combine before the shuffle.  ``within`` names columns, such as a day, whose
    values have winners of their own.
    """
    order = F.struct("received_at", "request_id")
    best = valid_posts.groupBy(*within, *KEY).agg(
        F.max_by(F.struct("received_at", "request_id", spec.VALUE), order).alias("_w"))
    return best.select(*within, *KEY, F.col("_w.received_at").alias("received_at"),
                       F.col("_w.request_id").alias("request_id"), F.col(f"_w.{spec.VALUE}").alias(spec.VALUE))


def apply_winners(store: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows whose key has no winner, plus one row per winner.

    Winner rows have ``id`` NULL.  Kept store rows have the ``request_id`` that an
    earlier application gave them, else NULL.
    """
    request = F.col("request_id") if "request_id" in store.columns else F.lit(None).cast("long").alias("request_id")
    kept = store.join(winners.select(*KEY), KEY, "left_anti").select("id", request, *KEY, spec.VALUE)
    added = winners.select(F.lit(None).cast("long").alias("id"), "request_id", *KEY,
                           F.col(spec.VALUE).cast("int").alias(spec.VALUE))
    return kept.unionByName(added)


def daily_changes(store: DataFrame, checked: DataFrame, winners: DataFrame, n_rows: int) -> DataFrame:
    """What each day's requests change in a store of ``n_rows`` rows, days applied in order.

    ``checked`` holds the validated requests and ``winners`` one row per day and
    reading key, both with ``day``.  A key is new only on its first day, and only
    if the store lacks it; all its stored rows give way to one.
    """
    held = store.join(winners.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(F.count(F.lit(1)).alias("_held"))
    first = F.col("day") == F.min("day").over(Window.partitionBy(*KEY))
    changes = winners.select("day", *KEY, first.alias("_first")).join(held, KEY, "left").fillna(0, ["_held"])
    new = F.col("_first") & (F.col("_held") == 0)
    changed = changes.groupBy("day").agg(
        F.count_if(new).alias("n_inserted"), F.count_if(~new).alias("n_replaced"),
        F.sum(F.when(F.col("_first"), 1 - F.col("_held")).otherwise(0)).alias("_growth"))
    requests = checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("accepted")).alias("n_rejected"))
    # One row a day is left, so the running sum may see them all.
    growth = F.sum("_growth").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return requests.join(changed, "day", "left").fillna(0).select(
        "day", "n_requests", "n_rejected", "n_inserted", "n_replaced", (growth + n_rows).alias("n_rows"))


def apply_posts(store: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate requests and apply the valid ones.

    Returns the updated store and the rejected requests with their reason.
    """
    checked = validate_posts(posts)
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    winners = winning_posts(checked.where(F.col("accepted")))
    return apply_winners(store, winners), rejected
