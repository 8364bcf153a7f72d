"""The app's stored readings, brought up to date by whole days of requests.

The store is a table of readings and the changes of the days since.  Readers
apply the changes; when their number reaches a limit, they are merged into a new
table of readings, so a read opens few folders however many days were applied.
Changes, rejected requests and report of a run become visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import store as store_ops
from sensorframe.plans import tables
from sensorframe.session import use_utc, work_dir
from sensorframe.sources import versions

READINGS, CHANGES, REJECTED, REPORT = "readings", "changes", "rejected", "report"
DAYS_AT_ONCE = 31
MOST_CHANGES = 16


def current_store(spark: SparkSession, root: str, store: DataFrame) -> DataFrame:
    """The stored readings after the last day applied; ``store`` is what they started from."""
    stored = {entry[0] for entry in versions.current(spark, root)}
    readings = versions.read(spark, root, READINGS) if READINGS in stored else store
    winners = versions.read(spark, root, CHANGES) if CHANGES in stored else spark.createDataFrame(
        [], "PatientId string, GlucoseDisplayTime timestamp, received_at timestamp, request_id long, Value int")
    return store_ops.apply_winners(readings, store_ops.winning_posts(winners)).select(*store_ops.STORE_COLUMNS)


def merge_changes(spark: SparkSession, root: str, store: DataFrame) -> None:
    """Store the readings with all changes applied, and the other tables in one part each."""
    listed = versions.current(spark, root)
    last = max(part for _, part, _, _ in listed)
    merged = {READINGS: current_store(spark, root, store)}
    merged |= {name: versions.read(spark, root, name) for name in (REJECTED, REPORT)}
    versions.switch(spark, root, [versions.write_entry(spark, root, name, last, rows) for name, rows in merged.items()])


def apply_days(spark: SparkSession, root: str, store: DataFrame, posts: DataFrame,
               days_at_once: int = DAYS_AT_ONCE, most_changes: int = MOST_CHANGES) -> None:
    """Apply the requests of every day after the last one applied, in order.

    A day is a UTC date of arrival.  Days that wait are applied up to
    ``days_at_once`` together, each with changes and a report row of its own.  A
    stopped run leaves the store as its last whole step left it, and the next run
    goes on from there.  Requests without an arrival time are left out.
    """
    use_utc(spark)
    checked = store_ops.validate_posts(posts).withColumn("day", F.to_date("received_at"))
    applied = max((part for _, part, _, _ in versions.current(spark, root)), default="")
    waiting = checked.where(F.col("day") > F.lit(applied).cast("date")) if applied else checked
    # As many values as the calendar has days.
    days = [d for d, in waiting.where("day is not null").select("day").distinct().sort("day").collect()]
    for i in range(0, len(days), days_at_once):
        step = days[i:i + days_at_once]
        batch = checked.where(F.col("day").between(F.lit(step[0]), F.lit(step[-1])))
        before, last = current_store(spark, root, store), step[-1].isoformat()
        listed = versions.current(spark, root)
        n_rows = versions.read(spark, root, REPORT).agg(F.max_by("n_rows", "day")).first()[0] if listed else store.count()
        changes = versions.write_entry(
            spark, root, CHANGES, last, store_ops.winning_posts(batch.where("accepted"), "day"))
        report = store_ops.daily_changes(before, batch, spark.read.parquet(changes[2]), n_rows)
        versions.switch(spark, root, [
            *listed, changes,
            versions.write_entry(spark, root, REJECTED, last, batch.where(~F.col("accepted")).drop("accepted")),
            versions.write_entry(spark, root, REPORT, last, report),
        ])
        if sum(entry[0] == CHANGES for entry in listed) + 1 >= most_changes:
            merge_changes(spark, root, store)


def daily_store_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day with requests, what they changed in the app's stored readings."""
    root = work_dir(spark, "daily-store", tables.source_tag(spark, source_dir, (tables.STORE, tables.POSTS)))
    apply_days(spark, root, tables.table(spark, source_dir, tables.STORE), tables.table(spark, source_dir, tables.POSTS))
    return versions.read(spark, root, REPORT)
