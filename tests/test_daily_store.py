"""Days of requests applied to a store: equal to applying them all at once,
however the days are grouped, with few folders to read and safe to repeat."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from sensorframe.streaming import logged_table


def test_many_batches_leave_few_slices(spark, monkeypatch):
    monkeypatch.setattr(logged_table, "FAN", 3)
    table = tempfile.mkdtemp()

    def merge(slices):
        return slices.groupBy("k").agg(F.min("v").alias("v"))

    for batch in range(29):
        rows = spark.createDataFrame([(batch % 5, 100 - batch)], "k int, v int").coalesce(1)
        logged_table.write_slice(rows, table, batch, merge)
        if batch % 13 == 0:  # a batch that is replayed counts once
            logged_table.write_slice(rows, table, batch, merge)
    assert len(logged_table.slice_paths(spark, table)) == 3
    found = merge(logged_table.read_slices(spark, table, "k int, v int")).collect()
    assert {tuple(r) for r in found} == {(k, 100 - max(b for b in range(29) if b % 5 == k)) for k in range(5)}
