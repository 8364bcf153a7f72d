"""Streaming jobs: the final tables equal the batch results, whatever the
batch cuts, and a stop and restart loses or repeats nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from sensorframe.operators import clean
from sensorframe.operators import store as store_ops
from sensorframe.plans import readings, store, streams
from sensorframe.streaming import ingest, posts
from tests.frames import assert_frames_match


def _write_parts(table, folder: str, prefix: str, cuts: list[range]) -> None:
    for i, rows in enumerate(cuts):
        pq.write_table(table.take(list(rows)), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def test_posts_stream_survives_restart(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "reading_posts.parquet"))
    n = table.num_rows
    # Late and out-of-order arrival: the last quarter of requests arrives first.
    order = list(range(3 * n // 4, n)) + list(range(0, 3 * n // 4))
    cuts = [order[i:i + n // 5 + 1] for i in range(0, n, n // 5 + 1)]
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_parts(table, src, "reading_posts", cuts[:2])
    posts.start_posts_stream(spark, src, out, f"{out}/checkpoint").awaitTermination()
    # More requests arrive while the query is stopped; the restart resumes from the checkpoint.
    for i, rows in enumerate(cuts[2:], start=2):
        pq.write_table(table.take(list(rows)), os.path.join(src, f"reading_posts-{i:03d}.parquet"))
    posts.start_posts_stream(spark, src, out, f"{out}/checkpoint").awaitTermination()

    base = spark.read.parquet(os.path.join(sf_dir, "glucose_store.parquet"))
    streamed = posts.current_store(spark, base, out)
    expected, rejected = store_ops.apply_posts(base, spark.read.parquet(os.path.join(sf_dir, "reading_posts.parquet")))
    assert_frames_match(streamed.toPandas(), expected.select(*store_ops.STORE_COLUMNS).toPandas())
    assert posts.quarantined(spark, out).count() == rejected.count()


def test_ingest_stream_matches_batch_for_any_cut(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "glucose_records.parquet"))
    n = table.num_rows
    expected = clean.minute_readings(spark.read.parquet(os.path.join(sf_dir, "glucose_records.parquet"))).toPandas()
    for parts, per_batch in ((3, 1), (5, 2)):
        src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
        step = n // parts + 1
        # Files arrive newest first, so early readings come late.
        cuts = [range(i, min(i + step, n)) for i in range(0, n, step)][::-1]
        _write_parts(table, src, "glucose_records", cuts)
        ingest.start_ingest_stream(spark, src, f"{out}/readings", f"{out}/checkpoint",
                                   files_per_batch=per_batch).awaitTermination()
        assert_frames_match(ingest.current_readings(spark, f"{out}/readings").toPandas(), expected)


def test_streams_read_a_table_that_is_a_file_or_a_folder(spark, small_dir):
    folder = tempfile.mkdtemp()
    for name in ("glucose_records", "cohort", "glucose_store", "reading_posts"):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    minutes = readings.sort_readings(spark, small_dir).toPandas()
    applied = store.apply_reading_posts(spark, small_dir).toPandas()
    assert len(minutes) and len(applied)
    for source in (small_dir, folder):
        streamed = streams.stream_raw_ingest(spark, source).toPandas()
        assert_frames_match(streamed[list(minutes.columns)], minutes)
        assert_frames_match(streams.stream_reading_posts(spark, source).toPandas(), applied)
