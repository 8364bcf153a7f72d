"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from sensorframe.plans import features, splits
from tests.frames import assert_frames_match


@pytest.mark.parametrize("job", [splits.chunk_out_of_range_summary, features.chunk_summary,
                                 features.lag_features])
def test_same_result_for_any_partition_count(spark, small_dir, job):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(job(spark, small_dir).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(results[0]) > 0
    assert_frames_match(results[0], results[1])
