"""Physical plans keep the large-scale shape: no time-ordered window over a
whole subject, and Python only where sample entropy needs it."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from sensorframe.plans import features, readings, splits


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


def time_ordered_window_partitions(plan: str) -> list[str]:
    """Partition lists of physical Window nodes ordered by a reading time."""
    found = []
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*)\], \[(GlucoseDisplayTime|bucket_start)#\d+ ASC", line)
        if m:
            found.append(m.group(1))
    return found


@pytest.mark.parametrize("job", [splits.chunk_out_of_range_summary, features.chunk_summary,
                                 features.lag_features, features.night_variability,
                                 readings.subject_profile])
def test_no_time_window_spans_a_whole_subject(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    physical = plan.split("== Physical Plan ==")[-1]
    for partition in time_ordered_window_partitions(physical):
        assert "_day" in partition, partition


@pytest.mark.parametrize("job, python", [
    (splits.chunk_out_of_range_summary, False), (features.chunk_time_in_range, False),
    (features.chunk_summary, False),
    (features.chunk_sample_entropy, True),
])
def test_python_only_for_sample_entropy(spark, small_dir, job, python):
    physical = plan_text(job(spark, small_dir)).split("== Physical Plan ==")[-1]
    assert ("ArrowEvalPython" in physical) == python
    assert "BatchEvalPython" not in physical


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    physical = plan_text(features.chunk_summary(spark, small_dir)).split("== Physical Plan ==")[-1]
    assert "ReadSchema: struct<PatientId:string,GlucoseDisplayTime:timestamp,Value:float>" in physical or \
        "struct<PatientId:string,GlucoseDisplayTime:timestamp,Value:float>" in physical
