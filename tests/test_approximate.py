"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import numpy as np

from sensorframe.plans import readings


def _ranks(values: np.ndarray, v: float) -> tuple[int, int]:
    """0-based rank range a value occupies among sorted values."""
    s = np.sort(values)
    return int(np.searchsorted(s, v, "left")), int(np.searchsorted(s, v, "right")) - 1


def test_approx_distinct_subjects_daily(spark, sf_dir):
    approx = readings.approx_distinct_subjects_daily(spark, sf_dir).toPandas().set_index("day")
    raw = spark.read.parquet(f"{sf_dir}/glucose_records.parquet").toPandas()
    ok = raw["PatientId"].notna() & raw["GlucoseDisplayTime"].notna() & raw["Value"].notna() & (raw["Value"] > 0)
    raw = raw[ok]
    day = raw["GlucoseDisplayTime"].dt.tz_localize(None).dt.date if raw["GlucoseDisplayTime"].dt.tz else \
        raw["GlucoseDisplayTime"].dt.date
    exact = raw.assign(day=day).groupby("day").agg(n=("Value", "size"), s=("PatientId", "nunique"))
    assert len(approx) == len(exact)
    errors = []
    for d, row in exact.iterrows():
        got = approx.loc[d]
        assert got["n_readings"] == row["n"]
        errors.append(abs(got["n_subjects"] - row["s"]) / row["s"])
    errors = np.array(errors)
    assert (errors <= 0.10).all() and (errors <= 0.05).mean() >= 0.95
