"""A hot subject whose readings recur many times: the Spark features equal a
brute-force pandas computation of the same definitions.

The export rows are made up for the test: one subject with four days of
5-minute readings, each uploaded 12 times, plus two small subjects.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from sensorframe.operators import chunks, clean

T0 = datetime(2023, 2, 1, 22, 0, 0)


@pytest.fixture(scope="module")
def export(spark):
    rng = np.random.default_rng(7)
    rows = []
    hot = [float(round(150 + 60 * np.sin(i / 20) + rng.normal(0, 8))) for i in range(4 * 288)]
    for copy in range(12):
        for i, v in enumerate(hot):
            jitter = timedelta(seconds=int(rng.integers(0, 50)))
            rows.append(("hot", T0 + timedelta(minutes=5 * i) + jitter, v + (copy % 3)))
    for subject, n in (("a", 40), ("b", 300)):
        for i in range(n):
            rows.append((subject, T0 + timedelta(minutes=5 * i, seconds=3), float(90 + (i * 13) % 120)))
    rows += [("hot", T0, None), ("hot", T0 + timedelta(minutes=1), 0.0), (None, T0, 100.0)]
    return spark.createDataFrame(rows, "PatientId string, GlucoseDisplayTime timestamp, Value float")


def brute_force(raw: pd.DataFrame) -> pd.DataFrame:
    ok = raw["PatientId"].notna() & raw["GlucoseDisplayTime"].notna() & raw["Value"].notna() & (raw["Value"] > 0)
    r = raw[ok].assign(GlucoseDisplayTime=lambda d: d["GlucoseDisplayTime"].dt.floor("min"))
    r = r.groupby(["PatientId", "GlucoseDisplayTime"], as_index=False)["Value"].min()
    out = []
    for subject, g in r.groupby("PatientId"):
        g = g.sort_values("GlucoseDisplayTime").reset_index(drop=True)
        v = g["Value"].to_numpy(dtype=float)
        n = len(v)
        s = np.sort(v)
        lo = min(s[int(np.round(0.1 * (n - 1)))], 70.0)
        hi = max(s[int(np.round(0.9 * (n - 1)))], 180.0)
        d1 = np.concatenate([[0.0], np.diff(v)])
        d2 = np.concatenate([[0.0], np.diff(d1)])
        chunk = (np.arange(1, n + 1)) // 288
        for c in np.unique(chunk):
            m = chunk == c
            x = v[m]
            d, dd = np.diff(x), np.diff(x, 2)
            short = np.sqrt(dd.var() / 2) if len(x) >= 3 else np.nan
            long_ = np.sqrt(abs(2 * d.var() - dd.var() / 2)) if len(x) >= 3 else np.nan
            out.append({
                "PatientId": subject, "Chunk": int(c), "n_rows": int(m.sum()),
                "Mean": x.mean(), "StdDev": x.std(ddof=1) if len(x) > 1 else np.nan,
                "Median": np.sort(x)[(len(x) - 1) // 2], "Min": x.min(), "Max": x.max(),
                "AvgFirstDiff": d1[m].mean(), "AvgSecDiff": d2[m].mean(),
                "CountAbove": int((x > hi).sum()), "CountBelow": int((x < lo).sum()),
                "ShortTermVariance": short, "LongTermVariance": long_,
            })
    return pd.DataFrame(out)


def test_hot_subject_features_match_brute_force(spark, export):
    got = chunks.chunk_features(clean.minute_readings(export), ["PatientId"]).toPandas()
    want = brute_force(export.toPandas())
    merged = want.merge(got, on=["PatientId", "Chunk"], suffixes=("_want", ""))
    assert len(merged) == len(want) == len(got)
    assert set(got["PatientId"]) == {"hot", "a", "b"}
    for col in ["n_rows", "Mean", "StdDev", "Median", "Min", "Max", "AvgFirstDiff", "AvgSecDiff",
                "CountAbove", "CountBelow", "ShortTermVariance", "LongTermVariance"]:
        a = merged[col].astype(float).to_numpy()
        b = merged[f"{col}_want"].astype(float).to_numpy()
        assert np.allclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True), col
