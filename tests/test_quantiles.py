"""Histogram-based quantiles and percent ranks equal a sort-based computation,
for random series with ties and every size from 1 upward."""

from __future__ import annotations

import numpy as np

from sensorframe.operators import thresholds


def test_exact_quantiles_and_percent_ranks_match_sorting(spark):
    rng = np.random.default_rng(3)
    rows = []
    for subject, n in enumerate([1, 2, 3, 5, 6, 11, 20, 37, 64]):
        values = rng.integers(40, 60, size=n).astype(float)  # few distinct values: many ties
        rows += [(f"s{subject}", i, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "PatientId string, i int, Value double")
    got = thresholds.exact_quantiles(df, ["PatientId"], "Value", {"p10": 0.1, "p90": 0.9}).toPandas()
    ranks = thresholds.value_percent_rank(df, ["PatientId"], "Value").toPandas()
    data = df.toPandas()
    for subject, g in data.groupby("PatientId"):
        s = np.sort(g["Value"].to_numpy())
        n = len(s)
        row = got[got["PatientId"] == subject].iloc[0]
        assert row["n"] == n
        assert row["p10"] == s[int(np.round(0.1 * (n - 1)))]
        assert row["p90"] == s[int(np.round(0.9 * (n - 1)))]
        r = ranks[ranks["PatientId"] == subject]
        for v, p in zip(r["Value"], r["pct_rank"]):
            expected = (s < v).sum() / (n - 1) if n > 1 else 0.0
            assert abs(p - expected) < 1e-12


def test_population_quantiles_of_continuous_values_need_no_single_task(spark, capsys):
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 7, 3000):
        values = np.round(rng.normal(100, 30, n), 4)
        values[: n // 3] = 99.5  # one value holds a third of all rows
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "Value double")
        got = thresholds.exact_quantiles(df, [], "Value", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
        row, s = got.first(), np.sort(values)
        assert row["n"] == n
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert row[name] == (s[int(np.round(q * (n - 1)))] if n else None)
        got.explain()
        windows = [line for line in capsys.readouterr().out.splitlines() if " Window [" in line]
        assert all("_range#" in line.split("], [")[1] for line in windows)
