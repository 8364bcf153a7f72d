"""Small hand-built cases for each operator, with values worked out by hand."""

from __future__ import annotations

import math
import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe import spec
from sensorframe.operators import chunks, clean, cohort, grid, scale, split, thresholds
from sensorframe.operators.entropy import permutation_entropy, sample_entropy
from sensorframe.operators.sequence import index_series

T0 = datetime(2023, 3, 1, 0, 0, 0)


def minutes(*ms):
    return [T0 + timedelta(minutes=m) for m in ms]


def series(spark, values, subject="A", step=5):
    rows = [(subject, T0 + timedelta(minutes=step * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "PatientId string, GlucoseDisplayTime timestamp, Value double")


def test_clean_dedup_and_cohort_join(spark):
    rows = [
        ("A", T0 + timedelta(seconds=10), 100.0), ("A", T0 + timedelta(seconds=50), 105.0),
        ("A", T0 + timedelta(minutes=5), 0.0), ("A", T0 + timedelta(minutes=10), None),
        ("A", T0 + timedelta(minutes=15), float("nan")), (None, T0, 90.0), ("Z", T0, 120.0),
    ]
    raw = spark.createDataFrame(rows, "PatientId string, GlucoseDisplayTime timestamp, Value float")
    assert clean.valid_readings(raw).count() == 3
    per_minute = clean.minute_readings(raw)
    assert per_minute.count() == 2
    coh = spark.createDataFrame([(1, "A")], "NumId bigint, UserId string")
    out = cohort.attach_subject_id(per_minute, coh).collect()
    assert [(r.PatientId, r.GlucoseDisplayTime, r.Value) for r in out] == [("A", T0, 100.0)]


@pytest.mark.parametrize("n, expected", [
    (10, {"train": [2, 3, 4, 5, 6], "val": [7, 8], "test": [9, 10]}),
    (1, {"test": [1]}),
])
def test_chronological_split(spark, n, expected):
    times = [T0 + timedelta(days=i, minutes=7 * i) for i in range(n)]
    df = spark.createDataFrame([(1, t) for t in times], "NumId bigint, GlucoseDisplayTime timestamp")
    out = split.chronological_split(df, ["NumId"], spec.TIME).toPandas()
    position = {t: i + 1 for i, t in enumerate(times)}
    out["rank"] = [position[t.to_pydatetime()] for t in out["GlucoseDisplayTime"]]
    got = {k: sorted(g["rank"]) for k, g in out.groupby("split")}
    assert got == expected


def test_fill_gaps(spark):
    df = spark.createDataFrame([("A", t, v) for t, v in zip(minutes(0, 5, 16, 21), [100.0, 110.0, 131.0, 120.0])],
                               "PatientId string, GlucoseDisplayTime timestamp, Value double")
    out = grid.fill_gaps(df, ["PatientId"]).orderBy(spec.TIME).toPandas()
    assert len(out) == 7
    filled = out[out["IsFilledIn"] == 1.0]
    assert list(filled[spec.TIME]) == minutes(10, 15, 20)
    assert filled["Value"].tolist() == pytest.approx([115.25] * 3)
    rounded = grid.fill_gaps(df, ["PatientId"], round_fill=True).where("IsFilledIn = 1").toPandas()
    assert set(rounded["Value"]) == {115.0}


def test_ticks_of_long_series_are_made_in_many_tasks(spark):
    series = spark.range(5).select(
        F.col("id").alias("NumId"), F.lit("2023-01-01").cast("timestamp").alias("a"),
        F.lit("2023-03-01").cast("timestamp").alias("b"))
    # Grouping gives adaptive execution a small table that it packs into one partition.
    series = series.groupBy("NumId").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    ticks = grid.explode_ticks(series, ["NumId"], "a", "b", 5, "t")
    sizes = [r["count"] for r in ticks.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 5 * (59 * 288 + 1)
    assert len(sizes) > 4 and max(sizes) < sum(sizes) / 2


def test_resample_first(spark):
    df = spark.createDataFrame([("A", t, v) for t, v in zip(minutes(0, 5, 16, 21), [100.0, 110.0, 131.0, 120.0])],
                               "PatientId string, GlucoseDisplayTime timestamp, Value float")
    out = grid.resample_first(df).orderBy("bucket_start").toPandas()
    assert list(out["bucket_start"]) == minutes(0, 5, 10, 15, 20)
    assert out["Value"].tolist() == pytest.approx([100, 110, 115.25, 131, 120])
    assert out["IsFilledIn"].tolist() == [0, 0, 1, 0, 0]


@pytest.mark.parametrize("values, lower, upper", [
    ([40, 50, 80, 100, 110, 120, 130, 150, 190, 200, 250], 50.0, 200.0),
    ([10, 20, 100, 150, 200, 300], 10.0, 200.0),
])
def test_personal_range(spark, values, lower, upper):
    df = series(spark, values)
    r = thresholds.personal_range(df).first()
    assert (r.lower, r.upper) == (lower, upper)
    flags = thresholds.range_flags(df.join(thresholds.personal_range(df), "PatientId"))
    if lower == 50.0:
        rows = flags.where("y_Binary = 1").orderBy("Value").collect()
        assert [(r.Value, r.is_below, r.is_above) for r in rows] == [(40.0, 1, 0), (250.0, 0, 1)]


def test_summary_differences_and_poincare(spark):
    df = series(spark, [100, 110, 105, 120, 90, 95])
    out = chunks.chunk_features(df, ["PatientId"]).first()
    assert out.Mean == pytest.approx(103.333333)
    assert out.StdDev == pytest.approx(10.801234)
    assert out.Median == 100.0
    assert out.AvgFirstDiff == pytest.approx(-0.833333)
    assert out.AvgSecDiff == pytest.approx(0.833333)
    assert out.StdFirstDiff == pytest.approx(15.942605)
    assert out.StdSecDiff == pytest.approx(28.180963)
    assert out.ShortTermVariance == pytest.approx(21.990765)
    assert out.LongTermVariance == pytest.approx(4.940268)
    assert out.VarianceRatio == pytest.approx(4.451330)
    flat = chunks.chunk_features(series(spark, [1, 2, 3, 4]), ["PatientId"]).first()
    assert (flat.ShortTermVariance, flat.LongTermVariance, flat.VarianceRatio) == (0.0, 0.0, 0.0)


def test_lags_cross_days_and_match_pandas(spark):
    # Readings every 7 hours for 20 days: many day borders, some days with one row.
    rows = [("A", T0 + timedelta(hours=7 * i), float((i * 37) % 101)) for i in range(70)]
    rows += [("B", T0 + timedelta(hours=23 * i), float(i)) for i in range(15)]
    df = spark.createDataFrame(rows, "PatientId string, GlucoseDisplayTime timestamp, Value double")
    out = index_series(df, ["PatientId"], spec.TIME, lags=["Value"], k=3).toPandas()
    out = out.sort_values(["PatientId", spec.TIME])
    for _, g in out.groupby("PatientId"):
        assert g["rank"].tolist() == list(range(1, len(g) + 1))
        for i in (1, 2, 3):
            expected = g["Value"].shift(i)
            got = g[f"Value_lag_{i}"]
            assert ((expected.isna() & got.isna()) | (expected == got)).all()


def test_chunk_sizes(spark):
    df = series(spark, [100 + (i % 7) for i in range(600)])
    out = chunks.chunk_features(df, ["PatientId"]).orderBy("Chunk").toPandas()
    assert out["n_rows"].tolist() == [287, 288, 25]


def test_entropies():
    x = [1, 2, 3, 4] * 3 + [9, 2, 3, 4]
    assert sample_entropy(x) == pytest.approx(0.405465, abs=1e-6)
    assert permutation_entropy(x) == pytest.approx(0.662591, abs=1e-6)
    assert sample_entropy([5.0] * 12) == 0.0
    assert sample_entropy(list(range(12))) is None


def test_sample_entropy_compares_values_once():
    """It equals a count over all pairs of windows, and a chunk takes one matrix of distances."""
    rng = np.random.default_rng(5)
    for n in (12, 40, 288):
        x = np.round(120 + np.cumsum(rng.normal(0, 3, n)))
        near = [[(np.abs(x[i:i + m] - x[j:j + m]) <= 0.2 * x.std()).all() for i in range(n - 4) for j in range(i)]
                for m in (4, 5)]
        b, a = map(sum, near)
        assert sample_entropy(x) == (pytest.approx(np.log(b / a)) if a else None)
    tracemalloc.start()
    sample_entropy(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * x.size ** 2 * x.itemsize


def test_entropies_in_spark(spark):
    x = [1, 2, 3, 4] * 3 + [9, 2, 3, 4]
    out = chunks.chunk_features(series(spark, x), ["PatientId"]).first()
    assert out.SampleEntropy == pytest.approx(0.405465, abs=1e-6)
    assert out.PermutationEntropy == pytest.approx(0.662591, abs=1e-6)
    short = chunks.chunk_features(series(spark, list(range(1, 11))), ["PatientId"]).first()
    assert short.SampleEntropy is None and short.PermutationEntropy is None


def test_chunk_change_and_trend(spark):
    df = spark.createDataFrame([("A", i, t) for i, t in enumerate([20, 10, 1, 10, 20, 20])],
                               "PatientId string, Chunk int, TotalOutOfRange bigint")
    out = chunks.chunk_change(df, ["PatientId"]).orderBy("Chunk").toPandas()
    assert out["DiffPrevious"].tolist()[1:] == [10, 9, -9, -10, 0]
    assert math.isnan(out["DiffPrevious"][0])
    assert out["target"].tolist() == [0, 1, 0, 0, -1, 0]
    sign = chunks.chunk_change(df, ["PatientId"], band=0).orderBy("Chunk").toPandas()
    assert sign["target"].tolist() == [0, 1, 1, -1, -1, 0]
    # One-sided variant: class -1 for any change below +9.
    one_sided = chunks.chunk_change(df, ["PatientId"], band=9, lower_band=-9).orderBy("Chunk").toPandas()
    assert one_sided["target"].tolist() == [0, 1, 0, -1, -1, -1]
    forecast = chunks.chunk_change(df, ["PatientId"], direction="next").orderBy("Chunk").toPandas()
    assert forecast["DiffPrevious"].tolist()[:5] == [10, 9, -9, -10, 0]


def test_subject_zscore(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("A", 3.0), ("B", 5.0), ("B", 5.0), ("C", 7.0)],
                               "g string, x double")
    out = scale.subject_zscore(df, ["g"], ["x"]).orderBy("g", "x").toPandas()
    assert out["scaled_x"][:3].tolist() == pytest.approx([-1.0, 0.0, 1.0])
    assert out["scaled_x"][3:].isna().all()


def test_age_groups_and_indexes(spark):
    c = spark.createDataFrame([(1, "u1", "c", 7, "no"), (2, "u2", "c", 57, "no"), (3, "u3", "b", 104, "no"),
                               (4, "u4", "a", 57, "yes-both")],
                              "NumId bigint, UserId string, Gender string, Age int, Treatment string")
    enc = cohort.encode_cohort(c).orderBy("NumId").toPandas()
    assert enc["AgeGroup"].tolist() == [0, 50, 100, 50]
    assert enc["Treatment_yes_both"].tolist() == [0, 0, 0, 1]
    idx = cohort.index_categories(c).where("column = 'Gender'").toPandas()
    assert dict(zip(idx["value"], idx["idx"])) == {"c": 0, "a": 1, "b": 2}
    vecs = cohort.one_hot_vectors(c, cohort.index_categories(c)).orderBy("NumId").toPandas()
    assert [list(v) for v in vecs["sex_vec"]] == [[1.0, 0.0], [1.0, 0.0], [0.0, 0.0], [0.0, 1.0]]


def test_union_splits_keeps_every_row(spark):
    train = spark.createDataFrame([(1, "train", 0), (1, "train", 0)], "NumId bigint, split string, Chunk int")
    val = spark.createDataFrame([(1, "val", 0, 5.0)], "NumId bigint, split string, Chunk int, x double")
    out = split.union_splits(train, val).toPandas()
    assert len(out) == 3
    assert out["x"].isna().sum() == 2
