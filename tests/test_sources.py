"""Readers and writers: CSV export with malformed rows, cohort CSV, fixed schema, stored tables."""

from __future__ import annotations

import os
import tempfile

from sensorframe.operators.clean import minute_readings
from sensorframe.sources import readers, sinks

HEADER = ("_c0,PostDate,IngestionDate,PostId,PostTime,PatientId,Stream,SequenceNumber,TransmitterNumber,"
          "ReceiverNumber,RecordedSystemTime,RecordedDisplayTime,RecordedDisplayTimeRaw,TransmitterId,"
          "TransmitterTime,GlucoseSystemTime,GlucoseDisplayTime,GlucoseDisplayTimeRaw,Value,Status,TrendArrow,"
          "TrendRate,IsBackFilled,InternalStatus,SessionStartTime")


def _row(i, subject, ts, value, trend_rate="0.5"):
    # Made-up export rows for the test.
    return (f"{i},2023-03-01 00:00:00,2023-03-01 00:00:00,p1,2023-03-01 01:00:00,{subject},EGV,{i},T1,R1,"
            f"{ts},{ts},{ts},X1,100,{ts},{ts},{ts}-05:00,{value},,Flat,{trend_rate},False,,1677628800")


def test_csv_export_drops_rows_malformed_in_used_columns(spark):
    folder = tempfile.mkdtemp()
    lines = [HEADER,
             _row(0, "A", "2023-03-01 00:00:10", "100"),
             _row(1, "A", "2023-03-01 00:05:10", "not-a-number"),
             _row(2, "A", "2023-03-01 00:10:10", "110", trend_rate="fast"),
             _row(3, "B", "2023-03-01 00:00:30", "120")]
    with open(os.path.join(folder, "glucose_records_part1.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "notes.csv"), "w") as fh:
        fh.write("unrelated,file\n1,2\n")
    raw = readers.read_raw_export(spark, folder, fmt="csv", path_glob="*glucose_records*.csv")
    r = minute_readings(raw).orderBy("PatientId", "GlucoseDisplayTime").collect()
    # The bad Value drops its row; the bad TrendRate is in an unused column and does not.
    assert [(x.PatientId, x.Value) for x in r] == [("A", 100.0), ("A", 110.0), ("B", 120.0)]


def test_cohort_csv_names_first_column(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "cohort.csv"), "w") as fh:
        # Made-up cohort rows for the test; the first header is empty.
        fh.write(",UserId,Gender,DOB,Age,DiabetesType,Treatment\n"
                 "7,u7,Female,1960-01-01 00:00:00,63,Type 2,no\n")
    c = readers.read_cohort(spark, folder, fmt="csv").collect()
    assert c[0].NumId == 7 and c[0].UserId == "u7" and c[0].Age == 63


def test_fixed_schema_reads_absent_columns_as_null(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    spark.createDataFrame([("A", 1.0)], "PatientId string, Value float").write.parquet(path)
    row = readers.read_readings_fixed_schema(spark, path).first()
    assert row.NumId is None and row.GlucoseDisplayDate is None and row.PatientId == "A"


def test_materialize_reuses_only_complete_tables(spark):
    root = os.path.join(tempfile.mkdtemp(), "stored")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "k")

    assert sinks.materialize(spark, root, build).count() == 5
    assert sinks.materialize(spark, root, build).count() == 5
    assert len(calls) == 1
    # A version without its completion marker is never read and never deleted:
    # the rebuild goes to a new version beside it.
    (first,) = [d for d in os.listdir(root) if d.startswith("v-")]
    os.remove(os.path.join(root, first, "_SUCCESS"))
    assert sinks.materialize(spark, root, build).count() == 5
    assert len(calls) == 2
    versions = sorted(d for d in os.listdir(root) if d.startswith("v-"))
    assert len(versions) == 2 and versions[0] == first
