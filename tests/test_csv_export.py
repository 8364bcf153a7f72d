"""Readings from CSV files with odd fields, which are made up for the test."""

from __future__ import annotations

import tempfile

from sensorframe.sources.readers import read_csv_cohort, read_csv_readings
from sensorframe.sources.schemas import RAW_EXPORT_SCHEMA


def line(**fields) -> str:
    return ",".join(fields.get(c, "") for c in RAW_EXPORT_SCHEMA.names) + "\n"


def test_only_used_columns_are_judged(spark):
    folder = tempfile.mkdtemp()
    time = "2023-01-02 03:04:05"
    with open(f"{folder}/glucose_records_1.csv", "w", newline="") as out:
        out.write(",".join(RAW_EXPORT_SCHEMA.names) + "\n")
        out.write(line(_c0="not a number", PatientId='" A, ""b""\n é"', GlucoseDisplayTime=time, Value="101.0",
                       InternalStatus='"dump,\nof ""text"""'))
        out.write(line(PatientId="p2", GlucoseDisplayTime="yesterday", Value="n/a", TrendRate="n/a"))
    with open(f"{folder}/notes.csv", "w") as out:
        out.write("not,readings\n")
    with open(f"{folder}/cohort.csv", "w") as out:
        out.write(",UserId,Gender,DOB,Age,DiabetesType,Treatment\n7, A,Male,1960-01-01,old,Type 2,no\n")
    rows = read_csv_readings(spark, folder).collect()
    assert [(r["PatientId"], r["Value"]) for r in rows] == [(' A, "b"\n é', 101.0), ("p2", None)]
    assert str(rows[0]["GlucoseDisplayTime"]) == time and rows[1]["GlucoseDisplayTime"] is None
    cohort = read_csv_cohort(spark, folder).first()
    assert (cohort["NumId"], cohort["UserId"], cohort["Age"]) == (7, " A", None)
