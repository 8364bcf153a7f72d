"""Declared schemas of the source files."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 columns of the receiver export, in file order.
RAW_EXPORT_SCHEMA = T.StructType([
    T.StructField("_c0", T.IntegerType()),
    T.StructField("PostDate", T.TimestampType()),
    T.StructField("IngestionDate", T.TimestampType()),
    T.StructField("PostId", T.StringType()),
    T.StructField("PostTime", T.TimestampType()),
    T.StructField("PatientId", T.StringType()),
    T.StructField("Stream", T.StringType()),
    T.StructField("SequenceNumber", T.StringType()),
    T.StructField("TransmitterNumber", T.StringType()),
    T.StructField("ReceiverNumber", T.StringType()),
    T.StructField("RecordedSystemTime", T.TimestampType()),
    T.StructField("RecordedDisplayTime", T.TimestampType()),
    T.StructField("RecordedDisplayTimeRaw", T.TimestampType()),
    T.StructField("TransmitterId", T.StringType()),
    T.StructField("TransmitterTime", T.StringType()),
    T.StructField("GlucoseSystemTime", T.TimestampType()),
    T.StructField("GlucoseDisplayTime", T.TimestampType()),
    T.StructField("GlucoseDisplayTimeRaw", T.StringType()),
    T.StructField("Value", T.FloatType()),
    T.StructField("Status", T.StringType()),
    T.StructField("TrendArrow", T.StringType()),
    T.StructField("TrendRate", T.FloatType()),
    T.StructField("IsBackFilled", T.StringType()),
    T.StructField("InternalStatus", T.StringType()),
    T.StructField("SessionStartTime", T.StringType()),
])

# The three export columns the analysis uses.
READING_COLUMNS = ["PatientId", "GlucoseDisplayTime", "Value"]

# Cohort file; its unnamed first column is the numeric subject id.
COHORT_SCHEMA = T.StructType([
    T.StructField("NumId", T.LongType()),
    T.StructField("UserId", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("DOB", T.TimestampType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("DiabetesType", T.StringType()),
    T.StructField("Treatment", T.StringType()),
])

# Fixed six-column schema of a stored readings table.
READINGS_SCHEMA = T.StructType([
    T.StructField("NumId", T.IntegerType()),
    T.StructField("PatientId", T.StringType()),
    T.StructField("Value", T.FloatType()),
    T.StructField("GlucoseDisplayTime", T.TimestampType()),
    T.StructField("GlucoseDisplayTimeRaw", T.StringType()),
    T.StructField("GlucoseDisplayDate", T.DateType()),
])

# Web app store and its create/update requests.
STORE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("PatientId", T.StringType()),
    T.StructField("GlucoseDisplayTime", T.TimestampType()),
    T.StructField("Value", T.IntegerType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("NumId", T.LongType()),
    T.StructField("PatientId", T.StringType()),
    T.StructField("GlucoseDisplayTime", T.TimestampType()),
    T.StructField("Value", T.IntegerType()),
])
