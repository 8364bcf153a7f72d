"""Readers for the raw export, the cohort and stored tables.

Every reader declares its schema, so a scan never infers types and Catalyst
can prune the 25 export columns down to the three the analysis uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensorframe.sources.schemas import (
    COHORT_SCHEMA,
    RAW_EXPORT_SCHEMA,
    READING_COLUMNS,
    READINGS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named Parquet table with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, name))


def _converted(rows: DataFrame, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """Text columns read as declared; what can't be read becomes NULL."""
    return rows.select(*[
        F.col(c) if schema[c].dataType == StringType() else F.col(c).try_cast(schema[c].dataType).alias(c)
        for c in columns])


def read_csv_text(spark: SparkSession, path: str, schema: StructType, path_glob: str | None = None) -> DataFrame:
    """A CSV file or folder with a header, all declared columns as text.

    Quoted fields may hold commas, line breaks and doubled quotes, so that one
    task reads a file from its start to its end; an export is spread over files.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    reader = spark.read.schema(text).options(
        header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return (reader.option("pathGlobFilter", path_glob) if path_glob else reader).csv(path)


def read_csv_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The three analysed columns of the export's CSV files in a folder.

    Only these columns are converted: bad text in any other drops nothing.
    """
    rows = read_csv_text(spark, folder, RAW_EXPORT_SCHEMA, "*glucose_records*")
    return _converted(rows, RAW_EXPORT_SCHEMA, READING_COLUMNS)


def read_csv_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort file beside the export; the header of its first column, NumId, is empty."""
    rows = read_csv_text(spark, f"{folder.rstrip('/')}/cohort.csv", COHORT_SCHEMA)
    return _converted(rows, COHORT_SCHEMA, COHORT_SCHEMA.names)


def read_raw_export(spark: SparkSession, path: str, fmt: str = "parquet",
                    path_glob: str | None = None) -> DataFrame:
    """Read the device export under its declared 25-column schema.

    For CSV, malformed rows are dropped.  Spark parses only the columns a
    query uses, so a bad value in a column that is pruned away does not drop
    its row: rows are judged only on the columns used.
    """
    reader = spark.read.schema(RAW_EXPORT_SCHEMA)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "DROPMALFORMED").csv(path)
    return reader.format(fmt).load(path)


def read_cohort(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the cohort under its declared schema.

    In the CSV form the first header is empty; the declared schema names that
    column ``NumId``.
    """
    reader = spark.read.schema(COHORT_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def read_readings_fixed_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings table under the fixed six-column schema.

    Columns of the schema that the files lack come back as NULL; other file
    columns are not read at all.
    """
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def read_stage(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a derived table from one or more folders or files.

    Spark skips marker files such as ``_SUCCESS``; a stray pandas index column
    is dropped.
    """
    df = spark.read.parquet(*paths)
    return df.drop("__index_level_0__")
