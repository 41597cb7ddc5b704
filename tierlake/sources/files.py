"""Lake files: Parquet datasets, CSV exports and JSON Lines reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Text timestamps written by our sinks keep microseconds and the offset, so a
# round trip through CSV or JSON loses nothing.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TEXT_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV dialect shared by the writer and the reader: RFC 4180 quoting (a quote
# inside a field is doubled), spaces kept as they are, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TEXT_TIMESTAMP_FORMAT,
    "timestampNTZFormat": TEXT_TIMESTAMP_NTZ_FORMAT,
}


def parquet_scan(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """A whole Parquet dataset with the schema stored in its files.

    ``merge_schema`` reads the superset of the columns of all files, so a
    column added by later appends is not silently dropped.
    """
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def parquet_with_schema(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet dataset read with a declared schema (missing columns read NULL)."""
    return spark.read.schema(schema).parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV file or folder with a header row.

    Column names come from the header. Without ``schema`` there is no type
    inference: every column is a string, and an empty field reads as NULL (so
    does an empty string written by :func:`tierlake.sinks.files.csv_write`).
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def json_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines read with a declared schema; a field absent from a line is NULL."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TEXT_TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def read_if_there(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """The Parquet dataset at ``path`` with a declared schema; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
