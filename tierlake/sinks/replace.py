"""Replacing partitions of a stored dataset so that a stopped run can be finished.

Spark replaces partitions one after another when a write is committed. A run that dies there leaves some partitions old,
some new and perhaps one missing. So the new content is staged first, and a journal beside the partitions says what is
about to be replaced and where the staged rows are. The next job on the dataset finds the open entry and does it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.sinks.files import parquet_partitioned
from tierlake.sources.files import read_if_there

# Readers of the dataset skip names that begin with an underscore.
JOURNAL = "_replacements"
_ENTRY = "number long, staged string, column string, replaced array<string>, emptied array<string>, done boolean"


def _record(spark: SparkSession, path: str, *entry: object) -> None:
    spark.createDataFrame([entry], _ENTRY).coalesce(1).write.mode("append").parquet(f"{path}/{JOURNAL}")


def _replace(spark: SparkSession, path: str, staged: str, column: str, replaced: Sequence[str], emptied: Sequence[str]) -> None:
    schema = spark.read.parquet(path).schema
    rows = spark.read.schema(schema).parquet(staged)
    parquet_partitioned(rows.where(F.col(column).cast("string").isin(list(replaced))), path, [column],
                        one_file_per_partition=False)
    # A dynamic overwrite leaves a partition alone that has no rows left, so it gets an empty file.
    for value in emptied:
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_partitions(spark: SparkSession, path: str, staged: str, column: str, replaced: Sequence[object],
                       emptied: Sequence[object] = ()) -> None:
    """Give the partitions ``replaced`` (values of ``column``) of the dataset at ``path`` the rows that ``staged`` has for them.

    ``emptied`` are those for which it has none. Both datasets are partitioned by ``column``. All other partitions keep
    their files. The caller removes ``staged`` afterwards. One job at a time may replace partitions of a dataset.
    """
    number = read_if_there(spark, _ENTRY, f"{path}/{JOURNAL}").agg(F.max("number")).first()[0] or 0
    entry = (number + 1, staged, column, [str(v) for v in replaced], [str(v) for v in emptied])
    _record(spark, path, *entry, False)
    _replace(spark, path, *entry[1:])
    _record(spark, path, *entry, True)


def finish_replacements(spark: SparkSession, path: str) -> int:
    """Do again what a stopped run left open at ``path``; returns how many replacements that were.

    Doing one twice gives the same rows. Staged rows of a stopped run stay where they are.
    """
    journal = read_if_there(spark, _ENTRY, f"{path}/{JOURNAL}")
    left = journal.groupBy("number", "staged", "column", "replaced", "emptied").agg(F.max("done").alias("done")).where("NOT done")
    # At most one entry for each run that was stopped.
    entries = sorted(left.drop("done").collect())
    for entry in entries:
        _replace(spark, path, *entry[1:])
        _record(spark, path, *entry, True)
    return len(entries)


def remove_rows(spark: SparkSession, path: str, column: str, gone: Column, staged: str) -> int:
    """Remove the rows where ``gone`` holds from the dataset at ``path``, which is partitioned by ``column``.

    Only partitions that hold such rows are read whole and replaced; ``staged`` is a new path for what stays of them.
    Rows for which ``gone`` is NULL stay. Returns the number of rows removed. A second run removes none.
    """
    finish_replacements(spark, path)
    stored: DataFrame = spark.read.parquet(path)
    gone = F.coalesce(gone, F.lit(False))
    # One row per partition.
    held = stored.groupBy(column).agg(F.count_if(gone).alias("gone"), F.count(F.lit(1)).alias("rows")).where("gone > 0").collect()
    if not held:
        return 0
    parquet_partitioned(stored.where(F.col(column).isin([r[column] for r in held]) & ~gone), staged, [column],
                        one_file_per_partition=False, mode="errorifexists")
    replace_partitions(spark, path, staged, column, [r[column] for r in held],
                       [r[column] for r in held if r["gone"] == r["rows"]])
    return sum(r["gone"] for r in held)
