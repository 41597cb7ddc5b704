"""Writing lake datasets and reports.

Save modes are explicit: ``errorifexists`` refuses an existing path and leaves
it untouched, ``append`` only adds files, and partition overwrites are dynamic
so a rerun replaces only the partitions it writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.sources.files import CSV_OPTIONS, TEXT_TIMESTAMP_FORMAT, TEXT_TIMESTAMP_NTZ_FORMAT


def parquet_create(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Write a new Parquet dataset; fails with PATH_ALREADY_EXISTS if it exists.

    ``sort_by`` sorts rows within each written file, so filters on those
    columns can skip row groups by their statistics.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path)


def parquet_append(df: DataFrame, path: str) -> None:
    """Add files to a Parquet dataset (creating it if absent); no deduplication."""
    df.write.mode("append").parquet(path)


def parquet_single_file(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as exactly one Parquet data file (create or append).

    The rows are gathered by a shuffle into one partition, so everything before
    the write (scan, filters, joins) still runs in parallel; only the writing
    task is single.
    """
    df.repartition(1).write.mode(mode).parquet(path)


def parquet_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    one_file_per_partition: bool = True,
    mode: str = "overwrite",
    sort_by: Sequence[str] = (),
) -> None:
    """Write a dataset partitioned by ``partition_cols``.

    Overwrites are dynamic: only the partitions present in ``df`` are replaced
    and all others stay, so rerunning a load is repeatable and an empty load
    changes nothing.

    With ``one_file_per_partition`` the rows of each partition value are
    hashed to one task, which writes one file for it (the layout day and
    hour archives promise). Otherwise rows are rebalanced by the partition
    columns: adaptive execution splits a heavy partition value across tasks
    and packs light ones together, so files stay near the advisory partition
    size whatever the skew.

    ``sort_by`` sorts rows within each written file (no extra shuffle), so
    Parquet's per-row-group minimum and maximum of those columns are tight
    and later filters on them skip most row groups.
    """
    cols = [F.col(c) for c in partition_cols]
    df = df.repartition(*cols) if one_file_per_partition else df.hint("rebalance", *partition_cols)
    if sort_by:
        df = df.sortWithinPartitions(*partition_cols, *sort_by)
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def json_write(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON Lines; refuses an existing path.

    NULL fields are left out of lines; timestamps keep microseconds and their
    offset. With ``single_file`` the rows go through one writing task and the
    output folder holds exactly one data file.
    """
    if single_file:
        df = df.repartition(1)
    (
        df.write.mode("errorifexists")
        .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TEXT_TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def csv_write(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header row (fields quoted where needed, NULL empty)."""
    if single_file:
        df = df.repartition(1)
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def bucketed_table(df: DataFrame, name: str, keys: Sequence[str], buckets: int, path: str) -> None:
    """Save ``df`` as the catalog table ``name`` at ``path``, bucketed and sorted on ``keys``.

    Rows are first hashed by the keys into ``buckets`` partitions, the same
    hash the buckets use, so each bucket is written by one task as one file.
    Two tables bucketed the same way join on ``keys`` with no exchange.
    """
    (
        df.repartition(buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(name)
    )
