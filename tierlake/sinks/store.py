"""Writing rows back into a keyed store, whether it is reached through a connector or kept in files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.upsert import LAYOUT, upsert_into, write_keyed_table
from tierlake.session import new_path
from tierlake.sources.files import read_if_there
from tierlake.sources.store import Store, file_store


def writable_store(spark: SparkSession, store: Store, table: str, keys: Sequence[str]) -> Store:
    """The store itself if ``table`` can be upserted there; else a new one in the session's shared folder with a copy.

    A connector's tables can be, and so can file tables laid out by key. A plain Parquet file or folder is an export that
    other jobs read; it is never changed.
    """
    if store.root is None or not read_if_there(spark, "buckets int", f"{store.location(table)}/{LAYOUT}").isEmpty():
        return store
    copy = file_store(new_path(spark, "store"), **store.options)
    write_keyed_table(store.table(spark, table), copy.location(table), keys,
                      int(spark.conf.get("spark.sql.shuffle.partitions")))
    return copy


def upsert_rows(spark: SparkSession, store: Store, table: str, rows: DataFrame, keys: Sequence[str],
                ttl_seconds: int | None = None, consistency: str | None = None) -> None:
    """Replace the stored rows of the same keys by ``rows`` (one for each key) and add those with new keys.

    ``ttl_seconds`` and ``consistency`` hold for this write only. A file-backed store has no use for them: it purges
    nothing by itself, and its reads see every finished write.
    """
    if store.root is None:
        store.with_connection(write_consistency=consistency).append(rows, table, ttl_seconds=ttl_seconds)
    else:
        upsert_into(spark, store.location(table), rows, keys)
