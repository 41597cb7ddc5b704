"""Keyed upserts: settle a write batch, then replace stored rows by key.

Rules:

- Rows with a NULL key are rejected.
- Within a batch, per key the latest write wins. Ties on the write time go to
  the greater values in the order given (NULL lowest); exact repeats are one
  row. The winner is found with a grouped ``max`` over a struct of the
  ordering columns, which Spark combines map-side, so a key written many
  times in a batch never gathers its rows in one task.
- A settled row replaces its key's stored row whole; keys not in the batch
  stay as they are. Applying the same batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.session import new_path, remove_path, work_root
from tierlake.sinks.files import parquet_partitioned
from tierlake.sinks.replace import finish_replacements, replace_partitions

BUCKET_COLUMN = "key_bucket"
# Beside the buckets; readers skip names that begin with an underscore.
LAYOUT = "_layout"


def reject_null_keys(batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows with a full key and rejected rows."""
    ok = None
    for k in keys:
        term = F.col(k).isNotNull()
        ok = term if ok is None else ok & term
    return batch.where(ok), batch.where(~ok)


def settle_batch(batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` columns, NULL lowest.

    The remaining columns break any tie left, so the result is repeatable.
    Rows with a NULL key part are dropped.
    """
    good, _ = reject_null_keys(batch, keys)
    rest = [c for c in batch.columns if c not in keys and c not in order]
    win = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__w")
    settled = good.groupBy(*keys).agg(win)
    return settled.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in [*order, *rest]]).select(
        *batch.columns
    )


def upsert(current: DataFrame, settled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after replacing stored rows by the settled batch's rows.

    ``settled`` must carry ``current``'s columns (by name) and one row per key.
    """
    kept = current.join(settled.select(*keys), list(keys), "left_anti")
    return kept.unionByName(settled.select(*current.columns))


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The storage bucket of a key: a hash of its parts modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def write_keyed_table(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Write a new keyed table partitioned by key bucket, so later upserts can
    rewrite only the buckets their batch touches."""
    parquet_partitioned(df.withColumn(BUCKET_COLUMN, key_bucket(keys, buckets)), path, [BUCKET_COLUMN],
                        one_file_per_partition=False, mode="errorifexists")
    df.sparkSession.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/{LAYOUT}")


def stored_buckets(spark: SparkSession, path: str) -> int:
    """How many buckets the keyed table at ``path`` was written with."""
    return spark.read.schema("buckets int").parquet(f"{path}/{LAYOUT}").first()[0]


def upsert_into(spark: SparkSession, path: str, settled: DataFrame, keys: Sequence[str]) -> int:
    """Upsert a settled batch into the keyed table at ``path``; returns the
    number of buckets rewritten.

    Only the buckets holding a batch key are read (partition pruning),
    merged and replaced (dynamic partition overwrite); every other bucket's
    files stay as they are, so the cost follows the batch, not the table. The
    merged buckets are staged under the work root first, because a write may
    not read the partitions it replaces. Repeating an upsert changes nothing,
    and an upsert that was stopped while it replaced buckets is finished first.
    """
    work_root(spark)
    finish_replacements(spark, path)
    # Settled once, so that every step sees the same batch.
    batch = settled.withColumn(BUCKET_COLUMN, key_bucket(keys, stored_buckets(spark, path))).checkpoint()
    # One row per touched bucket: bounded by their number.
    touched = sorted(r[0] for r in batch.select(BUCKET_COLUMN).distinct().collect())
    if not touched:
        return 0
    in_touched = F.col(BUCKET_COLUMN).isin(touched)
    current = spark.read.schema(batch.schema).parquet(path).where(in_touched)
    merged = upsert(current, batch.select(*current.columns), keys)
    staged = new_path(spark, "upsert_stage")
    parquet_partitioned(merged, staged, [BUCKET_COLUMN], one_file_per_partition=False, mode="errorifexists")
    replace_partitions(spark, path, staged, BUCKET_COLUMN, touched)
    remove_path(spark, staged)
    return len(touched)
