"""As-of join: each row with the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.session import new_path


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
              ties: Sequence[str] = (), slot_seconds: int = 600) -> DataFrame:
    """Every left row with the right row of its key that has the latest ``right_time`` at or before ``left_time``.

    If several right rows share that time, the greatest values of ``ties`` win, then those of the other columns. Left
    rows without a match, or with a NULL key or time, read NULL in the right columns; right rows with a NULL key or time
    match nothing. Output: the left columns, then the right columns besides the keys. The other names must differ.

    Both tables are merged into one stream of events in time order, and the latest right row is carried forward. A key
    never has to fit into one task: its time is cut into slots of ``slot_seconds``. Within a slot the row is carried by
    a window; what an earlier slot hands over is found from one row per slot, so even the heaviest key sorts no more
    than the slots in its history. The events are written once to the session's shared folder, since both steps
    read them.
    """
    spark = left.sparkSession
    others = [c for c in right.columns if c not in (*keys, right_time, *ties)]
    clash = set(left.columns) & {right_time, *ties, *others}
    if clash:
        raise ValueError(f"columns in both tables: {sorted(clash)}")
    names = [f"k{i}" for i in range(len(keys))]
    slot = F.floor(F.unix_micros("at") / F.lit(slot_seconds * 1_000_000))
    payload = F.struct(*left.columns)
    events = left.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(left_time).alias("at"),
                         payload.alias("row"), F.lit(None).alias("match"))
    sources = right.where(F.col(right_time).isNotNull()).dropna(subset=list(keys)).select(
        *[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(right_time).alias("at"), F.lit(None).alias("row"),
        F.struct(right_time, *ties, *others).alias("match"))
    # Rows without a time find nothing. They get slots of their own, before all others, so that they spread.
    early = F.lit(-(1 << 40)) - F.pmod(F.xxhash64("row"), F.lit(1 << 10))
    path = new_path(spark, "events")
    events.unionByName(sources).withColumn("slot", F.coalesce(slot, early)).write.parquet(path)
    events = spark.read.parquet(path)

    in_slot = Window.partitionBy(*names, "slot").orderBy(F.col("at"), F.col("row").isNotNull(), F.col("match"))
    carried = events.withColumn("match", F.last("match", ignorenulls=True).over(
        in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(F.col("row").isNotNull())
    earlier = Window.partitionBy(*names).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    handed = events.groupBy(*names, "slot").agg(F.max("match").alias("last")).select(
        *names, "slot", F.last("last", ignorenulls=True).over(earlier).alias("handed")).where(F.col("handed").isNotNull())
    found = carried.join(handed, [*names, "slot"], "left").select("row", F.coalesce("match", "handed").alias("match"))
    return found.select("row.*", *[F.col(f"match.{c}").alias(c) for c in right.columns if c not in keys])
