"""Ordered results without gathering a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.session import work_root


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    Spark plans a ranking filtered to ``rank <= n`` with a partial group limit
    before the shuffle, so each map task sends at most ``n`` rows per group and
    a very large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number all rows 1..N in ``order``, in parallel.

    A window without a partition would sort the whole input in one task.
    Instead the rows are range-partitioned and sorted by ``order`` across
    tasks, numbered within each task, and shifted by the row counts of the
    earlier tasks. The offsets table has one row per task, so its broadcast
    is bounded by the partition count, not the data. The sorted rows are
    checkpointed to the session's checkpoint folder, which also cuts the
    lineage. ``order`` should be a total order for the numbering to be
    repeatable.
    """
    work_root(df.sparkSession)
    # Checkpointed once so the counts and the rows come from the same
    # partitions: range bounds are sampled, and two evaluations could differ.
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        # The id holds the task number in its upper bits and the row's
        # position within the task (in sorted order) in its lower 33 bits.
        .withColumn("__part", F.shiftright("__id", 33))
        .withColumn("__local", (F.col("__id") - F.shiftleft(F.col("__part"), 33)) + 1)
    )
    counts = ranged.groupBy("__part").agg(F.max("__local").alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
        .drop("__id", "__part", "__local", "__offset")
    )
