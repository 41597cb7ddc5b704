"""Exact percentiles that occur in the data, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, shares: Mapping[str, int], width: int,
                      count: str = "n") -> DataFrame:
    """Per group: its rows (``count``) and, for each name in ``shares``, the smallest value that at least that percentage
    of them do not exceed. ``value`` must be an integer column; NULL values are left out. A NULL group is a group.

    Equal values are counted first, which Spark combines before the shuffle. Running sums over ranges of ``width`` then
    show in which range a percentile lies, and only the values in that range are ranked. So a task sees at most the
    ranges of a group, or the distinct values of one range.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("range", F.floor(F.col("value") / F.lit(width)))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*group, "range").agg(F.sum("rows").alias("rows")).select(
        *group, "range", "rows", F.sum("rows").over(whole).alias(count),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("below"))
    # The rank of a percentile: the share of the rows, rounded up.
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col(count) * share / 100).alias("rank"))
                      for name, share in shares.items()])
    wanted = ranges.withColumn("wanted", F.explode(ranks)).where(
        (F.col("wanted.rank") > F.col("below")) & (F.col("wanted.rank") <= F.col("below") + F.col("rows")))
    # NULL groups must meet their own rows, so the join compares NULL-safely.
    wanted = wanted.select(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)], F.col("range").alias("r"), count,
                           "wanted.name", (F.col("wanted.rank") - F.col("below")).alias("rank"))
    same = F.col("range") == F.col("r")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"g{i}"))
    upto = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("rows").over(upto)).join(wanted, same)
    reached = F.when(F.col("upto") >= F.col("rank"), F.col("value"))
    return ranked.groupBy(*group, count).agg(
        *[F.min(F.when(F.col("name") == name, reached)).alias(name) for name in shares])
