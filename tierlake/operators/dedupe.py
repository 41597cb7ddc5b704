"""Removing repeated rows and choosing one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL. Rows differing anywhere stay.

    Planned as a hash aggregate on all columns, with map-side combining, so
    rerun loads that doubled whole days shrink before the shuffle.
    """
    return df.dropDuplicates()


def pick_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    drop_null_keys: bool = True,
    null_smallest: bool = False,
) -> DataFrame:
    """One row per key: the first row by ``order``.

    Remaining ties go to the smallest values of all other columns in turn (NULL
    last, or first with ``null_smallest``), so the choice is repeatable, and
    identical repeats count once. Rows with a NULL key part are
    dropped (``drop_null_keys``) rather than gathered into one group.
    """
    if drop_null_keys:
        cond = None
        for k in keys:
            term = F.col(k).isNotNull()
            cond = term if cond is None else cond & term
        df = df.where(cond)
    rest = [F.col(c).asc_nulls_first() if null_smallest else F.col(c).asc_nulls_last()
            for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn("__pick", F.row_number().over(w)).where("__pick = 1").drop("__pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, null_smallest: bool = False) -> DataFrame:
    """One row per key: the latest ``ts`` (ties broken by the other columns)."""
    return pick_one_per_key(df, keys, [F.col(ts).desc_nulls_last()], null_smallest=null_smallest)


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """One row per key: the earliest ``ts`` (ties broken by the other columns)."""
    return pick_one_per_key(df, keys, [F.col(ts).asc_nulls_last()])
