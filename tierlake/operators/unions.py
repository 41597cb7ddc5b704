"""Unions of tables whose columns may differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_strict(first: DataFrame, second: DataFrame) -> DataFrame:
    """``UNION ALL`` by column position, keeping every row.

    Inputs with different column counts are refused (Spark raises
    ``NUM_COLUMNS_MISMATCH`` when the plan is analysed); nothing is padded or
    dropped.
    """
    return first.union(second)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union matched by column name; columns missing on one side read NULL.

    Columns keep ``first``'s order, followed by columns only ``second`` has.
    """
    return first.unionByName(second, allowMissingColumns=True)


def tier_union(hot: DataFrame, lake: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Present hot and historic rows as one table although their columns differ.

    With ``keys``, a lake row whose key is also hot is left out so the hot row
    wins; lake rows with a NULL key part never match and are kept. Lake repeats
    stay repeated. The lake side must already carry the hot column types.
    """
    if keys:
        lake = lake.join(hot.select(*keys), list(keys), "left_anti")
    return union_by_name(hot, lake).select(
        *hot.columns, *[c for c in lake.columns if c not in hot.columns]
    )
