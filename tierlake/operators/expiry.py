"""Time-to-live expiry of rows and of single column values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.ttl import is_live


def ttl_expire(df: DataFrame, written_at: str, ttl_seconds: str, as_of: Column) -> DataFrame:
    """Rows still live at ``as_of`` (a NULL TTL never expires)."""
    return df.where(is_live(written_at, ttl_seconds, as_of))


def ttl_expire_columns(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, tuple[str, str]],
    as_of: Column,
) -> DataFrame:
    """Per-column expiry: ``values`` maps a column to its (write time, TTL) columns.

    An expired value reads NULL. A row is dropped once none of its values is
    live; a live value that is stored NULL still keeps the row. Output: the
    key columns and the value columns.
    """
    live = {c: is_live(w, t, as_of) for c, (w, t) in values.items()}
    any_live = None
    for cond in live.values():
        any_live = cond if any_live is None else any_live | cond
    return df.where(any_live).select(
        *keys, *[F.when(live[c], F.col(c)).alias(c) for c in values]
    )
