"""SQL names for sources and DataFrames.

Two policies, matching two habits of working with the tiers:

- :func:`source_view` names an external table once. Registering a name that is
  already taken is an error and leaves the earlier definition in place.
- :func:`dataframe_view` names a DataFrame, replacing any earlier view.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.store import PUSHDOWN_OPTION, Store

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _quote_option(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def source_view(
    spark: SparkSession, view: str, store: Store, table: str, pushdown: bool = True
) -> DataFrame:
    """Register ``store``'s ``table`` as the session view ``view``; return it.

    The view is defined over the source itself (``CREATE TEMPORARY VIEW ...
    USING``), so later queries through the name are planned against the source
    and their filters are handed to it. Filter pushdown is switched on for the
    source (a Parquet source always pushes filters down while the session's
    ``spark.sql.parquet.filterPushdown`` is on, its default). A name already
    in use raises ``TEMP_TABLE_OR_VIEW_ALREADY_EXISTS``.
    """
    if not _NAME.match(view):
        raise ValueError(f"not a plain SQL name: {view!r}")
    opts = store.table_options(table)
    opts[PUSHDOWN_OPTION] = "true" if pushdown else "false"
    options = ", ".join(f"{_quote_option(k)} {_quote_option(v)}" for k, v in opts.items())
    spark.sql(f"CREATE TEMPORARY VIEW `{view}` USING {store.format} OPTIONS ({options})")
    return spark.table(view)


def dataframe_view(df: DataFrame, view: str) -> DataFrame:
    """Name ``df`` as the session view ``view``, replacing any earlier view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def sql_select(spark: SparkSession, query: str, **args: object) -> DataFrame:
    """Run SQL over registered views; values are bound as named parameters."""
    return spark.sql(query, args=args or None)
