"""Validation profiles and schema comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column_profile(df: DataFrame, rules: Mapping[str, Column | None]) -> DataFrame:
    """Per column of ``df``: rows, nulls, blanks, bad and distinct values.

    ``rules`` maps a column name to a parsed expression that is NULL where the
    value fails its rule (no entry, or None, means the column has no rule).
    Blanks are non-NULL values that are empty after trimming spaces; bad values
    are non-NULL, non-blank values whose rule fails.

    The table is unpivoted to (column, value) pairs and aggregated twice:
    first by (column, value), which Spark combines map-side so a value repeated
    a billion times costs one row per task, then by column over those small
    groups. Distinct counts fall out of the first level, exactly.
    """
    cells = []
    for c in df.columns:
        rule = rules.get(c)
        raw = F.col(c).cast("string")
        blank = raw.isNotNull() & (F.trim(raw) == "")
        bad = (raw.isNotNull() & ~blank & rule.isNull()) if rule is not None else F.lit(False)
        cells.append(F.struct(F.lit(c).alias("column_name"), raw.alias("value"), bad.alias("bad")))
    long = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("bad").cast("int")).alias("bad")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in df.columns]), F.col("column_name"))
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
            F.sum(F.when(F.col("value").isNotNull() & (F.trim("value") == ""), F.col("n")).otherwise(0))
            .cast("bigint")
            .alias("blanks"),
            F.sum(F.when(F.col("bad") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("bad"),
            F.count("value").cast("bigint").alias("distinct_values"),
        )
        .orderBy(order)
    )


def schema_drift(spark: SparkSession, pairs: Mapping[str, tuple[StructType, StructType]]) -> DataFrame:
    """Compare hot and lake schemas column by column before a union or join.

    ``pairs`` maps a pair name to (hot schema, lake schema). Names compare
    case-insensitively and are shown lower case. State is ``same``,
    ``type_differs``, ``hot_only`` or ``lake_only``. Only schemas (metadata)
    are compared; no table data is read.
    """
    rows = []
    for pair, (hot, lake) in pairs.items():
        hot_types = {f.name.lower(): f.dataType.simpleString() for f in hot.fields}
        lake_types = {f.name.lower(): f.dataType.simpleString() for f in lake.fields}
        names = list(hot_types) + [n for n in lake_types if n not in hot_types]
        for name in names:
            h, lk = hot_types.get(name), lake_types.get(name)
            if h is None:
                state = "lake_only"
            elif lk is None:
                state = "hot_only"
            else:
                state = "same" if h == lk else "type_differs"
            rows.append((pair, name, h, lk, state))
    return spark.createDataFrame(
        rows, "pair string, column_name string, hot_type string, lake_type string, state string"
    )
