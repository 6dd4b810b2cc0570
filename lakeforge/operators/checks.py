"""Integrity checks that a warehouse runs before it publishes tables.

Each check returns a small frame of violations; an empty frame means the
check passed. ``violation_count`` turns a check into one number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that are NULL or occur more than once."""
    cols = list(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"),
                                  F.max(any_null).alias("has_null"))
            .where((F.col("rows") > 1) | F.col("has_null")))


def unique_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Duplicated key values among rows whose key has no NULL (SQL UNIQUE)."""
    cols = list(cols)
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values that name no parent key."""
    keys = parent.select(F.col(key).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).select(column).join(keys, column, "left_anti")


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Values longer (in characters) than their declared width, one row per value."""
    cols = [c for c in widths if c in df.columns]
    long = df.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    limits = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(widths[c]))])
    return (long.withColumn("max_length", limits[F.col("column_name")])
            .withColumn("length", F.char_length("value"))
            .where(F.col("length") > F.col("max_length")))


def violation_count(df: DataFrame) -> int:
    return df.count()
