"""Numeric series stored as headerless text: comma-separated numbers, any number per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_numeric_series(spark: SparkSession, path: str) -> DataFrame:
    """One ``value double`` row per number; an empty or unparsable field is NULL.

    Lines are split where they are read, so no line is gathered anywhere; the
    order of values is not part of a series.
    """
    tokens = spark.read.text(path).select(F.explode(F.split("value", ",")).alias("token"))
    return tokens.select(F.trim("token").try_cast("double").alias("value"))
