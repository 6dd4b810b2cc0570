"""Census records: loading and cleaning.

A census extract names its columns with hyphens (``education-num``) and
carries stray spaces around text values. Cleaning renames hyphens to
underscores and trims text; numbers, case, ``'?'`` markers and NULLs are
left as they are, and every record is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.scalars import trim_space
from lakeforge.sources.tables import read_table

CENSUS_COLUMNS = [
    "person_id", "age", "workclass", "fnlwgt", "education", "education_num",
    "marital_status", "occupation", "relationship", "race", "sex", "capital_gain",
    "capital_loss", "hours_per_week", "native_country", "salary",
]


def clean_census(df: DataFrame) -> DataFrame:
    """Rename hyphenated columns to underscores and trim every text column."""
    renamed = df.toDF(*[c.strip().replace("-", "_") for c in df.columns])
    return renamed.select(*[
        trim_space(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
        for f in renamed.schema.fields
    ])


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed UTF-8 CSV files of one layout, taking names and types from the files.

    Hyphens in names become underscores. A column whose non-empty fields are all
    whole numbers is bigint, any other is text, exact to the last character. An
    empty field is NULL, quoted or not. Quoted fields can hold line breaks, so a
    file is read by one task; the types take a pass of their own over all files.
    """
    text = (spark.read.option("header", True).option("multiLine", True).option("lineSep", "\n").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path))
    text = text.toDF(*[c.replace("-", "_") for c in text.columns]).replace("", None)
    whole = lambda c: F.col(c).isNull() | (F.col(c).rlike(r"^[+-]?[0-9]+\z") & F.col(c).try_cast("bigint").isNotNull())
    numbers = text.agg(*[F.coalesce(F.every(whole(c)), F.lit(True)).alias(c) for c in text.columns]).first()
    return text.select(*[F.col(c).cast("bigint") if numbers[c] else F.col(c) for c in text.columns])


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned census from headed CSV files."""
    return clean_census(read_headed_csv(spark, path))


def census_people(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned census table, read lazily from ``folder``."""
    return clean_census(read_table(spark, folder, "census_people"))


def write_clean_census(df: DataFrame, target: str) -> None:
    """Write the cleaned table as Parquet (replacing an earlier copy at ``target``)."""
    df.write.mode("overwrite").parquet(target)
