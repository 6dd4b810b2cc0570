"""Type 2 slowly changing dimensions and surrogate keys.

A versioned dimension holds one row per version: surrogate key, business id,
tracked attributes, ``valid_from``, ``valid_to`` (inclusive; NULL or an
end-of-time date while open) and ``is_current``. Applying a batch takes one
staged tuple per business id:

1. every current version of a staged id whose attributes differ from the staged
   tuple (NULL equal to NULL) closes the day before the load;
2. if no current version of the id equals the staged tuple, a new version opens
   on the load date.

Ids absent from the batch are untouched. After its first staged tuple an id has
one current version, so the loads that follow matter only where the tuple
changes. All pending load dates are therefore applied at once: versions open at
the change points of an id and last until the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.scalars import col, differs


# A surrogate key holds the load number, then the partition index and the row within it, in so many bits.
PARTITION_BITS, ROW_BITS = 22, 28


def packed_key(ordinal: int, row_id: Column) -> Column:
    """A key from the load number and Spark's monotonically increasing id.

    That id has the partition index in bits 33 and up. Loads up to 8,191, 4.2
    million partitions and 268 million rows in each fit; beyond that the key
    raises an error instead of repeating.
    """
    partition, row = F.shiftright(row_id, 33), row_id.bitwiseAND(F.lit((1 << 33) - 1))
    fits = (partition < (1 << PARTITION_BITS)) & (row < (1 << ROW_BITS))
    key = F.lit(ordinal << (PARTITION_BITS + ROW_BITS)) + F.shiftleft(partition, ROW_BITS) + row
    return F.when(fits, key).otherwise(F.raise_error(F.lit("surrogate keys exhausted: too many partitions or rows"))
                                       .cast("bigint")).cast("bigint")


def add_surrogate_key(df: DataFrame, name: str, ordinal: int) -> DataFrame:
    """Add unique bigint keys for the rows written by load number ``ordinal``.

    They are unique across partitions and loads without a global sort, a
    single-task numbering or a lookup of the current maximum. Keys are stable
    only within one materialization, so a keyed frame must be written once and
    its keys read back from the written copy.
    """
    return df.withColumn(name, packed_key(ordinal, F.monotonically_increasing_id()))


def value_key(*values: str | Column) -> Column:
    """A bigint key that follows from the values alone, so a row that holds them knows the key without a join.

    NULL is a value of its own. Different values share a key about once in 2^64 pairs; a table keyed this way must
    be checked for repeated keys before it is used.
    """
    values = [col(v) for v in values]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def lookup(rows: DataFrame, table: DataFrame, on: str | list[Column], how: str = "inner") -> DataFrame:
    """Join many rows with a smaller table of keys.

    The table's share of each partition is held in memory and the rows pass by unsorted, so a task's memory
    doesn't grow with them, however many share a key.
    """
    return rows.join(table.hint("shuffle_hash"), on, how)


def initial_versions(tuples: DataFrame, load_date: dt.date) -> DataFrame:
    """First-load versions: one per distinct tuple (NULLs equal), open from ``load_date``."""
    return (tuples.distinct()
            .withColumn("valid_from", F.lit(load_date))
            .withColumn("valid_to", F.lit(None).cast("date"))
            .withColumn("is_current", F.lit(True)))


def apply_batches(versions: DataFrame, staged: DataFrame, key: str, business_id: str, attributes: Sequence[str],
                  open_end: dt.date | None = None) -> DataFrame:
    """All versions after the staged tuples of one or more load dates, applied in order.

    ``staged`` has one row per business id and ``load_date``. New versions have
    a NULL key. ``open_end`` is the ``valid_to`` of a version that a load opens
    and none closes (NULL when not given). A business id has as many staged rows
    as there are load dates, so none is too large to order in one task.
    """
    attrs = list(attributes)
    none = lambda kind: F.lit(None).cast(kind)
    # Versions and staged tuples of an id meet in one shuffle, and one sort serves every window below.
    rows = versions.select(key, business_id, *attrs, "valid_from", "valid_to", "is_current", none("date").alias("_staged")).unionByName(
        staged.select(none("bigint").alias(key), business_id, *attrs, F.col("load_date").alias("valid_from"),
                      none("date").alias("valid_to"), F.lit(False).alias("is_current"), F.col("load_date").alias("_staged")))
    rows = rows.withColumn("_is_staged", F.col("_staged").isNotNull()).repartition(business_id)
    by_date = Window.partitionBy(business_id, "_is_staged").orderBy("_staged")
    of_id = Window.partitionBy(business_id)

    first_of_kind = F.row_number().over(by_date) == 1
    differs_from_last = first_of_kind
    for a in attrs:
        differs_from_last = differs_from_last | ~F.col(a).eqNullSafe(F.lag(a).over(by_date))
    rows = (rows.withColumn("_changed", differs_from_last).where("_changed OR NOT _is_staged")
            .withColumn("_next", F.lead("_staged").over(by_date))
            .withColumn("_first", F.col("_is_staged") & first_of_kind))
    staged_first = F.max(F.when(F.col("_first"), F.struct("_staged", "_next", *attrs))).over(of_id)
    rows = rows.withColumn("_s", staged_first).withColumn(
        "_same", F.col("_s").isNotNull() & ~differs([F.col(a) for a in attrs], [F.col(f"_s.{a}") for a in attrs]))
    stands = F.max(F.col("is_current") & F.col("_same")).over(of_id)

    # A current version ends with the first staged tuple, or with the second if it equals the first.
    end = F.when(F.col("is_current") & F.col("_s").isNotNull(),
                 F.when(F.col("_same"), F.col("_s._next")).otherwise(F.col("_s._staged")))
    opened = F.col("_is_staged")
    return rows.withColumn("_stands", stands).where("NOT (_first AND _stands)").select(
        key, business_id, *attrs, "valid_from",
        F.when(opened, F.coalesce(F.date_sub("_next", 1), F.lit(open_end).cast("date")))
        .otherwise(F.coalesce(F.date_sub(end, 1), "valid_to")).alias("valid_to"),
        F.when(opened, F.col("_next").isNull()).otherwise(F.col("is_current") & end.isNull()).alias("is_current"))


def versions_before(versions: DataFrame, load_date: dt.date, first_date: dt.date, open_end: dt.date | None = None) -> DataFrame:
    """The versions as they were before ``load_date`` was applied, for a history that began on ``first_date``.

    Later versions go, and those that ended with that load or a later one are open again.
    """
    reopened = ~F.col("is_current") & (F.col("valid_to") >= F.lit(load_date - dt.timedelta(days=1)))
    end = F.when(F.col("valid_from") > F.lit(first_date), F.lit(open_end).cast("date"))
    return versions.where(F.col("valid_from") < F.lit(load_date)).withColumns({
        "valid_to": F.when(reopened, end).otherwise(F.col("valid_to")), "is_current": F.col("is_current") | reopened})


def valid_on(valid_from: str | Column, valid_to: str | Column, day: Column) -> Column:
    """Whether a version is valid on a day, which for a load date means current once that load is applied."""
    return (col(valid_from) <= day) & (col(valid_to).isNull() | (col(valid_to) >= day))
