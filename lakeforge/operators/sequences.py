"""Operators over keyed sequences in long form ``(key, pos, value)``.

A sequence is never gathered per key, so a key holding a large share of all
rows costs no more than many small ones:

- positions and run numbers are running sums per key, computed over range partitions of (key, order): each partition's slice of a
  key gets its offset from the slice sizes before it, and the running sum
  inside a slice is a window bounded by one partition;
- the predecessor of an element is found by an equi-join on
  ``(key, pos - 1)``, which spreads a hot key over all tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, order: Sequence[Column], amount: Column, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the key's rows up to and including this one.

    ``order`` must order each key's rows totally. The rows are range-partitioned
    on (key, order), sorted within partitions, tagged and materialized in the
    shared checkpoint folder, so each partition's slice of a key keeps its
    place and no key is ordered in one task.
    """
    # Without a number, small neighbouring partitions are merged at run time.
    parts = [partitions] if partitions else []
    sort = [F.col(key).asc_nulls_first(), *order]
    ranged = (df.withColumn("_amt", amount)
              .repartitionByRange(*parts, *sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_m", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slices = ranged.groupBy("_pid", key).agg(F.sum("_amt").alias("_slice"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(F.col("_pid").alias("_opid"), F.col(key).alias("_k"),
                            F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_pid", key).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_amt").over(inside))
    joined = local.join(offsets, (local["_pid"] == offsets["_opid"]) & local[key].eqNullSafe(offsets["_k"]))
    return (joined.withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_amt", "_pid", "_opid", "_m", "_k", "_offset", "_local"))


def with_positions(df: DataFrame, key: str, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number each key's rows 0, 1, ... under ``order`` (which must break all ties)."""
    numbered = running_sum(df, key, order, F.lit(1).cast("long"), "_count")
    return numbered.withColumn(pos, (F.col("_count") - 1).cast("bigint")).drop("_count")


def with_previous(seq: DataFrame, key: str, pos: str, value: str, out: str = "_prev") -> DataFrame:
    """Add the value at ``pos - 1`` of the same key (NULL at the first position).

    Also adds ``_has_prev``, telling a NULL predecessor from a missing one.
    """
    shifted = seq.select(F.col(key).alias("_pk"), (F.col(pos) + 1).alias("_ppos"),
                         F.col(value).alias(out), F.lit(True).alias("_has_prev"))
    joined = seq.join(shifted, (seq[key] == shifted["_pk"]) & (seq[pos] == shifted["_ppos"]), "left")
    return joined.drop("_pk", "_ppos").withColumn("_has_prev", F.coalesce("_has_prev", F.lit(False)))


def run_length_encode(seq: DataFrame, key: str, pos: str, value: str) -> DataFrame:
    """Maximal runs of equal consecutive values (NULL equal to NULL) per key.

    Returns ``key, run_no, value, start_pos, length``; a value that comes back
    later starts a new run.
    """
    flagged = with_previous(seq, key, pos, value).withColumn(
        "_new", (~F.col("_has_prev") | ~F.col(value).eqNullSafe(F.col("_prev"))).cast("long"))
    numbered = running_sum(flagged, key, [F.col(pos).asc()], F.col("_new"), "_runs")
    return (numbered.groupBy(key, (F.col("_runs") - 1).cast("bigint").alias("run_no"))
            .agg(F.first(value, ignorenulls=True).alias(value), F.min(pos).alias("start_pos"),
                 F.count(F.lit(1)).alias("length"))
            .select(key, "run_no", value, "start_pos", "length"))


def max_after_value(seq: DataFrame, key: str, pos: str, value: str, marker=0) -> DataFrame:
    """Per key, the largest element directly following an element equal to ``marker``."""
    return (with_previous(seq, key, pos, value).groupBy(key)
            .agg(F.max(F.when(F.col("_prev") == marker, F.col(value))).alias("result")))
