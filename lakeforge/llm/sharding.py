"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
as a fraction of its source's size spreads every source evenly over the
interval from 0 to 1, so sorting all rows by that fraction interleaves the
sources in proportion. Equal cuts of the sorted rows then give shards that
differ by one row at most. Each source's rows differ by about one between
shards, and the largest source evens out what the others leave over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.sequences import with_positions
from lakeforge.session import checkpoint_root


def assign(df: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``row, shard, slot``: each row as one struct, its shard and its place there, both from 0 without gaps.

    Equal keys of one source keep an arbitrary order. A NULL source is a source
    of its own, NULL keys are ordinary ones. Both sorts are range-partitioned,
    so a source of any size is ranked by many tasks. Shards stay empty if there
    are fewer rows than shards.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(stratum).alias("stratum"),
                     F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"))
    ranked = with_positions(rows, "stratum", [F.col("shuffled").asc()], "rank")
    sizes = ranked.groupBy("stratum").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("stratum", "of")
    spread = ranked.join(sizes, F.col("stratum").eqNullSafe(F.col("of"))).select(
        "row", "stratum", ((2 * F.col("rank") + 1) / (2 * F.col("size"))).alias("fraction"), F.lit(0).alias("all"))
    placed = with_positions(spread, "all", [F.col("fraction").asc(), F.col("stratum").asc_nulls_first()], "place")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    # Shard k starts at place ceil(k * total / shards).
    shard = F.expr(f"place * {shards} div {total}")
    return placed.select("row", shard.cast("int").alias("shard"), "place").select(
        "row", "shard", (F.col("place") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"))


def write_shards(df: DataFrame, path: str, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 0) -> None:
    """Write every row to the folder of its shard: ``path/shard=<k>``, ``row`` and ``slot`` in the order of the slots.

    Only ids and sources are sorted; whole rows follow once their places are known.
    """
    checkpoint_root(df.sparkSession)
    stored = df.select(F.struct(*df.columns).alias("row"), F.monotonically_increasing_id().alias("id")).checkpoint()
    narrow = stored.select("id", F.col("row")[stratum].alias("stratum"), F.col("row")[key].alias("key"))
    places = assign(narrow, shards, "stratum", "key", seed).select("row.id", "shard", "slot")
    (stored.join(places, "id").select("row", "slot", "shard")
     .repartitionByRange(F.col("shard"), F.col("slot")).sortWithinPartitions("shard", "slot")
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    # An empty file carries the columns where there are no rows.
    stored.limit(0).select("row", F.lit(0).cast("long").alias("slot")).write.mode("append").parquet(f"{path}/shard=0")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``row, slot, shard`` of all shards; a filter on ``shard`` reads only that folder."""
    return spark.read.parquet(path)
