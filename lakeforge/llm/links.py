"""Links between rows: comparing large groups in bounded blocks, and the connected
components of the links found."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpoint_root

# Most rows of a group that one task compares with as many others.
BLOCK_ROWS = 1000


def in_blocks(members: DataFrame, cell: Sequence[str], node: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the members of every cell with at least two of them into pairs of blocks.

    A cell of ``n`` members has ``ceil(n / block_rows)`` blocks. Each pair of
    blocks, and each block with itself, becomes a group ``(cell, lo, hi)``, so
    any two members meet in exactly one group or, inside a block, in the one of
    that block; ``_first`` marks the members of block ``lo``. Small cells make one group.
    """
    sizes = members.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = (members.join(sizes, list(cell)).withColumn("_blocks", blocks)
             .withColumn("_own", F.pmod(F.xxhash64(node, F.lit(1)), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return dealt.select(*members.columns, F.least("_own", "_other").alias("_lo"), F.greatest("_own", "_other").alias("_hi"),
                        (F.col("_own") <= F.col("_other")).alias("_first"))


class Forest:
    """Union-find over positions in a block: keeps links that join something new."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: every linked node and the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour. Chains
    shorten fast, work per step is linear, and each step is stored in the
    shared checkpoint folder. Edges with NULL ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
         .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    seen = None
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (e.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
