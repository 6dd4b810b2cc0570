"""Ranking and selection operators that stay distributed.

Spark computes a window without ``partitionBy`` in a single task, and a
window over a skewed key sorts that key's rows in one task. These operators
avoid both: they reduce to the few values that decide the answer with
aggregates or a bounded top-k, then join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_dense(df: DataFrame, metric: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``metric`` is among the ``n`` largest distinct values, with their dense rank.

    Ties share a rank, so more than ``n`` rows can come back. The distinct
    values are reduced with a distributed top-k (each task keeps ``n``), so the
    ranking step only ever sees ``n`` values; the result is joined back to the
    rows. NULL metrics never rank.
    """
    best = (df.where(F.col(metric).isNotNull()).select(metric).distinct()
            .orderBy(F.desc(metric)).limit(n))
    ranked = best.withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.desc(metric))))
    return df.join(F.broadcast(ranked), metric)


def top_per_group(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Rows whose ``metric`` equals the largest value of their group; ties all kept.

    The group maxima come from a partially aggregated ``groupBy``; the rows are
    then matched on (group, maximum), so no group is sorted in one task. Rows
    with a NULL metric are ignored; NULL keys form their own group.
    """
    keys = list(keys)
    present = df.where(F.col(metric).isNotNull())
    best = present.groupBy(*keys).agg(F.max(metric).alias("_best"))
    b = best.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_best")
    cond = [present[k].eqNullSafe(b[f"_b_{k}"]) for k in keys] + [present[metric] == b["_best"]]
    return present.join(b, cond, "left_semi")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (SQL ``DISTINCT ON``).

    Filtering ``row_number() = 1`` lets Spark insert a partial group limit
    before the shuffle, so each task sends at most one row per key and a hot
    key costs no more than a cold one. ``order`` should break all ties.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a distributed top-k."""
    return df.orderBy(*order).limit(k)
