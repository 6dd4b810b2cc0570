"""Latest customer profile table, maintained by one upsert per extract batch.

The table holds one row per customer id: the attributes of its latest line
(latest order date, then highest row id, then latest load date, then smallest
file name) and the number of distinct row ids seen for it. Each batch is
merged once, in load-date order: new ids are inserted, existing ids are
updated when the batch holds a later line, and line counts grow by the row
ids not seen before. Each merge writes a new snapshot and is then committed,
so a restart resumes from the first unapplied load date. A late file makes its
load date and all later ones due again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.ranking import first_per_key
from lakeforge.operators.storage import CommitLog, read_parts, small_partitions, write_part
from lakeforge.plans.retail import KEPT_LINES_CTE
from lakeforge.session import folder_lock, state_folder
from lakeforge.sources.extract import ExtractStore, extract_store
from lakeforge.sources.tables import table_path

PROFILE_COLUMNS = ["customer_id", "customer_name", "segment", "city", "last_order_date", "last_row_id", "lines"]
PAIR_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("row_id", T.LongType()),
                            T.StructField("load_date", T.DateType())])
_ORDERING = ["last_order_date", "last_row_id", "_load_date", "_source_file"]


def _later(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """True when line ``a`` is later than line ``b`` in profile order."""
    out = F.lit(False)
    same = F.lit(True)
    for name, newer in [("last_order_date", "gt"), ("last_row_id", "gt"), ("_load_date", "gt"),
                        ("_source_file", "lt")]:
        x, y = a[name], b[name]
        wins = (x > y) if newer == "gt" else (x < y)
        out = out | (same & F.coalesce(wins, F.lit(False)))
        same = same & x.eqNullSafe(y)
    return out


def latest_lines(batch: DataFrame) -> DataFrame:
    """The latest line of each customer.

    A task sorts its lines to pick them. They are dealt out first, since an input task can hold far more lines than a
    shuffled one; by row too, so that a large account is shared between tasks.
    """
    return first_per_key(
        batch.repartition("customer_id", "row_id"), ["customer_id"],
        [F.desc("order_date"), F.desc("row_id"), F.desc("load_date"), F.asc("source_file"),
         F.asc_nulls_first("customer_name"), F.asc_nulls_first("segment"), F.asc_nulls_first("city")],
    ).select("customer_id", "customer_name", "segment", "city", F.col("order_date").alias("last_order_date"),
             F.col("row_id").alias("last_row_id"), F.col("load_date").alias("_load_date"),
             F.col("source_file").alias("_source_file"))


class ProfileTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = CommitLog(spark, f"{root}/_committed_batches")

    def committed_dates(self) -> list[dt.date]:
        return [dt.date.fromisoformat(d) for d in self.log.applied()]

    def snapshot(self, load_date: dt.date) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/profiles/v={load_date.isoformat()}")

    def current(self) -> DataFrame:
        return self.snapshot(self.committed_dates()[-1]).select(*PROFILE_COLUMNS)

    def _seen_pairs(self, dates: list[dt.date]) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/pairs", "load_date", dates, PAIR_SCHEMA)

    def merge(self, batch: DataFrame, load_date: dt.date, earlier: list[dt.date], files: list[str]) -> None:
        latest = latest_lines(batch)
        pairs = batch.select("customer_id", "row_id").distinct()
        if earlier:
            pairs = pairs.join(self._seen_pairs(earlier).select("customer_id", "row_id"), ["customer_id", "row_id"],
                               "left_anti")
        write_part(pairs, f"{self.root}/pairs", "load_date", load_date)
        added = (self._seen_pairs([load_date]).groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("_added")))
        fresh = latest.join(added, "customer_id", "left")
        attrs = ["customer_name", "segment", "city", *_ORDERING]
        if earlier:
            old = self.snapshot(earlier[-1])
            o = old.select("customer_id", *[F.col(c).alias(f"_o_{c}") for c in [*attrs, "lines"]])
            both = o.join(fresh, "customer_id", "full")
            newer = F.col("last_order_date").isNotNull() & (
                F.col("_o_last_order_date").isNull()
                | _later({c: F.col(c) for c in _ORDERING}, {c: F.col(f"_o_{c}") for c in _ORDERING}))
            merged = both.select(
                "customer_id",
                *[F.when(newer, F.col(c)).otherwise(F.col(f"_o_{c}")).alias(c) for c in attrs],
                (F.coalesce(F.col("_o_lines"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0)))
                .cast("bigint").alias("lines"))
        else:
            merged = fresh.select("customer_id", *attrs,
                                  F.coalesce(F.col("_added"), F.lit(0)).cast("bigint").alias("lines"))
        merged.write.mode("overwrite").parquet(f"{self.root}/profiles/v={load_date.isoformat()}")
        self.log.commit(load_date.isoformat(), {"committed_at": time.time(), "inputs": sorted(files)})

    def run(self, store: ExtractStore) -> list[dt.date]:
        files = store.files_by_date()
        pending = [dt.date.fromisoformat(d) for d in self.log.stale(files)]
        done, lines = self.committed_dates(), store.lines()
        for load_date in pending:
            self.merge(lines.where(F.col("load_date") == F.lit(load_date)), load_date, list(done),
                       files[load_date.isoformat()])
            done.append(load_date)
        return pending


def customer_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the profile table up to date with every ingested batch and return it."""
    store = extract_store(spark, folder)
    root = state_folder(spark, "profiles", table_path(folder, "retail_extract"))
    with folder_lock(root), small_partitions(spark, store.stored_bytes()):
        table = ProfileTable(spark, root)
        table.run(store)
    return table.current()


CUSTOMER_PROFILE_UPSERT_SQL = KEPT_LINES_CTE + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, row_id DESC,
                       load_date DESC, source_file, customer_name NULLS FIRST, segment NULLS FIRST,
                       city NULLS FIRST) AS rn FROM kept),
counts AS (SELECT customer_id, count(DISTINCT row_id) AS lines FROM kept GROUP BY 1)
SELECT r.customer_id, r.customer_name, r.segment, r.city, r.order_date AS last_order_date,
       r.row_id AS last_row_id, c.lines
FROM ranked r JOIN counts c USING (customer_id) WHERE rn = 1"""
