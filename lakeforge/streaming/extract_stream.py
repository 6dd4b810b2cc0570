"""Streaming load of extract files: daily sales with each line counted once.

Files are read as they land, in arrival order; a micro-batch takes as many as
fit its size. Every row is validated as the batch ingest validates it. Two
queries share the source:

- failing rows are appended to a quarantine table (file sink, exactly once);
- valid rows go to a ``foreachBatch`` sink that keeps one copy per ``row_id``
  (the earliest load date, then smallest file, then smallest content, the
  rule the batch reports use), drops ids seen in earlier micro-batches, and
  adds the new lines to the running totals of their order dates.

There is no watermark: a late line updates its old date, and nothing is
dropped. Every write of the sink is keyed by micro-batch id and committed
last, and both queries checkpoint, so a restart neither loses nor double
counts a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.storage import CommitLog, read_parts, write_part
from lakeforge.plans.retail import first_copies
from lakeforge.session import folder_lock
from lakeforge.sources.extract import (
    DELIVERY_FIELDS,
    SOURCE_SCHEMA,
    kept_lines,
    quarantined_lines,
    typed_extract,
    validate,
)
from lakeforge.streaming.upsert import run_until_done

RAW_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField(n, t) for n, t in DELIVERY_FIELDS])
RESULT_COLUMNS = ["order_date", "lines", "sales"]
RESULT_SCHEMA = "order_date date, lines bigint, sales decimal(22,3)"

SEEN_SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("order_date", T.DateType()),
                            T.StructField("sales", T.DecimalType(12, 3)), T.StructField("batch_id", T.LongType())])

# A micro-batch ends with the file that brings it to this size.
BATCH_BYTES = 512 << 20


class DailySalesSink:
    """Adds each micro-batch's first-seen lines to per-date totals, one version per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_versions")

    def _versions(self) -> list[int]:
        return sorted(int(v) for v in self.log.records())

    def _path(self, version: int) -> str:
        return f"{self.root}/totals/v={version:012d}"

    def latest(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self.spark.read.parquet(self._path(versions[-1])).select(*RESULT_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in self._versions() if v < batch_id]
        counted = f"{self.root}/seen_ids"
        fresh = first_copies(batch).select("row_id", "order_date", "sales")
        if earlier:
            seen = read_parts(self.spark, counted, "batch_id", earlier, SEEN_SCHEMA).select("row_id")
            fresh = fresh.join(seen, "row_id", "left_anti")
        # The totals add up what was stored, so the batch is read and compared once.
        write_part(fresh, counted, "batch_id", batch_id)
        delta = (read_parts(self.spark, counted, "batch_id", [batch_id], SEEN_SCHEMA).groupBy("order_date")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sales").alias("_sales")))
        if earlier:
            previous = self.spark.read.parquet(self._path(earlier[-1]))
            both = previous.join(delta, "order_date", "full")
            sales = F.when(F.col("sales").isNull() & F.col("_sales").isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col("sales"), F.lit(0)) + F.coalesce(F.col("_sales"), F.lit(0)))
            merged = both.select(
                "order_date",
                (F.coalesce(F.col("lines"), F.lit(0)) + F.coalesce(F.col("_lines"), F.lit(0))).alias("lines"),
                sales.cast("decimal(22,3)").alias("sales"))
        else:
            merged = delta.select("order_date", F.col("_lines").alias("lines"),
                                  F.col("_sales").cast("decimal(22,3)").alias("sales"))
        merged.write.mode("overwrite").parquet(self._path(batch_id))
        self.log.commit(f"{batch_id:012d}", {"batch_id": batch_id})


def daily_sales_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every extract file available in ``landing``; return the daily sales table.

    A micro-batch takes ``files_per_batch`` files, or ``BATCH_BYTES`` if no number is given.
    ``root`` holds the checkpoints, the quarantine and the result table; run
    again after more files land and only the new files are read.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    raw = spark.readStream.schema(RAW_SCHEMA).option(*limit).parquet(landing)
    validated = validate(typed_extract(raw))
    sink = DailySalesSink(spark, f"{root}/daily_sales")
    with folder_lock(root):
        quarantine = (quarantined_lines(validated).writeStream.format("parquet")
                      .option("path", f"{root}/quarantine")
                      .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
                      .trigger(availableNow=True).start())
        daily = (kept_lines(validated).writeStream.foreachBatch(sink)
                 .option("checkpointLocation", f"{root}/_checkpoints/daily_sales")
                 .trigger(availableNow=True).start())
        run_until_done(quarantine)
        run_until_done(daily)
    return sink.latest()


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")
