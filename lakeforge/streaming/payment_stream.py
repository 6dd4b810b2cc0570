"""Streaming revenue per store and day as payments arrive.

Payment files are read as they land; each payment is joined to the static
rental and inventory tables (a stream-static join: the lookups are re-read
per micro-batch, so no stream state is kept for them) and summed per store
and payment day. Update mode emits the new totals of the touched days, which
are upserted into the result table; a late payment updates its day and is
never dropped. The aggregation state is one row per (store, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import folder_lock
from lakeforge.sources.tables import read_table
from lakeforge.streaming.upsert import UpsertTable, ensure_scalable_state, run_until_done

PAYMENT_SCHEMA = ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                  "amount decimal(5,2), payment_date timestamp_ntz")
RESULT_COLUMNS = ["store_id", "day", "payments", "revenue"]
RESULT_SCHEMA = "store_id bigint, day date, payments bigint, revenue decimal(25,2)"


def store_revenue_stream(spark: SparkSession, landing: str, folder: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process every payment file available in ``landing`` against the rental tables of ``folder``.

    ``files_per_batch`` caps the files per micro-batch; by default each
    micro-batch takes everything that has landed.
    """
    ensure_scalable_state(spark)
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    payments = reader.option("recursiveFileLookup", True).parquet(landing)
    rental = read_table(spark, folder, "rental").select("rental_id", "inventory_id")
    inventory = read_table(spark, folder, "inventory").select("inventory_id", "store_id")
    totals = (payments.join(rental, "rental_id").join(inventory, "inventory_id")
              .groupBy("store_id", F.to_date("payment_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(25,2)").alias("revenue")))
    sink = UpsertTable(spark, f"{root}/store_revenue", ["store_id", "day"], RESULT_COLUMNS)
    with folder_lock(root):
        query = (totals.writeStream.outputMode("update").foreachBatch(sink)
                 .option("checkpointLocation", f"{root}/_checkpoints/store_revenue")
                 .trigger(availableNow=True).start())
        run_until_done(query)
    return sink.latest(RESULT_SCHEMA)
