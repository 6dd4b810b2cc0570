"""Queries over the sales mart: its customer versions, order lines, the wide
mart table and the per-batch load summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.warehouse import LOCATION_COLS, MART_SALES_COLUMNS, Warehouse, mart_warehouse, published
from lakeforge.sources.extract import ExtractStore

MART_ORDER_COLUMNS = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
                      "customer_valid_from", "product_id", "category", "sub_category", "product_name",
                      "product_valid_from", *LOCATION_COLS, "sales", "quantity", "discount", "profit"]


def mart_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 customer dimension of the mart; later versions open until 9999-12-31."""
    customers = mart_warehouse(spark, folder)[0].customers()
    return customers.withColumnRenamed("customer_pk", "customer_key")


def mart_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Mart order lines with the attributes of the versions they are bound to."""
    return mart_warehouse(spark, folder)[0].bound_orders().select(*MART_ORDER_COLUMNS)


def mart_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The wide mart table, rebuilt once per load from the mart order lines."""
    wh = mart_warehouse(spark, folder)[0]
    return published(wh, "mart_sales").select(*MART_SALES_COLUMNS)


def mart_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the mart for every choice of year, region, category and segment, subtotals included.

    The rows are summed once by all four; the other fifteen groupings add up those sums.
    """
    dimensions = ["year", "region", "category", "segment"]
    finest = (mart_sales(spark, folder).withColumn("year", F.year("order_date")).groupBy(*dimensions)
              .agg(F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in ("sales", "quantity", "profit")]))
    # Only the by_ columns tell a missing value from a dimension that wasn't chosen.
    chosen = [(F.grouping(d) == 0).alias(f"by_{d}") for d in dimensions]
    return (finest.cube(*dimensions)
            .agg(*chosen, *[F.sum(c).alias(c) for c in ("lines", "sales", "quantity", "profit")])
            .select(*[f"by_{d}" for d in dimensions], *dimensions, "lines", F.col("sales").cast("decimal(22,3)").alias("sales"),
                    "quantity", F.col("profit").cast("decimal(22,2)").alias("profit")))


def mart_load_summary(wh: Warehouse, store: ExtractStore) -> DataFrame:
    spark = wh.spark
    dates = wh.committed_dates()
    base = spark.createDataFrame([(d,) for d in dates], "load_date date")
    files = (store.file_log().where(F.col("load_date").isin(dates)).groupBy("load_date")
             .agg(F.sum("lines_read").alias("lines_read"), F.sum("lines_rejected").alias("lines_rejected")))
    orders = wh.orders()
    lines = wh.batch_lines(store).where(F.col("load_date") != F.lit(wh.first_date()))
    known = orders.select(F.col("order_id").alias("_oid"), F.col("load_date").alias("_od")).distinct()
    skipped = (lines.join(known, (lines["order_id"] == known["_oid"]) & (known["_od"] < lines["load_date"]),
                          "left_semi")
               .groupBy("load_date").agg(F.count(F.lit(1)).alias("lines_skipped_known_order")))
    added = orders.groupBy("load_date").agg(F.count(F.lit(1)).alias("orders_added"),
                                            F.sum("sales").alias("sales_added"))
    out = base.join(files, "load_date", "left").join(skipped, "load_date", "left").join(added, "load_date", "left")
    return out.select(
        "load_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["lines_read", "lines_rejected", "lines_skipped_known_order", "orders_added"]],
        F.coalesce(F.col("sales_added"), F.lit(0)).cast("decimal(22,3)").alias("sales_added"))


def mart_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole mart load from extract files, one summary row per load date."""
    wh, store = mart_warehouse(spark, folder)
    return mart_load_summary(wh, store)
