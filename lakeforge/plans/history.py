"""Sales over two clocks: when orders were placed, and when the warehouse or the
customer came to know of them.

A ``row_id`` counts once, by its copy with the earliest load date, then the
smallest file. Only the columns that a report needs are read and compared.
Everything is summed per month before rows are put in order, so no window holds
more rows than there are months or load dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.plans.retail import KEPT_LINES_CTE, kept_lines

MONEY = "decimal(22,3)"


def first_values(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``load_date`` and some columns of every row id's first copy; the smallest values where copies tie."""
    first = F.min(F.struct("load_date", "source_file", *columns)).alias("_first")
    return lines.groupBy("row_id").agg(first).select("_first.load_date", *[f"_first.{c}" for c in columns])


def monthly_sales_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's lines and sales as they were known after every load."""
    lines = kept_lines(spark, folder)
    month = F.trunc("order_date", "month").alias("month")
    added = (first_values(lines, ["order_date", "sales"]).groupBy(month, "load_date")
             .agg(F.count(F.lit(1)).alias("lines_added"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_added")))
    loads = sorted(r.load_date for r in lines.select("load_date").distinct().collect())
    if not loads:
        return added.selectExpr("month", "load_date", "lines_added AS lines", f"CAST(sales_added AS {MONEY}) AS sales",
                                "lines_added", f"CAST(sales_added AS {MONEY}) AS sales_added")
    # Every month gets a row for each load from its first one on.
    known = added.groupBy("month").agg(F.min("load_date").alias("_from")).select(
        "month", F.explode(F.filter(F.array(*map(F.lit, loads)), lambda d: d >= F.col("_from"))).alias("load_date"))
    so_far = Window.partitionBy("month").orderBy("load_date")
    filled = known.join(added, ["month", "load_date"], "left").fillna(0, ["lines_added"]).withColumn(
        "sales_added", F.coalesce("sales_added", F.lit(0)))
    return filled.select("month", "load_date", F.sum("lines_added").over(so_far).alias("lines"),
                         F.sum("sales_added").over(so_far).cast(MONEY).alias("sales"), "lines_added",
                         F.col("sales_added").cast(MONEY).alias("sales_added"))


FIRST_VALUES_CTE = KEPT_LINES_CTE + """
, firsts AS (SELECT row_id, load_date, CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, sales FROM kept
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY load_date, source_file, {order}) = 1)
"""

MONTHLY_SALES_BY_LOAD_SQL = FIRST_VALUES_CTE.replace("{order}", "order_date, sales NULLS FIRST") + """
, grid AS (SELECT m.month, l.load_date FROM (SELECT month, min(load_date) AS since FROM firsts GROUP BY 1) m
           JOIN (SELECT DISTINCT load_date FROM kept) l ON l.load_date >= m.since)
SELECT g.month, g.load_date, count(f.row_id) AS lines, CAST(coalesce(sum(f.sales), 0) AS DECIMAL(22,3)) AS sales,
       count(f.row_id) FILTER (WHERE f.load_date = g.load_date) AS lines_added,
       CAST(coalesce(sum(f.sales) FILTER (WHERE f.load_date = g.load_date), 0) AS DECIMAL(22,3)) AS sales_added
FROM grid g JOIN firsts f ON f.month = g.month AND f.load_date <= g.load_date GROUP BY 1, 2"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month ordered again, by months since then."""
    monthly = (first_values(kept_lines(spark, folder), ["customer_id", "order_date", "sales"])
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales")))
    started = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (started.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(MONEY).alias("sales")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "customers",
                         (F.col("customers") / size).alias("retention"), "sales")


CUSTOMER_COHORT_RETENTION_SQL = FIRST_VALUES_CTE.replace("{order}", "customer_id, order_date, sales NULLS FIRST") + """
, cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM firsts GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(sales) AS DECIMAL(22,3)) AS sales
FROM firsts JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""
