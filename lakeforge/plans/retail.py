"""Reports over retail order lines.

Most reports read the lines kept by the ingest and count an order line once:
a ``row_id`` delivered several times (replays in later files, repeats inside a
file) is represented by its copy with the earliest load date, then the
smallest file name. Audits of the raw delivery (widths, replays) read every
extract row instead.

One wholesale account carries about a tenth of all lines; all per-customer
work is partially aggregated before its shuffle, and distinct counts are
planned by Spark as a two-level aggregate keyed by (customer, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.ranking import first_per_key, top_per_group
from lakeforge.operators.stats import approx_distinct, exact_percentiles, join_on_keys
from lakeforge.sources.extract import DECLARED_WIDTHS, LINE_COLUMNS, SOURCE_COLUMNS, extract_store
from lakeforge.sources.tables import read_table

# Narrower widths of the star location table.
STAR_LOCATION_WIDTHS = {"city": 50, "postal_code": 10, "region": 20}


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    return extract_store(spark, folder).lines()


def first_copies(lines: DataFrame) -> DataFrame:
    """One line per row_id: earliest load date, then smallest file, then any identical copy.

    Few lines have copies, so picking them before the shuffle would sort every task's input for little.
    """
    rest = [c for c in LINE_COLUMNS if c not in ("row_id", "load_date", "source_file")]
    order = [F.asc("load_date"), F.asc("source_file")] + [F.asc_nulls_first(c) for c in rest]
    return first_per_key(lines.repartition("row_id"), ["row_id"], order)


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    return first_copies(kept_lines(spark, folder))


# DuckDB forms of the kept and de-duplicated lines, shared by the reference queries.
KEPT_LINES_CTE = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS od,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS sd
  FROM retail_extract),
kept AS (
  SELECT row_id, order_id, od AS order_date, sd AS ship_date, ship_mode, customer_id, customer_name,
         segment, country, city, state, postal_code, region, product_id, category, sub_category,
         product_name, sales, quantity, discount, profit, source_file, load_date
  FROM parsed
  WHERE row_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND od IS NOT NULL AND (ship_date IS NULL OR sd IS NOT NULL)),
uniq AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY load_date, source_file,
    order_id NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST,
    customer_id NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST, country NULLS FIRST,
    city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST,
    product_id NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST,
    sales NULLS FIRST, quantity NULLS FIRST, discount NULLS FIRST, profit NULLS FIRST) = 1)
"""

EXTRACT_INGEST_SQL = KEPT_LINES_CTE + "SELECT * FROM kept"

EXTRACT_QUARANTINE_SQL = KEPT_LINES_CTE + """
SELECT source_file, row_id,
       CASE WHEN row_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
            WHEN od IS NULL THEN 'bad_order_date' ELSE 'bad_ship_date' END AS reason,
       order_date AS raw_order_date, ship_date AS raw_ship_date
FROM parsed
WHERE NOT (row_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
           AND od IS NOT NULL AND (ship_date IS NULL OR sd IS NOT NULL))"""


def monthly_sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, quantity, profit, lines and orders per customer segment."""
    return (unique_lines(spark, folder)
            .groupBy(F.trunc("order_date", "month").alias("month"), "segment")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
                 F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
                 F.sum("profit").alias("profit")))


MONTHLY_SALES_BY_SEGMENT_SQL = KEPT_LINES_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, segment, count(*) AS lines,
       count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(22,3)) AS sales,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(profit) AS DECIMAL(22,4)) AS profit
FROM uniq GROUP BY 1, 2"""


def top_products_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and order year, the product ids with the largest sales total (ties kept)."""
    totals = (unique_lines(spark, folder)
              .groupBy("region", F.year("order_date").alias("year"), "product_id")
              .agg(F.sum("sales").alias("total_sales")))
    return top_per_group(totals, ["region", "year"], "total_sales")


TOP_PRODUCTS_PER_REGION_SQL = KEPT_LINES_CTE + """
, t AS (SELECT region, CAST(year(order_date) AS INT) AS year, product_id,
               CAST(sum(sales) AS DECIMAL(22,3)) AS total_sales FROM uniq GROUP BY 1, 2, 3)
SELECT * FROM t WHERE total_sales IS NOT NULL AND total_sales = (
  SELECT max(total_sales) FROM t t2 WHERE t2.region IS NOT DISTINCT FROM t.region AND t2.year = t.year)"""


def customer_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime lines, orders, sales, profit, first and last order and name count per customer id."""
    return (unique_lines(spark, folder).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
                 F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                 F.countDistinct("customer_name").alias("names")))


CUSTOMER_SALES_TOTALS_SQL = KEPT_LINES_CTE + """
SELECT customer_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(sales) AS DECIMAL(22,3)) AS sales, CAST(sum(profit) AS DECIMAL(22,4)) AS profit,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT customer_name) AS names
FROM uniq GROUP BY customer_id"""


def new_customers_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per load date, customer ids delivered for the first time and returning ones."""
    pairs = kept_lines(spark, folder).select("load_date", "customer_id").distinct()
    first = pairs.groupBy("customer_id").agg(F.min("load_date").alias("_first"))
    return (pairs.join(first, "customer_id").groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("load_date") == F.col("_first")).alias("new_customers"))
            .withColumn("returning_customers", F.col("customers") - F.col("new_customers")))


NEW_CUSTOMERS_PER_BATCH_SQL = KEPT_LINES_CTE + """
, pairs AS (SELECT DISTINCT load_date, customer_id FROM kept),
first AS (SELECT customer_id, min(load_date) AS f FROM pairs GROUP BY 1)
SELECT load_date, count(*) AS customers, count(*) FILTER (WHERE load_date = f) AS new_customers,
       count(*) - count(*) FILTER (WHERE load_date = f) AS returning_customers
FROM pairs JOIN first USING (customer_id) GROUP BY load_date"""


def sub_category_profit_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated profit percentiles per product sub-category."""
    lines = unique_lines(spark, folder).select("sub_category", F.col("profit").cast("double").alias("profit"))
    return exact_percentiles(lines, ["sub_category"], "profit",
                             {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99})


SUB_CATEGORY_PROFIT_PERCENTILES_SQL = KEPT_LINES_CTE + """
SELECT sub_category, count(p) AS n, quantile_cont(p, 0.25) AS p25, quantile_cont(p, 0.5) AS p50,
       quantile_cont(p, 0.75) AS p75, quantile_cont(p, 0.9) AS p90, quantile_cont(p, 0.99) AS p99
FROM (SELECT sub_category, CAST(profit AS DOUBLE) AS p FROM uniq) GROUP BY 1 HAVING count(p) > 0"""


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers and exact line counts per order month."""
    return (kept_lines(spark, folder)
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(approx_distinct("customer_id").alias("customers_estimate"),
                 F.count(F.lit(1)).alias("lines")))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category."""
    return (unique_lines(spark, folder).groupBy("category")
            .agg(F.count("sales").alias("n"),
                 F.percentile_approx("sales", [0.5, 0.9, 0.99], 10000).alias("_q"))
            .select("category", "n", *[F.col("_q")[i].cast("decimal(12,3)").alias(name)
                                       for i, name in enumerate(["q50", "q90", "q99"])]))


def extract_width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract values longer than the declared warehouse widths (or the narrower star widths)."""
    raw = read_table(spark, folder, "retail_extract")
    cols = list(DECLARED_WIDTHS)
    long = raw.unpivot(["source_file", "row_id"], cols, "column_name", "value").where(F.col("value").isNotNull())
    widths = spark.createDataFrame(
        [(c, DECLARED_WIDTHS[c], STAR_LOCATION_WIDTHS.get(c)) for c in cols],
        "column_name string, max_length int, star_max_length int")
    measured = long.withColumn("length", F.char_length("value").cast("int"))
    limit = F.coalesce(F.least("max_length", "star_max_length"), F.col("max_length"))
    return (measured.join(F.broadcast(widths), "column_name")
            .where(F.col("length") > limit)
            .select("source_file", "row_id", "column_name", "length", "max_length", "star_max_length"))


EXTRACT_WIDTH_VIOLATIONS_SQL = """
WITH w(column_name, max_length, star_max_length) AS (VALUES
  ('order_id', 50, NULL), ('ship_mode', 50, NULL), ('customer_id', 50, NULL), ('customer_name', 100, NULL),
  ('segment', 50, NULL), ('country', 50, NULL), ('city', 100, 50), ('state', 50, NULL),
  ('postal_code', 20, 10), ('region', 50, 20), ('product_id', 50, NULL), ('category', 50, NULL),
  ('sub_category', 50, NULL), ('product_name', 200, NULL)),
long AS (UNPIVOT (SELECT source_file, row_id, order_id, ship_mode, customer_id, customer_name, segment, country,
                         city, state, postal_code, region, product_id, category, sub_category, product_name
                  FROM retail_extract)
         ON COLUMNS(* EXCLUDE (source_file, row_id)) INTO NAME column_name VALUE value)
SELECT source_file, row_id, column_name, CAST(length(value) AS INT) AS length,
       CAST(max_length AS INT) AS max_length, CAST(star_max_length AS INT) AS star_max_length
FROM long JOIN w USING (column_name)
WHERE length(value) > coalesce(least(max_length, star_max_length), max_length)"""


def replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids delivered in several extract files, and whether all copies agree."""
    raw = read_table(spark, folder, "retail_extract")
    # Ids are counted first, so whole rows are compared only where there is something to compare.
    again = raw.groupBy(F.col("row_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (raw.join(again, raw["row_id"].eqNullSafe(again["_id"]), "left_semi").groupBy("row_id")
            .agg(F.countDistinct("source_file").alias("n_files"), F.count(F.lit(1)).alias("n_rows"),
                 F.min("load_date").alias("first_load_date"), F.max("load_date").alias("last_load_date"),
                 (F.countDistinct(F.struct(*SOURCE_COLUMNS)) == 1).alias("identical"))
            .where(F.col("n_files") >= 2))


REPLAYED_LINES_SQL = """
SELECT row_id, count(DISTINCT source_file) AS n_files, count(*) AS n_rows, min(load_date) AS first_load_date,
       max(load_date) AS last_load_date,
       count(DISTINCT struct_pack(row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
             segment, country, city, state, postal_code, region, product_id, category, sub_category,
             product_name, sales, quantity, discount, profit)) = 1 AS identical
FROM retail_extract GROUP BY row_id HAVING count(DISTINCT source_file) >= 2"""


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """New lines of orders first delivered in an earlier batch (not replays)."""
    lines = kept_lines(spark, folder).select("order_id", "row_id", "order_date", "load_date")
    order_first = lines.groupBy("order_id").agg(F.min("load_date").alias("first_load_date"))
    row_first = lines.groupBy("row_id").agg(F.min("load_date").alias("_row_first"))
    late = (lines.join(order_first, "order_id").join(row_first, "row_id")
            .where((F.col("load_date") > F.col("first_load_date")) & (F.col("load_date") == F.col("_row_first"))))
    return (late.groupBy("row_id", "load_date")
            .agg(F.min_by("order_id", F.struct("order_date", "order_id")).alias("order_id"),
                 F.min("order_date").alias("order_date"),
                 F.min_by("first_load_date", F.struct("order_date", "order_id")).alias("first_load_date"))
            .select("order_id", "row_id", "order_date", "first_load_date", "load_date"))


LATE_ORDER_LINES_SQL = KEPT_LINES_CTE + """
, of AS (SELECT order_id, min(load_date) AS first_load_date FROM kept GROUP BY 1),
rf AS (SELECT row_id, min(load_date) AS rf FROM kept GROUP BY 1),
late AS (SELECT k.order_id, k.row_id, k.order_date, of.first_load_date, k.load_date FROM kept k
         JOIN of USING (order_id) JOIN rf USING (row_id)
         WHERE k.load_date > of.first_load_date AND k.load_date = rf.rf)
SELECT arg_min(order_id, (order_date, order_id)) AS order_id, row_id, min(order_date) AS order_date,
       arg_min(first_load_date, (order_date, order_id)) AS first_load_date, load_date
FROM late GROUP BY row_id, load_date"""


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids delivered with more than one (name, segment) within one batch."""
    return (kept_lines(spark, folder).groupBy("load_date", "customer_id")
            .agg(F.countDistinct(F.struct("customer_name", "segment")).alias("n_tuples"),
                 F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_tuples") >= 2))


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = KEPT_LINES_CTE + """
SELECT load_date, customer_id, count(DISTINCT struct_pack(customer_name, segment)) AS n_tuples,
       count(*) AS n_lines
FROM kept GROUP BY 1, 2 HAVING count(DISTINCT struct_pack(customer_name, segment)) >= 2"""


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order: lines, quantity, sales, profit, date, customers, files."""
    lines = kept_lines(spark, folder)
    sums = (first_copies(lines).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                 F.min("order_date").alias("order_date"), F.countDistinct("customer_id").alias("customers")))
    files = lines.groupBy("order_id").agg(F.countDistinct("load_date").alias("files"))
    return (sums.join(files, "order_id")
            .select("order_id", "lines", "quantity", "sales", "profit", "order_date", "customers", "files",
                    (F.col("files") > 1).alias("late")))


ORDER_TOTALS_SQL = KEPT_LINES_CTE + """
, s AS (SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
               CAST(sum(sales) AS DECIMAL(22,3)) AS sales, CAST(sum(profit) AS DECIMAL(22,4)) AS profit,
               min(order_date) AS order_date, count(DISTINCT customer_id) AS customers FROM uniq GROUP BY 1),
f AS (SELECT order_id, count(DISTINCT load_date) AS files FROM kept GROUP BY 1)
SELECT s.*, f.files, f.files > 1 AS late FROM s JOIN f USING (order_id)"""


def ship_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode: mean, median, 90th percentile and maximum."""
    lines = (unique_lines(spark, folder).where(F.col("ship_date").isNotNull())
             .select("ship_mode", F.datediff("ship_date", "order_date").alias("delay")))
    simple = lines.groupBy("ship_mode").agg(F.avg("delay").alias("mean_days"),
                                            F.max("delay").cast("int").alias("max_days"))
    pct = exact_percentiles(lines, ["ship_mode"], "delay", {"median_days": 0.5, "p90_days": 0.9})
    return join_on_keys(pct, simple, ["ship_mode"]).select(
        "ship_mode", "n", "mean_days", "median_days", "p90_days", "max_days")


SHIP_DELAY_BY_MODE_SQL = KEPT_LINES_CTE + """
SELECT ship_mode, count(*) AS n, avg(d) AS mean_days, quantile_cont(d, 0.5) AS median_days,
       quantile_cont(d, 0.9) AS p90_days, CAST(max(d) AS INT) AS max_days
FROM (SELECT ship_mode, datediff('day', order_date, ship_date) AS d FROM uniq WHERE ship_date IS NOT NULL)
GROUP BY 1"""
