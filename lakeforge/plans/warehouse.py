"""Incremental warehouse loads from ingested order lines: a star schema and a
sales mart.

Batches are the ingested lines grouped by load date. A run applies all pending
load dates in one pass, with the result of applying them in order, each once:
versions open and close where an id's attributes change between load dates, and
a line binds to the versions that were current on its own load date. A run
writes a new snapshot of the customer and product dimensions and adds its
locations and order lines as a part of their tables. A journal record then names
the load dates and the parts that count, so readers see a run whole or not at
all, and an interrupted one is simply done again. A file that arrives late takes
the load back to its date: that date and all later ones are applied again on
top of what was there before, and older parts count only up to that date.

The two loads bind order lines differently:

- star: the first batch binds each line to the versions equal in all
  attributes (a missing match leaves the key NULL) and merges identical
  lines; later batches bind to the current versions of the line's ids, drop
  lines without a binding, and skip a line whose eleven-column key (order
  columns and the three keys, all non-NULL) is already stored.
- mart: lines bind by business id alone (an id with two versions fans out),
  lines without all three bindings drop, and later batches skip every line
  of an order id stored by an earlier batch. Newly opened customer versions
  end on 9999-12-31. Lines are stored with the attributes of their versions,
  which never change, so reports don't join them again.

Stored order lines are sorted by order date. A star run compares its lines only
with stored ones of the same order months, which the scan finds by the files'
statistics, so a load doesn't grow with the history. Per-batch summaries are
derived afterwards from the versioned history and the stored rows.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.scalars import date_key, month_name_padded
from lakeforge.operators import checks
from lakeforge.operators.ranking import first_per_key
from lakeforge.operators.scd2 import (add_surrogate_key, apply_batches, initial_versions, lookup, valid_on, value_key,
                                      versions_before)
from lakeforge.operators.storage import Journal, small_partitions
from lakeforge.plans.retail import STAR_LOCATION_WIDTHS
from lakeforge.session import folder_lock, state_folder
from lakeforge.sources.extract import DECLARED_WIDTHS, LINE_SCHEMA, ExtractStore, extract_store
from lakeforge.sources.tables import table_path

CUSTOMER_ATTRS = ["customer_name", "segment"]
PRODUCT_ATTRS = ["category", "sub_category", "product_name"]
LOCATION_COLS = ["country", "city", "state", "postal_code", "region"]
ORDER_COLS = ["order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "discount", "profit"]
BINDINGS = ["customer_pk", "product_pk", "location_pk"]
LINE_KEY = ORDER_COLS + BINDINGS

_KEY = [T.StructField(f"{name}_pk", T.LongType()) for name in ("order", "customer", "product", "location")]
_DATE = T.StructField("load_date", T.DateType())
_ORDER_FIELDS = [T.StructField(c, T.DecimalType(12, 2)) if c == "profit" else LINE_SCHEMA[c] for c in ORDER_COLS]
SCHEMAS = {
    "locations": T.StructType([_KEY[3], *[LINE_SCHEMA[c] for c in LOCATION_COLS], _DATE]),
    "star_orders": T.StructType([_KEY[0], *_ORDER_FIELDS, *_KEY[1:], _DATE]),
    "mart_orders": T.StructType([
        *_ORDER_FIELDS, *[LINE_SCHEMA[c] for c in ("customer_id", *CUSTOMER_ATTRS)], T.StructField("customer_valid_from", T.DateType()),
        *[LINE_SCHEMA[c] for c in ("product_id", *PRODUCT_ATTRS)], T.StructField("product_valid_from", T.DateType()),
        *[LINE_SCHEMA[c] for c in LOCATION_COLS], _DATE]),
}

# Names the rules by which rows are stored and keyed. A warehouse stored by others is left alone, and loaded anew.
LAYOUT = "value-keys"

# End of time for customer versions opened by later mart batches.
MART_OPEN_END = dt.date(9999, 12, 31)


def order_months(lines: DataFrame) -> list[dt.date]:
    """The first days of the months in which lines were ordered; a calendar bounds their number."""
    months = lines.where("order_date IS NOT NULL").select(F.trunc("order_date", "month").alias("m")).distinct().collect()
    return sorted(r.m for r in months)


def _plain_equal(left: DataFrame, right: DataFrame, cols, prefix: str) -> list[Column]:
    return [left[c] == right[f"{prefix}{c}"] for c in cols]


def _prefixed(df: DataFrame, cols, prefix: str, keep=()) -> DataFrame:
    return df.select(*keep, *[F.col(c).alias(f"{prefix}{c}") for c in cols])


def is_complete(cols) -> Column:
    """Whether no column is NULL; only then can a row equal a stored one."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def staged_customers(lines: DataFrame) -> DataFrame:
    """One tuple per customer and load date: that of the latest order, then of the highest row id."""
    return first_per_key(
        lines.select("customer_id", *CUSTOMER_ATTRS, "load_date", "order_date", "row_id"), ["customer_id", "load_date"],
        [F.desc("order_date"), F.desc("row_id")] + [F.asc_nulls_first(a) for a in CUSTOMER_ATTRS],
    ).select("customer_id", *CUSTOMER_ATTRS, "load_date")


def staged_products(lines: DataFrame) -> DataFrame:
    """One tuple per product and load date: the smallest."""
    return (lines.groupBy("product_id", "load_date").agg(F.min(F.struct(*PRODUCT_ATTRS)).alias("_t"))
            .select("product_id", *[F.col(f"_t.{a}").alias(a) for a in PRODUCT_ATTRS], "load_date"))


def new_locations(lines: DataFrame) -> DataFrame:
    """Distinct address tuples with the load date that brings them; one with a NULL comes anew with every load."""
    again = F.when(~is_complete(LOCATION_COLS), F.col("load_date"))
    return lines.groupBy(*LOCATION_COLS, again.alias("_again")).agg(F.min("load_date").alias("load_date")).drop("_again")


def location_key() -> Column:
    """The key of a stored address."""
    return value_key(*LOCATION_COLS, F.when(~is_complete(LOCATION_COLS), F.col("load_date")))


def bind_locations(lines: DataFrame) -> DataFrame:
    """Lines with their location's key. Every address is stored; one with a NULL equals none, so its key is NULL."""
    return lines.withColumn("location_pk", F.when(is_complete(LOCATION_COLS), location_key()))


def bind_current(lines: DataFrame, business_id: str, versions: DataFrame, **columns: str) -> DataFrame:
    """Lines with every version of their ``business_id`` current after their load date, and the named columns of it."""
    v = versions.select(F.col(business_id).alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                        *[F.col(c).alias(name) for name, c in columns.items()])
    on = [lines[business_id] == v["_id"], valid_on("_from", "_to", lines["load_date"])]
    return lookup(lines, v, on).drop("_id", "_from", "_to")


class Warehouse:
    """Versioned dimensions and order lines of one load kind over one extract source.

    A warehouse with a ``base`` is a branch: it begins with what the base held and writes only to its own folder.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, base: Warehouse | None = None):
        if kind not in ("star", "mart"):
            raise ValueError(kind)
        self.spark = spark
        self.root = f"{root}/{LAYOUT}"
        self.kind = kind
        self.open_end = MART_OPEN_END if kind == "mart" else None
        self.journal = Journal(spark, f"{self.root}/_runs")
        self.publications = Journal(spark, f"{self.root}/_published")
        # The applied files by load date, the first load date with a line, the number of the last run, and the
        # parts that count: pairs of a run and the load date before which its rows do.
        self.applied = self.journal.read() or {"files": {}, "first": None, "run": 0, "parts": [], "base": None}
        if base and not self.applied["run"]:
            self.applied = {**base.applied, "base": [base.root, base.applied["run"]]}

    # ---- committed state -------------------------------------------------
    def committed_dates(self) -> list[dt.date]:
        return [dt.date.fromisoformat(d) for d in sorted(self.applied["files"])]

    def first_date(self) -> dt.date | None:
        """The load date of the first batch."""
        return dt.date.fromisoformat(self.applied["first"]) if self.applied["first"] else None

    def _path(self, table: str, run: int) -> str:
        root, last = self.applied["base"] or [self.root, 0]
        return f"{root if run <= last else self.root}/{table}/run-{run}"

    def _rows(self, table: str, parts: list) -> DataFrame:
        schema = SCHEMAS["locations" if table == "locations" else f"{self.kind}_orders"]
        if not parts:
            return self.spark.createDataFrame([], schema)
        counts = F.lit(False)
        for run, before in parts:
            counts = counts | ((F.col("run") == run) & (F.col("load_date") < before if before else F.lit(True)))
        return (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.IntegerType())]))
                .parquet(*[self._path(table, run) for run, _ in parts])
                .where(counts).drop("run"))

    def customers(self) -> DataFrame:
        return self.spark.read.parquet(self._path("customers", self.applied["run"]))

    def products(self) -> DataFrame:
        return self.spark.read.parquet(self._path("products", self.applied["run"]))

    def locations(self) -> DataFrame:
        return self._rows("locations", self.applied["parts"])

    def orders(self) -> DataFrame:
        return self._rows("orders", self.applied["parts"])

    # ---- applying load dates ---------------------------------------------
    def _dimension(self, table: str, key: str, business_id: str, attrs: list[str], staged: DataFrame, lines: DataFrame,
                   first: dt.date, since: dt.date, run: int) -> DataFrame:
        """Write the dimension's snapshot after all load dates from ``since`` on."""
        open_end = self.open_end if table == "customers" else None
        if first < since:
            before = versions_before(getattr(self, table)(), since, first, open_end)
        else:
            tuples = lines.where(F.col("load_date") == F.lit(first)).select(business_id, *attrs)
            before = initial_versions(tuples, first).withColumn(key, F.lit(None).cast("bigint"))
        out = apply_batches(before, staged.where(F.col("load_date") > F.lit(first)), key, business_id, attrs, open_end)
        keyed = out.withColumn(key, value_key(business_id, *attrs, "valid_from"))
        keyed.select(key, business_id, *attrs, "valid_from", "valid_to", "is_current").write.mode("overwrite").parquet(self._path(table, run))
        return self._distinct_keys(self.spark.read.parquet(self._path(table, run)), key)

    def _distinct_keys(self, table: DataFrame, key: str) -> DataFrame:
        """The table, once no two of its rows are known to share a key."""
        if not checks.primary_key_violations(table, [key]).isEmpty():
            raise RuntimeError(f"{self.root}: rows share a {key}")
        return table

    def _apply(self, lines: DataFrame, first: dt.date, since: dt.date, run: int, parts: list) -> None:
        """Write the dimensions, and the locations and order lines that the load dates from ``since`` on add."""
        lines = lines.withColumn("profit", F.col("profit").cast("decimal(12,2)"))

        def locations_job() -> None:
            tuples = new_locations(lines)
            if parts:
                s = _prefixed(self._rows("locations", parts), LOCATION_COLS, "_l_")
                tuples = tuples.join(s, _plain_equal(tuples, s, LOCATION_COLS, "_l_"), "left_anti")
            tuples.withColumns({"location_pk": location_key(), "run": F.lit(run)}).write.mode("overwrite").parquet(self._path("locations", run))
            self._distinct_keys(self._rows("locations", [*parts, [run, None]]), "location_pk")

        # The three dimension writes are independent Spark jobs; submit them together.
        with ThreadPoolExecutor(max_workers=3) as pool:
            c_job = pool.submit(self._dimension, "customers", "customer_pk", "customer_id", CUSTOMER_ATTRS,
                                staged_customers(lines), lines, first, since, run)
            p_job = pool.submit(self._dimension, "products", "product_pk", "product_id", PRODUCT_ATTRS,
                                staged_products(lines), lines, first, since, run)
            l_job = pool.submit(locations_job)
            customers, products = c_job.result(), p_job.result()
            l_job.result()
        if self.kind == "star":
            rows = add_surrogate_key(self._star_rows(lines, customers, products, first, since, parts), "order_pk", run)
        else:
            rows = self._mart_rows(lines, customers, products, parts)
        # Sorted files let later runs skip other months by the statistics of their pages.
        rows.withColumn("run", F.lit(run)).sortWithinPartitions("order_date").write.mode("overwrite").parquet(self._path("orders", run))

    def _star_rows(self, lines: DataFrame, customers: DataFrame, products: DataFrame,
                   first: dt.date, since: dt.date, parts: list) -> DataFrame:
        later = bind_locations(lines.where(F.col("load_date") > F.lit(first))).where("location_pk IS NOT NULL")
        later = later.select(*ORDER_COLS, "customer_id", "product_id", "location_pk", "load_date")
        bound = bind_current(bind_current(later, "customer_id", customers, customer_pk="customer_pk"),
                             "product_id", products, product_pk="product_pk").select(*LINE_KEY, "load_date")
        # Equal lines become one, except later ones with a NULL, which equal nothing.
        bound = bound.withColumn("_copy", F.when(~is_complete(LINE_KEY), F.monotonically_increasing_id()))
        if first >= since:
            # The first batch opened a version for each of its tuples, so a line's own values give the keys.
            def own_key(business_id: str, attrs: list[str]) -> Column:
                return F.when(is_complete([business_id, *attrs]), value_key(business_id, *attrs, F.lit(first)))

            batch = bind_locations(lines.where(F.col("load_date") == F.lit(first)).withColumns({
                "customer_pk": own_key("customer_id", CUSTOMER_ATTRS), "product_pk": own_key("product_id", PRODUCT_ATTRS)}))
            bound = bound.unionByName(batch.select(*LINE_KEY, "load_date", F.lit(None).cast("bigint").alias("_copy")))
        # Few lines are equal, so they are brought together before any are merged.
        rows = bound.repartition("order_id").groupBy(*LINE_KEY, "_copy").agg(F.min("load_date").alias("load_date")).drop("_copy")
        if parts:
            rows = rows.join(self.stored_lines(parts, order_months(lines)), LINE_KEY, "left_anti")
        return rows

    def stored_lines(self, parts: list, months: list[dt.date]) -> DataFrame:
        """The complete stored order lines of some order months."""
        wanted = F.lit(False)
        for month in months:
            wanted = wanted | F.col("order_date").between(F.lit(month), F.lit(month.replace(day=monthrange(month.year, month.month)[1])))
        return self._rows("orders", parts).where(wanted & is_complete(LINE_KEY)).select(*LINE_KEY)

    def _mart_rows(self, lines: DataFrame, customers: DataFrame, products: DataFrame, parts: list) -> DataFrame:
        if parts:
            known = self._rows("orders", parts).select("order_id").distinct()
            lines = lines.join(known, "order_id", "left_anti")
        # Every id has a current version once its load is applied, so a line is stored if its address is complete.
        # An order counts as known once a load stored a line of it.
        stored_by = F.min("load_date").over(Window.partitionBy("order_id"))
        new = (lines.where(is_complete(LOCATION_COLS)).select(*ORDER_COLS, "customer_id", "product_id", *LOCATION_COLS, "load_date")
               .withColumn("_stored_by", stored_by).where("load_date = _stored_by").drop("_stored_by"))
        attributes = lambda attrs, valid_from: {**{a: a for a in attrs}, valid_from: "valid_from"}
        bound = bind_current(new, "customer_id", customers, **attributes(CUSTOMER_ATTRS, "customer_valid_from"))
        bound = bind_current(bound, "product_id", products, **attributes(PRODUCT_ATTRS, "product_valid_from"))
        return bound.select(*SCHEMAS["mart_orders"].names)

    def run(self, store: ExtractStore) -> list[dt.date]:
        """Apply every load date whose files aren't all applied, and all dates after it."""
        files, done = store.files_by_date(), self.applied["files"]
        changed = [d for d in {*files, *done} if files.get(d) != done.get(d)]
        if not changed:
            return []
        since = min(changed)
        due = sorted(d for d in files if d >= since)
        start = dt.date.fromisoformat(since)
        lines = store.lines().where(F.col("load_date") >= F.lit(start))
        parts = [[run, min(before or since, since)] for run, before in self.applied["parts"]]
        first = self.applied["first"]
        if first is None or first >= since:
            # Load dates without a valid line come before the first batch; nothing older is left.
            first, parts = lines.agg(F.min("load_date").cast("string")).first()[0], []
        run = self.applied["run"] + 1
        if first is not None:
            self._apply(lines, dt.date.fromisoformat(first), start, run, parts)
            parts.append([run, None])
        self.applied = {**self.applied, "files": files, "first": first, "run": run, "parts": parts}
        self.journal.write(self.applied)
        return [dt.date.fromisoformat(d) for d in due]

    # ---- derived views ---------------------------------------------------
    def bound_orders(self) -> DataFrame:
        """Order lines with the attributes of their bound versions (NULL when unbound)."""
        if self.kind == "mart":
            return self.orders()
        c = self.customers().select("customer_pk", "customer_id", *CUSTOMER_ATTRS,
                                    F.col("valid_from").alias("customer_valid_from"),
                                    F.col("is_current").alias("is_current_customer"))
        p = self.products().select("product_pk", "product_id", *PRODUCT_ATTRS,
                                   F.col("valid_from").alias("product_valid_from"),
                                   F.col("is_current").alias("is_current_product"))
        loc = self.locations().select("location_pk", *LOCATION_COLS)
        return lookup(lookup(lookup(self.orders(), loc, "location_pk", "left"), c, "customer_pk", "left"), p, "product_pk", "left")

    def batch_lines(self, store: ExtractStore) -> DataFrame:
        return store.lines().where(F.col("load_date").isin(self.committed_dates()))


def star_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, ExtractStore]:
    """Ingest pending extract files, apply pending batches and publish the star schema."""
    store = extract_store(spark, folder)
    root = state_folder(spark, "star", table_path(folder, "retail_extract"))
    with folder_lock(root), small_partitions(spark, store.stored_bytes()):
        wh = Warehouse(spark, root, "star")
        wh.run(store)
        publish_star(wh)
    return Warehouse(spark, root, "star"), store


def mart_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, ExtractStore]:
    """Ingest pending extract files, apply pending batches and rebuild the mart table."""
    store = extract_store(spark, folder)
    root = state_folder(spark, "mart", table_path(folder, "retail_extract"))
    with folder_lock(root), small_partitions(spark, store.stored_bytes()):
        wh = Warehouse(spark, root, "mart")
        wh.run(store)
        build_mart_sales(wh)
    return Warehouse(spark, root, "mart"), store


# ---- star publication ------------------------------------------------------

def _is_fresh(publication: dict, wh: Warehouse) -> bool:
    return publication.get("run") == wh.applied["run"]


def _new_folder() -> str:
    """A name for a publication's folder; later ones sort last."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def date_dimension(order_dates: DataFrame) -> DataFrame:
    """One row per distinct order date with its calendar parts."""
    d = F.col("full_date")
    return (order_dates.where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("full_date"))
            .distinct()
            .select(date_key(d).alias("date_sk"), d, F.year(d).alias("year"), F.month(d).alias("month"),
                    month_name_padded(d).alias("month_name"), F.dayofmonth(d).alias("day"),
                    F.quarter(d).alias("quarter")))


FACT_COLUMNS = ["order_sk", "order_id", "date_sk", "customer_id", "customer_name", "segment", "product_id",
                "product_name", "city", "postal_code", "region", "sales", "quantity", "discount", "profit"]


def publish_star(wh: Warehouse) -> str | None:
    """Publish the star dimensions and fact table once the committed batches changed.

    Tables are written to a new run folder, read back and checked (primary
    keys, foreign keys of the fact table); only then is the run recorded, and
    readers follow the latest recorded run. Width violations are written to
    the run's check report; they are expected in raw extracts and do not stop
    publication.
    """
    if not wh.first_date():
        return None
    current = wh.publications.read()
    if _is_fresh(current, wh):
        return current["folder"]
    run_id = _new_folder()
    base = f"{wh.root}/published/{run_id}"
    customers, products, locations = wh.customers(), wh.products(), wh.locations()
    writes = [
        (add_surrogate_key(customers, "customer_sk", 1), "dim_customer"),
        (add_surrogate_key(products, "product_sk", 1), "dim_product"),
        (add_surrogate_key(locations.drop("load_date"), "location_sk", 1), "dim_location"),
        (date_dimension(wh.orders()), "dim_date"),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for job in [pool.submit(df.write.mode("overwrite").parquet, f"{base}/{name}") for df, name in writes]:
            job.result()
    spark = wh.spark
    dc, dp = spark.read.parquet(f"{base}/dim_customer"), spark.read.parquet(f"{base}/dim_product")
    dl, dd = spark.read.parquet(f"{base}/dim_location"), spark.read.parquet(f"{base}/dim_date")

    # The table with the widest rows comes last, so that the fewest bytes are moved.
    fact = wh.orders().withColumn("date_sk", date_key("order_date"))
    for table in (dl.select("location_pk", "location_sk", "city", "postal_code", "region"),
                  dc.where("is_current").select("customer_pk", "customer_sk", "customer_id", *CUSTOMER_ATTRS),
                  dp.where("is_current").select("product_pk", "product_sk", "product_id", "product_name")):
        fact = lookup(fact, table, table.columns[0])
    fact = add_surrogate_key(fact, "order_sk", 1).select(
        *FACT_COLUMNS, "customer_sk", "product_sk", "location_sk")
    fact.write.mode("overwrite").parquet(f"{base}/fact_sales")
    fs = spark.read.parquet(f"{base}/fact_sales")

    problems = {
        "dim_customer.customer_sk": checks.primary_key_violations(dc, ["customer_sk"]),
        "dim_product.product_sk": checks.primary_key_violations(dp, ["product_sk"]),
        "dim_location.location_sk": checks.primary_key_violations(dl, ["location_sk"]),
        "dim_date.date_sk": checks.primary_key_violations(dd, ["date_sk"]),
        "fact_sales.order_sk": checks.primary_key_violations(fs, ["order_sk"]),
        "fact_sales.customer_sk": checks.foreign_key_violations(fs, "customer_sk", dc, "customer_sk"),
        "fact_sales.product_sk": checks.foreign_key_violations(fs, "product_sk", dp, "product_sk"),
        "fact_sales.location_sk": checks.foreign_key_violations(fs, "location_sk", dl, "location_sk"),
        "fact_sales.date_sk": checks.foreign_key_violations(fs, "date_sk", dd, "date_sk"),
        "dim_customer.current_unique": checks.unique_violations(
            dc.where("is_current"), ["customer_id", *CUSTOMER_ATTRS]),
        "dim_product.current_unique": checks.unique_violations(
            dp.where("is_current"), ["product_id", *PRODUCT_ATTRS]),
    }
    widths = {**DECLARED_WIDTHS, **STAR_LOCATION_WIDTHS}
    reported = {f"{name}.width": checks.width_violations(df, widths)
                for name, df in [("dim_customer", dc), ("dim_product", dp), ("dim_location", dl)]}
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = {name: pool.submit(checks.violation_count, df) for name, df in {**problems, **reported}.items()}
        counted = {name: job.result() for name, job in counts.items()}
    failed = {name: counted[name] for name in problems}
    report = list(counted.items())
    spark.createDataFrame(report, "check string, violations long").coalesce(1).write.mode(
        "overwrite").json(f"{base}/_check_report")
    bad = {k: v for k, v in failed.items() if v}
    if bad:
        raise RuntimeError(f"star publication {run_id} failed its checks: {bad}")
    wh.publications.write({"folder": run_id, "run": wh.applied["run"]})
    return run_id


def published(wh: Warehouse, table: str) -> DataFrame:
    publication = wh.publications.read()
    if not publication:
        raise RuntimeError("nothing is published yet")
    return wh.spark.read.parquet(f"{wh.root}/published/{publication['folder']}/{table}")


# ---- mart publication ------------------------------------------------------

MART_SALES_COLUMNS = ["order_date", "customer_name", "segment", "category", "sub_category", "region",
                      "sales", "quantity", "profit"]


def build_mart_sales(wh: Warehouse, table_name: str = "mart_sales") -> str | None:
    """Rebuild the wide mart table from all mart orders as a saved table.

    It is rebuilt from scratch in a new folder whenever the committed batches
    changed, then registered in the session catalog; readers of the old table keep it.
    """
    if not wh.first_date():
        return None
    current = wh.publications.read()
    if _is_fresh(current, wh):
        return f"{wh.root}/published/{current['folder']}/mart_sales"
    run_id = _new_folder()
    path = f"{wh.root}/published/{run_id}/mart_sales"
    (wh.bound_orders().select(*MART_SALES_COLUMNS)
     .write.mode("overwrite").option("path", path).saveAsTable(table_name))
    wh.publications.write({"folder": run_id, "run": wh.applied["run"]})
    return path
