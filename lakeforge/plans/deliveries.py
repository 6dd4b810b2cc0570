"""Order lines delivered as CSV files: which files load, what is wrong with the
others, and the star warehouse loaded from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.storage import small_partitions, stored_bytes
from lakeforge.plans.warehouse import FACT_COLUMNS, Warehouse, publish_star, published
from lakeforge.session import folder_lock, state_folder
from lakeforge.sources.delivered_csv import DeliveredStore, judged
from lakeforge.sources.tables import read_table, table_path


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each delivered file loads or is refused, with its lines and sales or the first reason."""
    files = judged(read_table(spark, folder, "extract_csv"))
    money = "decimal(22,3)"
    sales = F.filter(F.transform("lines", lambda line: line["sales"]), lambda s: s.isNotNull())
    total = F.aggregate(sales, F.lit(0).cast(money), lambda a, s: (a + s).cast(money))
    first = F.get("faults", F.lit(0))
    reason = F.concat_ws(" ", F.concat(F.lit("record "), first["record"].cast("string"), F.lit(":")), first["column_name"],
                         first["fault"], F.concat(F.lit("('"), first["value"], F.lit("')")))
    loaded = F.size("faults") == 0
    return files.select("file_name", "load_date", loaded.alias("loaded"), F.size("lines").cast("long").alias("lines"),
                        F.when(F.size(sales) > 0, total).alias("sales"), F.when(~loaded, reason).alias("reason"))


def csv_fault_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault of the refused files, for the branches to mend."""
    return judged(read_table(spark, folder, "extract_csv")).select("file_name", "load_date", F.explode("faults").alias("f")).select(
        "file_name", "load_date", "f.record", "f.column_name", "f.fault", "f.value")


def csv_warehouse(spark: SparkSession, files: DataFrame, source: str) -> tuple[Warehouse, DeliveredStore]:
    """Judge the new files of a source, apply what they bring and publish the star schema."""
    root = state_folder(spark, "csv", source)
    with folder_lock(root), small_partitions(spark, stored_bytes(spark, source)):
        store = DeliveredStore(spark, f"{root}/deliveries")
        store.ingest(files)
        wh = Warehouse(spark, f"{root}/star", "star")
        wh.run(store)
        publish_star(wh)
    return wh, store


def csv_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of the star warehouse loaded from the delivered CSV files."""
    wh, _ = csv_warehouse(spark, read_table(spark, folder, "extract_csv"), table_path(folder, "extract_csv"))
    return published(wh, "fact_sales").select(*FACT_COLUMNS)
