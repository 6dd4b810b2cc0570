"""Retail order-line extracts: typed reading, validation, quarantine and the
resumable ingest.

An extract file carries one order line per row in a fixed column order. Dates
arrive as month/day/year text. Ingest keeps every valid row exactly as given
(text untouched, repeats and replays kept) with the two dates parsed, and sets
every failing row aside with the first rule it fails:

1. ``missing_key``: row_id, order_id, customer_id or product_id is NULL;
2. ``bad_order_date``: order_date is NULL or not a real ``M/d/yyyy`` date;
3. ``bad_ship_date``: ship_date is present but not a real ``M/d/yyyy`` date.

The ingest is committed per extract file. Output is partitioned by load date
and file; a file's partition is overwritten whole, and the record of committed
files is written after it, so a restart loads exactly the files it doesn't list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.scalars import parse_mdy
from lakeforge.operators.storage import Journal, stored_bytes, write_partitions
from lakeforge.session import folder_lock, state_folder
from lakeforge.sources.tables import read_table, table_path

# The 21 source columns of an extract file, in file order, with their declared types.
SOURCE_FIELDS = [
    ("row_id", T.LongType()), ("order_id", T.StringType()), ("order_date", T.StringType()),
    ("ship_date", T.StringType()), ("ship_mode", T.StringType()), ("customer_id", T.StringType()),
    ("customer_name", T.StringType()), ("segment", T.StringType()), ("country", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("postal_code", T.StringType()),
    ("region", T.StringType()), ("product_id", T.StringType()), ("category", T.StringType()),
    ("sub_category", T.StringType()), ("product_name", T.StringType()),
    ("sales", T.DecimalType(12, 3)), ("quantity", T.IntegerType()), ("discount", T.DecimalType(5, 2)),
    ("profit", T.DecimalType(12, 4)),
]
SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]
SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_FIELDS])

# Declared column widths of the warehouse, in characters.
DECLARED_WIDTHS = {
    "order_id": 50, "ship_mode": 50, "customer_id": 50, "customer_name": 100, "segment": 50,
    "country": 50, "city": 100, "state": 50, "postal_code": 20, "region": 50, "product_id": 50,
    "category": 50, "sub_category": 50, "product_name": 200,
}
# Columns added on delivery: the file a row came in and the day that file was loaded.
DELIVERY_FIELDS = [("source_file", T.StringType()), ("load_date", T.DateType())]

LINE_SCHEMA = T.StructType(
    [T.StructField(n, T.DateType() if n in ("order_date", "ship_date") else t, True) for n, t in SOURCE_FIELDS]
    + [T.StructField(n, t, True) for n, t in DELIVERY_FIELDS])
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("row_id", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("raw_order_date", T.StringType()),
    T.StructField("raw_ship_date", T.StringType()), T.StructField("load_date", T.DateType()),
])

FILE_LOG_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("load_date", T.DateType()),
    T.StructField("lines_read", T.LongType()), T.StructField("lines_rejected", T.LongType()),
])

KEY_COLUMNS = ["row_id", "order_id", "customer_id", "product_id"]


def typed_extract(df: DataFrame) -> DataFrame:
    """Source columns in declared order and types, plus the delivery columns."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in SOURCE_FIELDS],
                     *[F.col(n).cast(t).alias(n) for n, t in DELIVERY_FIELDS])


def failure_reason(order_date: Column, ship_date: Column) -> Column:
    """The first validation rule a raw row fails, or NULL when it passes."""
    missing = F.lit(False)
    for c in KEY_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (F.when(missing, F.lit("missing_key"))
            .when(order_date.isNull(), F.lit("bad_order_date"))
            .when(F.col("ship_date").isNotNull() & ship_date.isNull(), F.lit("bad_ship_date")))


def validate(raw: DataFrame) -> DataFrame:
    """Raw rows with parsed dates (``_order_date``, ``_ship_date``) and ``reason``."""
    od, sd = parse_mdy("order_date"), parse_mdy("ship_date")
    return (raw.withColumn("_order_date", od).withColumn("_ship_date", sd)
            .withColumn("reason", failure_reason(F.col("_order_date"), F.col("_ship_date"))))


def kept_lines(validated: DataFrame) -> DataFrame:
    """Rows that pass, with dates typed and every other value as delivered."""
    ok = validated.where(F.col("reason").isNull())
    return ok.select(*[F.col(f"_{c}").alias(c) if c in ("order_date", "ship_date") else F.col(c)
                       for c in LINE_COLUMNS])


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """Rows that fail, with the raw date texts and the first failed rule."""
    bad = validated.where(F.col("reason").isNotNull())
    return bad.select("source_file", "row_id", "reason", F.col("order_date").alias("raw_order_date"),
                      F.col("ship_date").alias("raw_ship_date"), "load_date")


class ExtractStore:
    """Committed output of the ingest for one extract source."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lines_path = f"{root}/lines"
        self.quarantine_path = f"{root}/quarantine"
        self.log = Journal(spark, f"{root}/_committed_files")
        self._records: dict[str, dict] | None = None

    def records(self) -> dict[str, dict]:
        """Commit records per file: load date, lines read and lines rejected."""
        if self._records is None:
            self._records = self.log.read()
        return self._records

    def file_log(self) -> DataFrame:
        rows = [(name, dt.date.fromisoformat(r["load_date"]), r["lines_read"], r["lines_rejected"])
                for name, r in sorted(self.records().items())]
        return self.spark.createDataFrame(rows, FILE_LOG_SCHEMA)

    def committed_files(self) -> list[str]:
        return sorted(self.records())

    def load_dates(self) -> list[dt.date]:
        return sorted({dt.date.fromisoformat(r["load_date"]) for r in self.records().values()})

    def files_by_date(self) -> dict[str, list[str]]:
        """Committed files of every load date."""
        out: dict[str, list[str]] = {}
        for name, r in self.records().items():
            out.setdefault(r["load_date"], []).append(name)
        return {d: sorted(names) for d, names in out.items()}

    def stored_bytes(self) -> int:
        """The size of the stored lines."""
        return stored_bytes(self.spark, self.lines_path)

    def without(self, load_date: dt.date) -> ExtractStore:
        """The same store as if the files of one load date had never arrived."""
        rest = ExtractStore(self.spark, self.root)
        rest._records = {name: r for name, r in self.records().items() if r["load_date"] != load_date.isoformat()}
        return rest

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        files = self.committed_files()
        if not files:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return df.where(F.col("source_file").isin(files))

    def lines(self) -> DataFrame:
        """Every committed valid line."""
        return self._read(self.lines_path, LINE_SCHEMA).select(*LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every committed rejected row."""
        return self._read(self.quarantine_path, QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.names)

    def ingest(self, raw: DataFrame) -> list[str]:
        """Validate and store the files of ``raw`` that are not committed yet.

        Returns the newly committed file names in load order. Every output reads the pending
        rows anew, with only the columns it needs; keeping them would fill disks with a copy of the source.
        """
        typed = typed_extract(raw)
        done = self.committed_files()
        pending_files = typed.select("source_file", "load_date").distinct()
        if done:
            pending_files = pending_files.where(~F.col("source_file").isin(done))
        pending = sorted((r.load_date, r.source_file) for r in pending_files.collect())
        if not pending:
            return []
        names = [f for _, f in pending]
        validated = validate(typed.where(F.col("source_file").isin(names)))
        write_partitions(kept_lines(validated), self.lines_path, ["load_date", "source_file"])
        write_partitions(quarantined_lines(validated), self.quarantine_path, ["load_date", "source_file"])
        stats = (validated.groupBy("source_file", "load_date")
                 .agg(F.count(F.lit(1)).alias("lines_read"), F.count("reason").alias("lines_rejected")).collect())
        self._records = {**self.records(), **{r.source_file: {
            "load_date": r.load_date.isoformat(), "lines_read": r.lines_read, "lines_rejected": r.lines_rejected} for r in stats}}
        self.log.write(self._records)
        return names


def extract_store(spark: SparkSession, folder: str) -> ExtractStore:
    """The ingest store for the ``retail_extract`` table of ``folder``, brought up to date."""
    source = table_path(folder, "retail_extract")
    root = state_folder(spark, "extract", source)
    with folder_lock(root):
        store = ExtractStore(spark, root)
        store.ingest(read_table(spark, folder, "retail_extract"))
    return store


def extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every pending extract file and return all committed valid lines."""
    return extract_store(spark, folder).lines()


def extract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every pending extract file and return all committed rejected rows."""
    return extract_store(spark, folder).quarantine().drop("load_date")


def read_extract_csv(spark: SparkSession, path: str, encoding: str = "windows-1252") -> DataFrame:
    """Read extract CSV files exactly as delivered.

    Columns bind by position to the declared schema (the header line is
    skipped, not used for names); text is decoded from ``encoding``; a doubled
    quote inside a quoted field is a literal quote; surrounding spaces are
    kept; an empty unquoted field is NULL while ``""`` stays an empty string;
    and a malformed value fails the read of its column. Files laid out as ``source_file=<name>/`` folders carry that
    name as a column. Spark 4 only decodes legacy single-byte charsets such as
    Windows-1252 with ``spark.sql.legacy.javaCharsets`` enabled.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    schema = T.StructType([T.StructField(n, T.StringType() if n in ("order_date", "ship_date") else t, True)
                           for n, t in SOURCE_FIELDS])
    return (spark.read.schema(schema)
            .option("header", True).option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").option("enforceSchema", True).option("nullValue", None)
            .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def load_extract_csv(spark: SparkSession, path: str, target: str, encoding: str = "windows-1252") -> DataFrame:
    """Read extract CSV files into a new Parquet table at ``target``; one malformed row fails the whole load.

    All columns are parsed and written first, so the outcome doesn't depend on what is read of the table later.
    """
    read_extract_csv(spark, path, encoding).write.parquet(target)
    return spark.read.parquet(target)
