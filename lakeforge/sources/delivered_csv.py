"""Delivered CSV files of order lines, judged and parsed from their bytes.

A file is loaded whole or refused, so it has to be read whole before its first
line counts. Each file is one row with its bytes; all steps work inside that row
with built-in functions, and no file needs another task's help:

1. The bytes are decoded. Splitting at double quotes then tells what stands
   outside of quotes: every other piece. Only there do commas part fields and
   line ends part records, so quoted line breaks stay in their field.
2. Every field is cast to its declared type. What is lost in the cast, or is
   longer than declared, is a fault.
3. A file without faults gives its lines, any other gives its faults.

Files are expected to be many and small. One row holds a whole file, which
limits a file to a fraction of a task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.scalars import parse_mdy
from lakeforge.operators.storage import Journal
from lakeforge.sources.extract import DECLARED_WIDTHS, KEY_COLUMNS, LINE_SCHEMA, SOURCE_COLUMNS

# Windows-1252 and Latin-1 differ in the bytes 80 to 9F; five of those are undefined in Windows-1252.
UNDEFINED = "\x81\x8d\x8f\x90\x9d"
DEFINED = "".join(chr(b) for b in range(0x80, 0xA0) if chr(b) not in UNDEFINED)
# Private-use characters take the place of separators outside of quotes; no byte decodes to them.
FIELD, RECORD = "\ue000", "\ue001"

LINE_TYPES = {f.name: T.DecimalType(12, 2) if f.name == "profit" else f.dataType
              for f in LINE_SCHEMA.fields if f.name in SOURCE_COLUMNS}
HAS_KEYS = " AND ".join(f"{c} IS NOT NULL" for c in [*KEY_COLUMNS, "order_date"])
FAULT = "struct<record:bigint,column_name:string,fault:string,value:string>"

STORED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("load_date", T.DateType()), T.StructField("digest", T.StringType()),
    T.StructField("faults", T.ArrayType(T.StructType([
        T.StructField("record", T.LongType()), T.StructField("column_name", T.StringType()),
        T.StructField("fault", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("lines", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in LINE_TYPES.items()])))])


def decoded(content: Column) -> Column:
    """Windows-1252 text; undefined bytes become the control characters of the same number."""
    return F.translate(F.decode(content, "ISO-8859-1"), DEFINED, DEFINED.encode("latin-1").decode("cp1252"))


def split_records(pieces: Column) -> Column:
    """The records of a text that was split at its double quotes; fields end with ``FIELD``."""
    outside = lambda p: F.translate(F.replace(p, F.lit("\r\n"), F.lit("\n")), ",\n", FIELD + RECORD)
    text = F.array_join(F.transform(pieces, lambda p, i: F.when(i % 2 == 0, outside(p)).otherwise(p)), '"')
    return F.split(F.regexp_replace(text, f"{RECORD}\\z", ""), RECORD)


def unquoted(field: Column) -> Column:
    """A field's value: NULL if it is empty and unquoted, else the text with doubled quotes made single."""
    inner = F.replace(F.substring(field, F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike('(?s)^".*"\\z'), inner).when(field != "", field)


def typed(value: Column, kind: T.DataType) -> Column:
    """A value in its declared type, NULL if it doesn't fit; surplus decimals round half away from zero."""
    if isinstance(kind, T.StringType):
        return value
    if isinstance(kind, T.DateType):
        return parse_mdy(value, "/-")
    digits = r"([0-9]+\.?[0-9]*|\.[0-9]+)" if isinstance(kind, T.DecimalType) else "[0-9]+"
    return F.when(value.rlike(rf"^[+-]?{digits}\z"), value.try_cast(kind))


def _misfit(name: str, value: Column, cast: Column) -> Column:
    """What is wrong with a value, or NULL."""
    kind = LINE_TYPES[name]
    if isinstance(kind, T.StringType):
        return F.when(F.char_length(value) > DECLARED_WIDTHS[name], "too_long")
    return F.when(value.isNotNull() & cast.isNull(), "bad_date" if isinstance(kind, T.DateType) else "bad_number")


def _fault(record: Column, fault: str | Column, name: str | None = None, value: Column | None = None) -> Column:
    fault = F.lit(fault) if isinstance(fault, str) else fault
    return F.struct(record.cast("long").alias("record"), F.lit(name).cast("string").alias("column_name"), fault.alias("fault"),
                    (F.lit(None).cast("string") if value is None else value).alias("value"))


def judged(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``file_name, load_date, faults, lines`` and the columns of ``keep`` for every file in ``file_name, load_date, content``.

    ``lines`` holds the typed records of a file without faults and is empty for
    a refused one. ``faults`` lists, with the number of the record (the header
    is 0): ``open_quote`` for a file whose quotes don't pair up, ``bad_byte`` for
    a record with an undefined byte, ``field_count`` for one with more or fewer
    fields than declared, and ``bad_date``, ``bad_number`` or ``too_long`` for a
    value that doesn't fit its column. The header's names aren't compared. NULL
    content is an empty file, which has no lines and no faults.
    """
    text = F.split(decoded(F.coalesce("content", F.lit(b""))), '"')
    named = ["file_name", "load_date", *keep]
    records = files.select(*named, text.alias("pieces")).select(
        *named, (F.size("pieces") % 2 == 0).alias("open"), split_records(F.col("pieces")).alias("records"))
    fields = lambda r: F.transform(F.split(r, FIELD), unquoted)
    values = records.select(*named, "open", F.transform("records", lambda r, i: F.struct(
        i.alias("i"), r.rlike(f"[{UNDEFINED}]").alias("bad"), F.when(i > 0, fields(r)).alias("f"))).alias("rows"))
    cast = lambda r: F.struct(*[typed(F.get(r["f"], F.lit(n)), kind).alias(name) for n, (name, kind) in enumerate(LINE_TYPES.items())])
    lines = values.withColumn("lines", F.transform("rows", cast))

    def faults(r: Column, line: Column) -> Column:
        none = F.array().cast(f"array<{FAULT}>")
        misfits = []
        for n, name in enumerate(LINE_TYPES):
            value = F.get(r["f"], F.lit(n))
            misfits.append(_fault(r["i"], _misfit(name, value, line[name]), name, value))
        return (F.when(r["bad"], F.array(_fault(r["i"], "bad_byte"))).when(r["i"] == 0, none)
                .when(F.size(r["f"]) != len(LINE_TYPES), F.array(_fault(r["i"], "field_count")))
                .otherwise(F.filter(F.array(*misfits), lambda m: m["fault"].isNotNull())))

    found = F.when(F.col("open"), F.array(_fault(F.lit(None), "open_quote"))).otherwise(
        F.flatten(F.zip_with("rows", "lines", faults)))
    return lines.select(*named, found.alias("faults"), "lines").select(
        *named, "faults",
        F.when(F.size("faults") == 0, F.slice("lines", F.lit(2), F.size("lines"))).otherwise(F.array()).alias("lines"))


class DeliveredStore:
    """The judged files of one source of deliveries.

    Every ingest judges the files it hasn't seen and stores them as one delivery,
    faults and lines side by side. A loaded file counts once, whatever comes later
    under its name; a refused one is judged again when its content has changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.journal = Journal(spark, f"{root}/_deliveries")
        self.state = self.journal.read() or {"deliveries": 0, "dates": {}}

    def files(self, delivery: int | None = None) -> DataFrame:
        """``file_name, load_date, digest, faults, lines`` of all stored files, or of one delivery."""
        wanted = [delivery] if delivery else range(1, self.state["deliveries"] + 1)
        return self.spark.read.schema(STORED_SCHEMA).parquet(*[f"{self.root}/files/{n}" for n in wanted])

    def ingest(self, files: DataFrame) -> None:
        """Judge and store the new files among ``file_name, load_date, content``."""
        pending = files.withColumn("digest", F.sha2(F.coalesce("content", F.lit(b"")), 256))
        if self.state["deliveries"]:
            known = self.files().select(F.col("file_name").alias("_name"), F.col("digest").alias("_digest"),
                                        (F.size("faults") == 0).alias("_loaded"))
            pending = pending.join(known, (F.col("file_name") == F.col("_name"))
                                   & (F.col("_loaded") | (F.col("digest") == F.col("_digest"))), "left_anti")
        if pending.isEmpty():
            return
        number = self.state["deliveries"] + 1
        judged(pending, ["digest"]).select(*STORED_SCHEMA.names).write.mode("overwrite").parquet(f"{self.root}/files/{number}")
        loaded = self.files(number).where(F.size("faults") == 0).select("load_date").distinct().collect()
        dates = dict(self.state["dates"])
        for r in loaded:
            dates[r.load_date.isoformat()] = [*dates.get(r.load_date.isoformat(), []), f"delivery {number}"]
        self.state = {"deliveries": number, "dates": dates}
        self.journal.write(self.state)

    def _typed_lines(self) -> DataFrame:
        if not self.state["deliveries"]:
            return self.spark.createDataFrame([], LINE_SCHEMA)
        rows = self.files().select(F.col("file_name").alias("source_file"), "load_date", F.explode("lines").alias("line"))
        return rows.select("line.*", "source_file", "load_date")

    def lines(self) -> DataFrame:
        """The lines of all loaded files that have their keys and an order date."""
        return self._typed_lines().where(HAS_KEYS)

    def quarantine(self) -> DataFrame:
        """The lines of loaded files that lack a key or the order date."""
        return self._typed_lines().where(f"NOT ({HAS_KEYS})")

    def files_by_date(self) -> dict[str, list[str]]:
        """The deliveries that brought files for each load date."""
        return self.state["dates"]


def delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, load_date, content`` of the CSV files under ``path``, which lie in folders ``load_date=<day>``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", False).load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("load_date").cast("date"), "content")
