"""Small storage helpers for resumable jobs: path checks and commit logs through
the Hadoop file system of the session, and idempotent partition writes.

A commit log is a folder of marker files, one per applied unit of work (an
extract file, a load date), each holding a small JSON record. A unit's output
is written first, to a location that depends only on the unit, and its marker
is created last. A reader trusts only units that have a marker, and a rerun
redoes any unit without one, overwriting its half-written output. Markers are
created and listed with file-system calls, not Spark jobs; their number is
bounded by the number of units, not by the data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Files that one task writes side by side.
OPEN_FILES = 20

# Shuffled bytes that one task of a load takes. In memory rows are about ten times as large.
LOAD_PARTITION_BYTES = 16 << 20

# Bytes that a load shuffles at once for each byte of its stored source, at most: columns lose their encoding.
SHUFFLED_PER_STORED = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a path, 0 if there is none."""
    hpath, fs = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


@contextmanager
def small_partitions(spark: SparkSession, source_bytes: int = 0) -> Iterator[None]:
    """Let tasks take at most ``LOAD_PARTITION_BYTES`` of shuffled rows when rows stored in ``source_bytes`` are loaded.

    A load sorts, merges and joins whole order lines, and holds those of a task in memory. Adaptive execution only
    merges partitions, so there must be enough of them at the start; a fixed number would let tasks grow with the
    source until they spill. A smaller size or a larger number that the session asks for stays.
    """
    size, number = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = {name: spark.conf.get(name, None) for name in (size, number)}
    asked = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(size))
    spark.conf.set(size, min(asked, LOAD_PARTITION_BYTES))
    spark.conf.set(number, max(int(before[number] or spark.conf.get("spark.sql.shuffle.partitions")),
                               -(-source_bytes * SHUFFLED_PER_STORED // LOAD_PARTITION_BYTES)))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class CommitLog:
    """Marker files named by unit, each with a JSON record."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def records(self) -> dict[str, dict]:
        hpath, fs = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return {}
        jvm = self.spark.sparkContext._jvm
        out = {}
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not name.endswith(".json") or name.startswith((".", "_")):
                continue
            stream = fs.open(status.getPath())
            try:
                text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            out[unquote(name[: -len(".json")])] = json.loads(text)
        return out

    def stale(self, expected: dict[str, list[str]]) -> list[str]:
        """Units to apply, in order, so that each was applied after all before it and from its expected inputs.

        An input that arrives late, for a unit already applied or for one before
        it, makes that unit and every later one due again. Their old records are
        withdrawn first, so an interrupted run goes on where it stopped.
        """
        records, due = self.records(), []
        for unit in sorted({*expected, *(u for u, r in records.items() if r.get("inputs"))}):
            if due or (records.get(unit) or {}).get("inputs") != sorted(expected.get(unit, [])):
                due.append(unit)
        for unit in reversed(due):
            if (records.get(unit) or {}).get("inputs"):
                self.commit(unit, {"inputs": None})
        return [u for u in due if u in expected]

    def applied(self) -> list[str]:
        """Units whose records stand, in order."""
        return sorted(u for u, r in self.records().items() if r.get("inputs"))

    def commit(self, unit: str, record: dict) -> None:
        """Create the marker of ``unit``; the write is a single small file."""
        hpath, fs = _fs(self.spark, f"{self.path}/{quote(unit, safe='')}.json")
        stream = fs.create(hpath, True)
        try:
            stream.write(bytearray(json.dumps(record, sort_keys=True, default=str).encode("utf-8")))
        finally:
            stream.close()


class Journal:
    """The state of a job as one JSON record; every change is a new numbered file, and the last one counts.

    A reader opens one file however many changes there were. A record is
    written under another name first, so a half-written one never counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _last(self) -> int:
        hpath, fs = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def read(self) -> dict:
        """The last record, empty if there is none."""
        last = self._last()
        if not last:
            return {}
        hpath, fs = _fs(self.spark, f"{self.path}/{last}.json")
        stream = fs.open(hpath)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, record: dict) -> None:
        number = self._last() + 1
        draft, fs = _fs(self.spark, f"{self.path}/_{number}.draft")
        stream = fs.create(draft, True)
        try:
            stream.write(bytearray(json.dumps(record, sort_keys=True, default=str).encode("utf-8")))
        finally:
            stream.close()
        if not fs.rename(draft, _fs(self.spark, f"{self.path}/{number}.json")[0]):
            raise RuntimeError(f"{self.path}: another process wrote record {number}")


def write_part(df: DataFrame, path: str, column: str, value: object) -> None:
    """Write one unit of a table to its own folder, replacing what an earlier attempt left there.

    An empty unit leaves an empty file, so applying a unit again with fewer
    rows, or none, never keeps old ones.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_parts(spark: SparkSession, path: str, column: str, values: Sequence[object],
               schema: T.StructType) -> DataFrame:
    """The named units of a table written by ``write_part``, with a declared schema."""
    if not values:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path)
            .parquet(*[f"{path}/{column}={v}" for v in values]))


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` replacing only the partitions it contains (idempotent per partition).

    A task keeps a file open for each of its partitions instead of sorting its rows by them first, so its memory
    doesn't grow with its rows. Only a task with more partitions than ``OPEN_FILES`` sorts the rest.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, max(int(before), OPEN_FILES))
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))
    finally:
        conf.set(name, before)
