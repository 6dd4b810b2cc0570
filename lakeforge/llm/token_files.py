"""Token ids as Parquet list columns, laid out for selective reads.

Files hold one row per document in ascending id order. Ids are dictionary
encoded (a vocabulary below 65,536 entries packs an id into two bytes or less),
document ids and sizes are delta encoded, and small pages with a page index let
a reader fetch single documents, or metadata alone, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.tokens import encoder, tokenizer_json, with_end
from lakeforge.session import checkpoint_root

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_token_files(df: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      keep: Sequence[str] = (), end_id: int = 2, tokenizer: str | None = None,
                      layout: dict[str, str] = LAYOUT) -> None:
    """Encode every whole text and write ``doc_id, n_tokens, ids`` plus the columns of ``keep``.

    ``end_id`` closes each document. NULL texts count as empty, NULL ids sort
    first, and rows with equal ids are ordered by text.
    """
    definition = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    rows = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"),
                     *[F.col(c).alias(f"meta_{c}") for c in keep])
    schema = "doc_id long, n_tokens long, ids array<int>" + "".join(
        f", {f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[2:])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition.value)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids, ends = with_end(*enc.encode(part.column(1)), end_id)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends)), lists, *part.columns[2:]],
                    names=["doc_id", "n_tokens", "ids", *part.schema.names[2:]])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.withColumn("doc_id", F.col("doc_id").cast("long"))
     .repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions("doc_id", "_text")
     .mapInArrow(encode, schema).write.options(**layout).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' columns as stored; Spark reads only those that are selected."""
    return spark.read.parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, from the ids themselves.

    ``start`` counts the ids of all documents before it. Files are in order, so
    it is the file's offset plus a running sum within the file.
    """
    checkpoint_root(spark)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            at = lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(at).astype(np.int64)), pa.array(crc, pa.int64())],
                names=["part", "row", "doc_id", "n_tokens", "ids_crc32"])

    stored = read_token_files(spark, path).select(
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("part"),
        F.col("_metadata.row_index").alias("row"), "doc_id", "ids")
    rows = stored.mapInArrow(digest, "part int, row long, doc_id long, n_tokens long, ids_crc32 long").checkpoint()
    # One row per file: a few thousand even for very large corpora.
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    before = files.select(F.col("part").alias("_part"), F.coalesce(
        F.sum("_size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_upto", F.sum("n_tokens").over(inside))
            .join(before, F.col("part") == F.col("_part"))
            .select("doc_id", (F.col("_before") + F.col("_upto") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))
