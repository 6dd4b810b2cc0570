"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes a session, the documents that
its predecessor kept and the folder of the tables, and returns documents with
their columns; the last returns pieces of packed sequences. Results are written
between stages, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import compression_classifier, near_duplicates, packing, quality_rules, queries, secret_scan
from lakeforge.sources.tables import read_table

# Documents less likely to be good than this are dropped.
REJECTED_BELOW = 0.5


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.judge(docs).where(F.size("_broken") == 0).select(*docs.columns)


def pass_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that compress like bad text; the model is fitted on the labelled documents of the folder."""
    scored = compression_classifier.score(docs, queries.train_classifier(spark, folder))
    return scored.where(F.col("_score") >= REJECTED_BELOW).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: the one with the smallest id, or any if none has an id."""
    path = queries.new_folder(spark, "rows")
    # Ids can repeat or be missing, so rows are told apart by a stored key.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    found = near_duplicates.near_duplicates(rows, doc_id="_row").select(F.col("_doc").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_first"))
    return rows.join(kept.select("_first._row"), "_row", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live credentials in the texts; widely copied examples stay."""
    hidden = secret_scan.hide(secret_scan.scan(docs))
    return hidden.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_classifier),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents table of ``folder`` through every stage."""
    docs, path = read_table(spark, folder, "documents"), queries.new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
