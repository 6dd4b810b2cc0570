"""The operators of this package applied to the tables of a folder.

Every function takes a session and the folder and reads whole tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (compression_classifier, embedding_duplicates, near_duplicates, packing, piece_lattice,
                           quality_rules, secret_scan, sharding, token_files, warc)
from lakeforge.session import checkpoint_root
from lakeforge.sources.tables import read_table

# Texts are taken for good from this chance on.
GOOD = 0.7


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own in the shared work folder for the files of one run."""
    return f"{checkpoint_root(spark)}/llm/{job}-{uuid.uuid4().hex}"


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def secrets_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with how many are live or widely copied examples."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))
    s = F.col("_secrets")
    return found.select("doc_id", s.n_assign.alias("n_assign"), s.n_access.alias("n_access"), s.n_hex.alias("n_hex"),
                        F.sha2(s.base.cast("binary"), 256).alias("base_sha256"), s.spans.alias("spans"),
                        F.size(s.live).cast("long").alias("n_live"), s.n_example.alias("n_example"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to compressed archives and list the records read back."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best piece segmentations of every document: sizes, scores, checksums and the way back."""
    docs = piece_lattice.encode_nbest(read_table(spark, folder, "documents").select("doc_id", "text"))
    docs = piece_lattice.decode(docs.withColumn("_ids", F.get("_segmentations", F.lit(0))["ids"]), "_ids")
    return docs.select(
        "doc_id", (F.length("_ids") / 4).cast("long").alias("n_pieces"),
        F.transform("_segmentations", lambda s: s["score"]).alias("scores"),
        F.transform("_segmentations", lambda s: F.crc32(s["ids"])).alias("ids_crc32"),
        (F.col("_decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
    return found.select(F.col("_doc").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("_doc") == F.col("component_id")).alias("kept"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens or a shorter tier."""
    return packing.pack(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more."""
    found = embedding_duplicates.linked_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to Parquet files and index them from the files."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, keep=["lang", "source"])
    return token_files.token_index(spark, path)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text metrics of every document and whether it passes the rules."""
    judged = quality_rules.judge(read_table(spark, folder, "documents"))
    m = F.col("_metrics")
    return judged.select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (F.size("_broken_base") > 0).alias("base_failed"), (F.size("_broken") == 0).alias("kept"),
        F.array_join("_broken", ",").alias("broken_rules"))


def train_classifier(spark: SparkSession, folder: str) -> compression_classifier.Model:
    """A quality model from the labelled documents that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return compression_classifier.fit(read_table(spark, folder, "documents"), labels)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, by how well dictionaries of good and bad text compress it."""
    scored = compression_classifier.score(read_table(spark, folder, "documents"), train_classifier(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= GOOD).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shards with the same mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign(docs, 24).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
