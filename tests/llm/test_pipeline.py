import os

import corpus_pipeline


def test_stages_drop_junk_and_copies_and_pack_the_rest(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = corpus_pipeline.pass_quality_rules(spark, docs, small)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    copies = docs.unionByName(docs.withColumn("doc_id", docs.doc_id + 1_000_000))
    once = corpus_pipeline.drop_near_duplicates(spark, copies, small)
    assert once.columns == docs.columns and once.where("doc_id >= 1000000 AND text RLIKE '[a-z]'").count() == 0
    pieces = corpus_pipeline.run(spark, small)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert ids and ids <= {r.doc_id for r in kept.select("doc_id").collect()}


def test_one_row_of_every_group_of_near_duplicates_stays(spark):
    text = lambda name, end="": " ".join(f"{name}{i}" for i in range(100)) + end
    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (None, text("a", " more")), (None, text("b")), (None, text("b")),
            (None, text("b", " more")), (5, text("c")), (5, text("d")), (None, text("e")), (7, text("e", " more"))]
    once = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    left = sorted((r.text[0], r.doc_id) for r in once.collect())
    assert left == [("a", 1), ("b", None), ("c", 5), ("d", 5), ("e", 7)]
