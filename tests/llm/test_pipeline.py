"""The whole pipeline over a small table with odd rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_language_stage_keeps_rows_as_they_are(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = (spark.read.parquet(os.path.join(folder, "documents.parquet"))
            .withColumn("score", F.lit("mine")).withColumn("spans", F.lit(None).cast("int")))
    odd = docs.limit(2).withColumn("doc_id", -F.col("doc_id") - 1).withColumn("text", F.when(F.col("doc_id") < -1, ""))
    kept = corpus_pipeline.known_language(spark, docs.union(odd), folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert kept.exceptAll(docs).isEmpty()
    assert kept.count() > 0.9 * docs.where("text rlike '[a-z]'").count()


def test_run_packs_what_the_stages_keep(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.count() > 0
    assert full.where("n != end or n > 2048").isEmpty()
