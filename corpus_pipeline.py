"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import language, mixing, near_text, packing, quality
from pulseframe.tables import cut_lineage, read_table, work_dir

MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language covers for the most part."""
    model = language.fit_language_model(docs)
    others = F.struct(*[c for c in docs.columns if c != "text"])  # in one column, so no name clashes
    labelled = language.label_languages(docs.select(others.alias("others"), "text"), model)
    kept = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return labelled.where(kept).select(*[c if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rules or the isolation forest reject."""
    statistics = cut_lineage(quality.rule_statistics(docs))
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    return quality.good_documents(docs, quality.fit_quality_model(statistics, labels))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and one of repeated rows."""
    gone = cut_lineage(near_text.near_duplicate_classes(docs).where("not kept").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources meet their target weights."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document in pieces, and where each piece lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("source mix", target_mix),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
