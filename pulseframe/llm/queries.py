"""Jobs over the stored tables: ``documents``, ``pages``, ``embeddings``, ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import (
    divergence, fill_middle, language, licenses, main_text, mixing, near_text, near_vectors, packing, quality,
    scorer, warc,
)
from pulseframe.tables import cut_lineage, read_table, work_dir


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return (main_text.extract_main_text(pages)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_text.near_duplicate_classes(read_table(spark, data_dir, "documents", "doc_id", "text"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, how many near-duplicates it has and its group of them."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether rules and forest keep it."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    statistics = cut_lineage(quality.rule_statistics(docs))
    model = quality.fit_quality_model(statistics, read_table(spark, data_dir, "labels", "doc_id", "quality"))
    return (quality.judge(statistics, model)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "anomaly"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return (packing.pack_documents(docs, keep_ids=False)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the target mix takes of every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return (mixing.copies(cut_lineage(mixing.document_sizes(docs)))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = (read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
            .withColumn("held_out", language.is_held_out(F.col("doc_id"))))
    model = language.fit_language_model(docs.where("not held_out"))
    return (language.label_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: places of the base phrases and all labels."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = licenses.scan_licenses(docs)
    base = F.filter("notices", lambda n: n["number"] < len(licenses.PHRASES))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        licenses.labels_of(F.col("base")).alias("base_labels"),
        licenses.labels_of(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.matched"), F.lit(0.0)).alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    records = warc.read_archives(spark, path).where("gap is null")
    return records.select(
        warc.page_id_of(F.col("record_id")).alias("page_id"), "payload_bytes",
        "payload_digest", "record_type", warc.page_id_of(F.col("refers_to")).alias("refers_to"))


GOOD_SCORE = 0.7


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, by labels of three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    model = scorer.fit_scorer(docs, labels.where(~language.is_held_out(F.col("doc_id"))))
    return scorer.score_texts(docs, model).select(
        "doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rewritten for filling in a middle, and of the text rebuilt from that."""
    found = fill_middle.fill_in_middle(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.original(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of every source differs from the others of its language, and by which terms."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents", "text", "lang", "source"))
