"""The operators applied to a folder of parquet tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelvox.llm import (alignment, decontamination, language_model, licenses, mixing, negatives, passages, pieces,
                         quality, simhash, vectors, warc)
from reelvox.llm.common import read


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe every record as read back."""
    index = warc.write_archives(read(spark, tables_dir, "pages"))
    return warc.read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources by target weight takes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.with_copies(docs).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_copies") * F.col("_size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, threshold=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
                        F.col("_group").alias("component_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = quality.fit(docs, labels.where(~held_out))
    return quality.score(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= 0.5).cast("int").alias("predicted"))


def likelihood_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of the whole corpus predicts each document's words."""
    return language_model.score_documents(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector, out of all."""
    table = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vectors.nearest(table, table.where("vec_id % 20 = 0"), k=20)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    cut = passages.remove_repeated(read(spark, tables_dir, "documents").select("doc_id", "text"), with_text=False)
    return cut.select("_row.doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"),
                      F.col("_digest").alias("kept_sha256"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and what decoding them gives."""
    return pieces.digests(read(spark, tables_dir, "documents"), pieces.model_bytes())


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, in steps of 1/256, with a seventh of the labels moved on by one."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = read(spark, tables_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
        .cast("int").alias("label"), scaled.cast("array<int>").alias("vector"))
    return negatives.mine(table, F.col("id") % 100 == 0)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document against each other."""
    return alignment.measure(read(spark, tables_dir, "documents"), alignment.rank_bytes(), pieces.model_bytes())
