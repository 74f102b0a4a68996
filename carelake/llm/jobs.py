"""The package's operators applied to whole tables of documents, pages, messages and vectors.

Each job takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontaminate import contamination
from carelake.llm.license_scan import license_summary
from carelake.llm.mixing import mix_sources
from carelake.llm.ngram_join import ngram_components
from carelake.llm.repeats import remove_repeats
from carelake.llm.secrets import scan_secrets
from carelake.llm.toxicity import score_toxicity, train_toxicity
from carelake.llm.vectors import near_duplicate_vectors
from carelake.llm.warc import read_warc, write_warc
from carelake.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and those items' digest."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as compressed WARC files and list the records that read back."""
    path = f"{new_work_dir(spark, 'warc')}/archive"
    write_warc(_table(spark, folder, "pages"), path)
    return read_warc(spark, path).select(
        F.col("page_id").cast("bigint"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 80 % alike."""
    return ngram_components(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that earlier documents already hold, and a digest of the rest."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def is_held_out() -> Column:
    """Every fifth document by checksum: its label is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a model that has not seen the held-out labels."""
    documents = _table(spark, folder, "documents")
    model = train_toxicity(documents, _table(spark, folder, "labels").where(~is_held_out()))
    return score_toxicity(documents.select("doc_id", "text"), model, score_col="score").select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their place in a mixture of sources by the root of their sizes."""
    return mix_sources(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate credential of all documents and its probability, by digest instead of value."""
    return scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "probability", "is_secret")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in all documents."""
    return license_summary(_table(spark, folder, "documents"))
