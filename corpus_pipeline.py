"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and mix documents.

Each stage takes the session, the documents that the stage before it kept, and the folder
with the other tables; it returns documents with the same columns, and the last one adds
their place in the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontaminate import contamination
from carelake.llm.mixing import mix_sources
from carelake.llm.ngram_join import ngram_components
from carelake.llm.secrets import redact_secrets, scan_secrets
from carelake.llm.toxicity import score_toxicity, train_toxicity
from carelake.session import new_name, new_work_dir, remove_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are less likely toxic than not."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = new_name("toxicity")
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < 0.5).drop(score)


def _with_key(docs: DataFrame, key: str) -> DataFrame:
    """Add a column that only rows with the same id and text share. It sorts by id, rows without one last."""
    return docs.withColumn(key, F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group, with the smallest id there is; rows without words are in no group."""
    key = new_name("key")  # whatever the documents' columns are called
    keyed = _with_key(docs, key)
    others = (
        ngram_components(keyed, key).where("n_shingles > 0")
        .groupBy(key, "component_id").agg(F.count("*").alias("rows"))
        .select(key, (F.col(key) == F.col("component_id")).alias("first"), "rows")
        .where("not first or rows > 1").checkpoint()
    )
    repeated = keyed.join(others.where("first").select(key), key, "left_semi").dropDuplicates([key])
    return keyed.join(others.select(key), key, "left_anti").unionByName(repeated).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without any benchmark passage."""
    key = new_name("key")
    keyed = _with_key(docs, key)
    found = contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key)
    return keyed.join(found.where("contaminated").select(key), key, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with credentials replaced in its text."""
    return redact_secrets(docs, scan_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its position in the mixture of sources."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored, and deleted once the next one is."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
